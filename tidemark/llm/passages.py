"""Passages that repeat across documents, whole or nearly so.

A passage is a paragraph, that is a line, of enough words, or a run of as many words anywhere.

MinHash signatures of a line's word shingles are cut into bands, as many as a wanted recall
takes; lines that agree in a band are compared by exact Jaccard similarity, and similar ones
form groups. Of each group the first line stays and all others are to be removed.

Runs may cross line ends or lie inside longer lines, and must be equal word for word. Every
window of the least length is marked by the smallest hash among the half as long windows in
it. Equal windows have equal marks, and neighbours mostly share theirs, so few marks tell which
windows can repeat at all; only those are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.similar_documents import POSTINGS, groups_of_similar, meetings, packed_postings, set_node
from tidemark.llm.staging import discard, stage
from tidemark.llm.text import mix, signed, texts, window_hashes, words

_U = np.uint64
ROWS_PER_BAND = 4
RECALL = 0.998


def bands_for(similarity: float, rows: int = ROWS_PER_BAND, recall: float = RECALL) -> int:
    """The fewest bands with which a pair of that similarity agrees in one with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A row of keys per set, one per band, from the smallest of differently mixed shingle hashes."""
    seeds = mix(np.arange(1, bands * ROWS_PER_BAND + 1).astype(_U)) | _U(1)
    shingles = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    smallest = np.empty((len(sets), len(seeds)), _U)
    for i, seed in enumerate(seeds):
        mixed = shingles * seed
        mixed ^= mixed >> _U(32)
        smallest[:, i] = np.minimum.reduceat(mixed, starts)
    rows = smallest.reshape(len(sets), bands, ROWS_PER_BAND) * seeds[:ROWS_PER_BAND]
    return mix(mix(rows).sum(2) + np.arange(bands).astype(_U))


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[:len(values) - (width - done)], values[width - done:])


def _half_windows(tokens: list[bytes], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half as long windows, and the mark of every window of ``least_words``."""
    half = window_hashes(tokens, least_words // 2)
    return half, _sliding(np.minimum, half, least_words - least_words // 2 + 1)


def _marks(least_words: int):
    """The marks of every text, each as often as it stands there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, found = [], []
            for item, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                tokens = words(text)
                if len(tokens) < least_words:
                    continue
                half, marks = _half_windows(tokens, least_words)
                around = least_words - least_words // 2
                # A half window is a mark if it is the smallest in any of the windows around it.
                found.append(half[_sliding(np.maximum, np.pad(marks, around), around + 1) == half])
                items.append(np.full(len(found[-1]), item))
            if items:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(items)), pa.array(signed(np.concatenate(found)))], ["item", "mark"])

    return run


def _windows(least_words: int):
    """Windows with a repeated mark: a hash and the place of the first word. Per text, the words in each line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["item", "doc_id", "window", "at", "lines"]
        for batch in batches:
            items, ids, repeated = (batch.column(i).to_pylist() for i in range(3))
            places, windows, lines = [], [], []
            for text, known in zip(texts(batch.column(3)), repeated):
                tokens = words(text)
                marks = signed(_half_windows(tokens, least_words)[1])
                places.append(np.flatnonzero(np.isin(marks, known)).astype(np.int32))
                windows.append(signed(window_hashes(tokens, least_words))[places[-1]])
                lines.append([len(line.split()) for line in text.split(b"\n")])
            if not items:
                continue
            of = pa.array(np.repeat(np.arange(len(items)), [len(p) for p in places]))
            n, kinds = len(items), (pa.int64(), pa.int32(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.nulls(n, kinds[0]), pa.nulls(n, kinds[1]),
                                              pa.array(lines, kinds[2])], names)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(np.concatenate(windows)),
                                              pa.array(np.concatenate(places)), pa.nulls(len(of), kinds[2])], names)

    return run


def _flat(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All elements of an Arrow list column in one array, and where each row's begin and end."""
    return lists.flatten(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)


def _pieces(least_words: int, width: int):
    """The repeated words of every text, as one piece per line and first document."""
    def covered(n: int, at: np.ndarray) -> np.ndarray:
        """Per word the number of the last window that covers it, or -1."""
        last = np.full(n, -1)
        last[at] = np.arange(len(at))
        last = np.maximum.accumulate(last)
        return np.where((last >= 0) & (np.arange(n) - at[last] < least_words), last, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            (line_words, line_edges), (windows, edges) = (_flat(batch.column(i)) for i in (1, 2))
            places, firsts, removed = (windows.field(c).to_numpy(zero_copy_only=False) for c in ("at", "first_doc_id", "removed"))
            line_words = line_words.to_numpy(zero_copy_only=False)
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                lines = line_words[line_edges[i]:line_edges[i + 1]]
                order = edges[i] + np.argsort(places[edges[i]:edges[i + 1]], kind="stable")
                at, first, gone = places[order], firsts[order], removed[order]
                line = np.repeat(np.arange(len(lines)), lines)
                before = np.r_[0, np.cumsum(lines)]
                source, state = np.zeros(len(line), np.int64), np.zeros(len(line), np.int8)
                for kind, chosen in ((1, ~gone), (2, gone)):  # what is to be removed outweighs what stays
                    if chosen.any():
                        last = covered(len(line), at[chosen])
                        state[last >= 0] = kind
                        source[last >= 0] = first[chosen][last[last >= 0]]
                # A run's end that reaches only a few words into another line is left there.
                runs = np.flatnonzero(np.diff(np.r_[0, state > 0, 0]))
                for a, b in zip(runs[::2].tolist(), runs[1::2].tolist()):
                    head, tail = before[line[a] + 1], before[line[b - 1]]
                    if head - a < width and head < b:
                        state[a:head] = 0
                    if b - tail < width and tail > a:
                        state[tail:b] = 0
                new = np.flatnonzero(np.r_[True, (np.diff(line) != 0) | (np.diff(state) != 0) | (np.diff(source) != 0)])
                out += [(doc_id, int(line[a]), int(a - before[line[a]]), int(b - a), int(source[a]), bool(state[a] == 2))
                        for a, b in zip(new, np.r_[new[1:], len(line)]) if state[a]]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "passage", "start", "n_words", "first_doc_id", "removed"])

    return run


def repeated_runs(docs: DataFrame, least_words: int = 50, width: int = 5) -> DataFrame:
    """Runs of ``least_words`` words or more that stand in several places, wherever lines end.

    One row per line that a run touches: doc_id, passage (the line), start (its first repeated
    word there), n_words, first_doc_id and removed. The first place of every window of
    ``least_words`` words stays. An end of fewer than ``width`` words in a further line is left.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.length("text") >= 2 * least_words - 1)
    docs = docs.select(F.xxhash64("doc_id", "text").alias("item"), "doc_id", "text")
    marks = stage(docs.select("item", "text").mapInArrow(_marks(least_words), "item long, mark long"), "run-marks")
    often = stage(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), "repeated-marks")
    known = stage(marks.join(often, "mark").groupBy("item").agg(F.collect_set("mark").alias("marks")), "texts-with-repeated-marks")
    discard(marks, often)
    found = stage(docs.join(known.hint("shuffle_hash"), "item").select("item", "doc_id", "marks", "text")
                  .mapInArrow(_windows(least_words), "item long, doc_id long, window long, at int, lines array<int>"), "run-windows")
    discard(known)
    windows = found.where("window is not null").select("item", "doc_id", "window", "at")
    place = F.struct("doc_id", "item", "at")
    apart = (F.col("a.item") != F.col("b.item")) | (F.col("b.at") - F.col("a.at") >= least_words)
    firsts = stage(windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where(apart)
                   .select("window", F.col("a.doc_id").alias("first_doc_id"), F.col("a.item").alias("first_item"), F.col("a.at").alias("first_at")),
                   "first-windows")
    gone = (F.col("item") != F.col("first_item")) | (F.col("at") - F.col("first_at") >= least_words)
    repeated = (windows.join(firsts, "window").select("item", F.struct("at", "first_doc_id", gone.alias("removed")).alias("found"))
                .groupBy("item").agg(F.collect_set("found").alias("found")))
    lines = found.where("lines is not null").select("item", "doc_id", "lines").dropDuplicates(["item"])
    return lines.join(repeated, "item").select("doc_id", "lines", "found").mapInArrow(
        _pieces(least_words, width), "doc_id long, passage int, start int, n_words long, first_doc_id long, removed boolean")


def repeated_passages(docs: DataFrame, least_words: int = 50, width: int = 5, percent: int = 75) -> DataFrame:
    """Every passage that repeats another: doc_id, passage, start, n_words, first_doc_id and removed.

    ``passage`` is the place of its line in the text, from 0, and ``start`` the place of its
    first word in that line: 0 for whole lines, of which similar ones are linked from a
    similarity of ``percent`` in a hundred on. Other repeated runs of ``least_words`` words have
    a row for each line they touch, unless the whole line has one that says the same.
    ``first_doc_id`` names the document whose passage stays; there ``removed`` is false. Null and
    empty texts have no passages; rows that repeat a doc_id with the same text count once. Only
    doc_id and text are read.
    """
    whole = stage(_repeated_lines(docs, least_words, width, percent), "repeated-whole-lines")
    by_line = whole.groupBy("doc_id", "passage").agg(F.max("removed").alias("line_removed"))
    runs = (repeated_runs(docs, least_words, width).join(by_line, ["doc_id", "passage"], "left")
            .where("line_removed is null or (removed and not line_removed)"))
    return whole.withColumn("start", F.lit(0)).select("doc_id", "passage", "start", "n_words", "first_doc_id", "removed").unionByName(
        runs.drop("line_removed"))


def _repeated_lines(docs: DataFrame, least_words: int, width: int, percent: int) -> DataFrame:
    """Whole lines that repeat or nearly repeat another; lines with fewer words never match."""
    spark = docs.sparkSession
    parts, bands = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), bands_for(percent / 100)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per passage with the node of its set; per batch, its sets' list entries."""
        for batch in batches:
            rows, known = [], {}
            for item, doc_id, place, line in zip(*(c.to_pylist() for c in batch.columns[:3]), texts(batch.column(3))):
                tokens = words(line)
                if len(tokens) < least_words:
                    continue
                s = np.unique(window_hashes(tokens, width))
                node = set_node(s)
                rows.append((item, doc_id, place, len(tokens), node))
                known[node] = s
            if not rows:
                continue
            nodes = np.repeat(np.fromiter(known, np.int64), bands)
            sizes = np.repeat(np.array([len(s) for s in known.values()], np.int32), bands)
            packed = packed_postings([_band_keys(list(known.values()), bands).ravel(), nodes, sizes, np.zeros(len(nodes), np.int8)], parts)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            names = ["item", "doc_id", "passage", "n_words", "node"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                                             + [pa.nulls(len(rows), f.type) for f in packed.schema], names + packed.schema.names)
            yield pa.RecordBatch.from_arrays([pa.nulls(packed.num_rows, k) for k in kinds] + packed.columns,
                                             names + packed.schema.names)

    lines = (docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("passage", "text"))
             .where(F.length("text") >= 2 * least_words - 1)
             .select(F.xxhash64("doc_id", "passage", "text").alias("item"), "doc_id", "passage", "text"))
    found = stage(lines.mapInArrow(listed, f"item long, doc_id long, passage int, n_words long, node long, {POSTINGS}"), "passages")
    met = meetings(found.where("part is not null").select("part", "keys", "nodes", "sizes", "subsets"), percent, all_counted=False)
    passages = found.where("part is null").select("item", "doc_id", "passage", "n_words", "node").distinct()
    firsts = stage(passages.groupBy("node").agg(F.min("item").alias("first_doc"), F.count("*").alias("copies")), "first-passages")
    groups = groups_of_similar(met, lines.select(F.col("item").alias("doc_id"), "text"), firsts.drop("copies"), width, percent)
    discard(met)

    repeated = (firsts.join(groups, "node", "left").select("node", "copies", F.coalesce("root", "node").alias("root")))
    several = repeated.groupBy("root").agg(F.sum("copies").alias("members")).where("members > 1").select("root")
    members = stage(passages.join(repeated.select("node", "root").join(several, "root"), "node"), "repeated-passages")
    at = F.struct("doc_id", "passage", "item")
    stays = members.groupBy("root").agg(F.min(at).alias("stays"))
    return members.join(stays, "root").select("doc_id", "passage", "n_words", F.col("stays.doc_id").alias("first_doc_id"),
                                              (F.col("item") != F.col("stays.item")).alias("removed"))
