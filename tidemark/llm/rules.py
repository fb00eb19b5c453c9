"""Quality rules: word and line counts, and how far a text's make-up departs from its language's.

For every language, the mean share of character classes and of common function words over all
its acceptable documents is the reference. A document whose shares lie too far from it, by
Jensen-Shannon distance, is rejected. Texts too short for stable shares are not judged by it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.staging import stage
from tidemark.llm.text import mix, texts

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_BROADCAST = 10_000  # languages, of under 1 kB each
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """the of and to in that is was for it with as on be at by this from are or an not
der die und das von zu den mit sich des auf ist im dem nicht ein eine als
le la les et de un une du que qui dans pour par sur pas au avec
el los las y en una por con para del se su al lo""".split()
_COMMON = {w.encode(): i for i, w in enumerate(COMMON_WORDS)}
# Classes of bytes: other, a-z, A-Z, digits, full stops and commas, other marks, symbols, above ASCII.
_CLASS = np.zeros(256, np.int64)
for _i, _members in enumerate([range(97, 123), range(65, 91), range(48, 58), b".,", b"!?'\"()-:;/", SYMBOLS,
                               range(128, 256)], 1):
    _CLASS[list(_members)] = _i
CLASSES = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["classes", "common"]
MEASURES = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in SHARES])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found more than once in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = mix(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))  # compared within this text
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + window, -1)
    return int((edges.cumsum() > 0).sum())


def measures(text: bytes) -> tuple:
    """The counts and shares of one text, from all of it, in the order of ``MEASURES``."""
    words = text.split()
    data = np.frombuffer(b"".join(words), np.uint8)
    counts = np.bincount(data, minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    classes = np.bincount(_CLASS, weights=counts, minlength=CLASSES)
    common = np.zeros(len(COMMON_WORDS) + 1)
    for w in words:
        i = _COMMON.get(w)
        if i is not None:
            common[i] += 1
    common[-1] = len(words) - common.sum()
    return (len(words), int(len(data) - counts[128:192].sum()), int(counts[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words),
            (classes / max(1, len(data))).tolist(), (common / max(1, len(words))).tolist())


@F.arrow_udf(MEASURES)
def _measures(text: pa.Array) -> pa.Array:
    kinds = [pa.int64()] * len(COUNTS) + [pa.list_(pa.float64())] * len(SHARES)
    columns = list(zip(*map(measures, texts(text)))) or [()] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=COUNTS + SHARES)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(a * 2 / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)),
                                                     F.lit(0.0), lambda s, x: s + x) / 2))


def judge(docs: DataFrame, most_class_distance: float = 0.22, most_word_distance: float = 0.4,
          least_judged: int = 50) -> DataFrame:
    """One row per document: doc_id, the base counts, base_failed, both distances and kept.

    Words are runs of characters other than ASCII white space. ``base_failed`` marks texts with
    under 20 words, or with over 30 % of words in repeated 8-word windows. Other documents are
    kept unless they have ``least_judged`` words or more and one distance is over its limit.
    A null text has no words. Documents without a language are compared with each other.
    Repeated rows each get a row; other columns are not read.
    """
    m = _measures("text")
    rows = stage(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), m.alias("m"))
                 .select("doc_id", "lang", "m.*"), "measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    references = rows.where(~F.col("base_failed")).groupBy("lang").agg(
        F.array(*[F.percentile_approx(F.col("classes")[i], 0.5) for i in range(CLASSES)]).alias("classes_of_lang"),
        F.array(*[F.avg(F.col("common")[i]) for i in range(len(COMMON_WORDS) + 1)]).alias("common_of_lang"))
    references = stage(references, "languages")  # one short row each
    few = references.count() <= MOST_BROADCAST
    compared = rows.join(F.broadcast(references) if few else references, "lang", "left")
    for c in SHARES:
        compared = compared.withColumn(f"{c}_distance", js_distance(F.col(c), F.col(f"{c}_of_lang")))
    far = (F.col("n_words") >= least_judged) & ((F.col("classes_distance") > most_class_distance)
                                               | (F.col("common_distance") > most_word_distance))
    return compared.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
                           "classes_distance", "common_distance")
