"""Scoring texts with a smoothed word n-gram model, run as a weighted backoff automaton.

A text is its words, A-Z as a-z, closed by an end mark. Seen contexts of up to two words are
states. A seen continuation is an arc with its log-probability; a failure arc with a backoff
weight leads to the next shorter context. One pass from left to right carries the state and
adds up the weights.

The model grows with the corpus and is never sent whole to a task. Documents are dealt into
blocks; a block asks for the counts of the n-grams that it holds, and gets just those back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.text import mix, texts, window_hashes, words

_U = np.uint64
ORDER = 3
PRIOR = 30.0
END = b"\n"  # never part of a word
BLOCK_BYTES = 4 << 20
LEAST_PARTS = 32
LANE = 128
KEY_BYTES = 5
REQUEST = "block int, words int, part int, keys binary, counts binary"
ANSWER = "block int, words int, part int, counts binary, tokens long, types long"
SCORES = "doc_id long, learn boolean, n_tokens long, n_known long, log_counts double, score double"


def _packed(a: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of each number, those of equal rank together: sorted or small numbers compress well so."""
    return a.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.int64).ravel()


def _width(k: int) -> int:
    return 8 if k == 1 else KEY_BYTES


class Tokens:
    """The tokens of some texts, one after the other, and all n-grams that end at each.

    N-grams are known by hashes, of which the first ``bits`` bits number a part. Words have 64 bits.
    Longer n-grams have KEY_BYTES bytes besides the part's number. Parts grow in number with the
    corpus, so two n-grams of millions in a part share a hash equally rarely at any size.
    """

    def __init__(self, column: pa.Array, bits: int):
        self.bits = bits
        hashes = [window_hashes([*words(t), END], 1) for t in texts(column)]
        self.sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(hashes)), self.sizes)
        self.place = np.arange(len(self.text)) - self.starts[self.text]
        self._words = np.concatenate(hashes)

    def grams(self):
        """Per order from 1: where n-grams end, and their hashes."""
        keys = self._words
        for k in range(1, ORDER + 1):
            ends = np.flatnonzero(self.place >= k - 1)
            yield ends, keys[ends] >> _U(max(0, 64 - self.bits - 8 * _width(k)))
            keys = np.append(_U(0), mix(keys[:-1] * _U(0x9E3779B97F4A7C15) + self._words[1:]))


def _ask(rows: pa.Table, bits: int) -> pa.Table:
    """What one block asks for: its distinct n-grams, with how often it has them in texts to learn from."""
    tokens = Tokens(rows["text"].combine_chunks(), bits)
    learn = np.asarray(rows["learn"].to_pylist(), bool)[tokens.text]
    block, out = rows["block"][0].as_py(), []
    for k, (ends, keys) in enumerate(tokens.grams(), 1):
        keys, at = np.unique(keys, return_inverse=True)
        counts = np.bincount(at, learn[ends], len(keys)).astype(np.int64)
        top = 64 - bits if k == 1 else 8 * KEY_BYTES
        edges = np.searchsorted(keys >> _U(top), np.arange((1 << bits) + 1).astype(_U))
        out += [(block, k, p, _packed(keys[edges[p]:edges[p + 1]], _width(k)), _packed(counts[edges[p]:edges[p + 1]]))
                for p in np.flatnonzero(np.diff(edges)).tolist()]
    kinds = [pa.int32()] * 3 + [pa.binary()] * 2
    columns = list(zip(*out)) or [()] * len(kinds)
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["block", "words", "part", "keys", "counts"])


def _answer(rows: pa.Table) -> pa.Table:
    """All blocks' counts of one part of the n-grams, added up and returned in the order asked."""
    width = _width(rows["words"][0].as_py())
    asked = [_unpacked(k, width) for k in rows["keys"].to_pylist()]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpacked(c) for c in rows["counts"].to_pylist()]), len(keys)).astype(np.int64)
    edges = np.cumsum([0] + [len(k) for k in asked])
    totals = np.zeros((2, len(asked)), np.int64)
    totals[:, 0] = (counts.sum(), (counts > 0).sum()) if rows["words"][0].as_py() == 1 else 0
    return pa.table({"block": rows["block"], "words": rows["words"], "part": rows["part"],
                     "counts": pa.array([_packed(counts[at[i:j]]) for i, j in zip(edges[:-1], edges[1:])], pa.binary()),
                     "tokens": totals[0], "types": totals[1]})


class Automaton:
    """Seen contexts as states, seen continuations as arcs, and failure arcs to shorter contexts.

    A context's own counts are trusted as far as they outweigh ``prior`` words drawn from the
    next shorter one: P(w | c) = (n(c w) + prior P(w | shorter c)) / (n(c) + prior). So an unseen
    word costs log10(prior / (n(c) + prior)) more than in the shorter context. Without context,
    a word has (n + 1) / ``total``, which leaves one share for all unseen words.
    """

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], total: int, prior: float):
        """``counts`` has, per order, the count of each distinct n-gram of ``tokens`` by ascending hash."""
        self.tokens = tokens
        arcs, weights, leads_to = self._read(counts, total, prior)
        order = np.argsort(arcs)
        self.arcs = np.append(arcs[order], np.iinfo(np.int64).max)
        self.weights, self.leads_to = weights[order], leads_to[order]

    def _read(self, counts: list[np.ndarray], total: int, prior: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set all but the arcs, and return these in no order: what they read, weigh and lead to.

        What an order of n-grams leaves behind is freed before the next, and all of it before arcs are sorted.
        """
        tokens = self.tokens
        fail, backoff, arcs, weights, leads_to = [np.zeros(1, np.int64)], [np.zeros(1)], [], [], []
        states = 1
        for k, ((ends, keys), n) in enumerate(zip(tokens.grams(), counts), 1):
            _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            gram = np.full(len(tokens.text), -1)
            gram[ends] = inverse
            last, seen = ends[first], n > 0
            if k == 1:
                self.words, p, shorter_state = gram, (n + 1) / total, np.zeros(len(n), np.int64)
            else:
                context, suffix = before[last - 1], before[last]
                p = (n + prior * before_p[suffix]) / (before_n[context] + prior)
                shorter_state = state[suffix]
                arcs.append(state[context[seen]] * len(counts[0]) + self.words[last[seen]])
                weights.append(np.log10(p[seen]))
            if k < ORDER:
                here = np.where(seen, states + np.cumsum(seen) - 1, shorter_state)
                fail.append(shorter_state[seen])
                backoff.append(np.log10(prior / (n[seen] + prior)))
                states += int(seen.sum())
            else:
                here = shorter_state
            if k == 1:
                self.root_weight, self.root_next = np.log10(p), here
            else:
                leads_to.append(here[seen])
            before, before_n, before_p, state = gram, n, p, here
            del ends, keys, first, inverse, last, seen, shorter_state
        self.fail, self.backoff = np.concatenate(fail), np.concatenate(backoff)
        return np.concatenate(arcs), np.concatenate(weights), np.concatenate(leads_to)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the weight of reading one word, for many readers at once."""
        at, gained, following = state.copy(), np.zeros(len(state)), np.zeros(len(state), np.int64)
        reading = np.flatnonzero(at)
        while len(reading):
            wanted = at[reading] * len(self.root_weight) + word[reading]
            arc = np.searchsorted(self.arcs, wanted)
            found = self.arcs[arc] == wanted
            there, arc = reading[found], arc[found]
            gained[there] += self.weights[arc]
            following[there] = self.leads_to[arc]
            reading = reading[~found]
            gained[reading] += self.backoff[at[reading]]
            at[reading] = self.fail[at[reading]]
            reading = reading[at[reading] > 0]
        root = np.flatnonzero(at == 0)
        gained[root] += self.root_weight[word[root]]
        following[root] = self.root_next[word[root]]
        return following, gained

    def scores(self) -> np.ndarray:
        """Log10 probability of each text.

        Long texts are read as several lanes side by side. A later lane starts with the words
        before it, after which it is in the very state that the lane before it ends in.
        """
        sizes = self.tokens.sizes
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(sizes)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        lead = np.where(number > 0, ORDER - 1, 0)
        starts = self.tokens.starts[text] + number * LANE - lead
        lengths = np.minimum(LANE, sizes[text] - number * LANE) + lead
        order = np.argsort(-lengths, kind="stable")
        text, lead, starts, lengths = text[order], lead[order], starts[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(1, LANE + ORDER), side="right")
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for i, n in enumerate(active.tolist()):
            state[:n], gained = self.step(state[:n], self.words[starts[:n] + i])
            total[:n] += np.where(i >= lead[:n], gained, 0)
        return np.bincount(text, total, len(sizes))


def _counts(answers: pa.Table) -> list[np.ndarray]:
    """Per order, the counts of a block's distinct n-grams by ascending hash."""
    answers = answers.sort_by([("words", "ascending"), ("part", "ascending")])
    order, blobs = answers["words"].to_pylist(), answers["counts"].to_pylist()
    return [np.concatenate([np.empty(0, np.int64), *[_unpacked(b) for b, o in zip(blobs, order) if o == k]])
            for k in range(1, ORDER + 1)]


def _score(docs: pa.Table, answers: pa.Table, bits: int, total: int, prior: float) -> pa.Table:
    tokens = Tokens(docs["text"].combine_chunks(), bits)
    counts = _counts(answers)
    model = Automaton(tokens, counts, total, prior)
    known = counts[0][model.words]
    return pa.table({"doc_id": docs["doc_id"], "learn": docs["learn"], "n_tokens": tokens.sizes,
                     "n_known": np.bincount(tokens.text, known > 0, len(docs)).astype(np.int64),
                     "log_counts": np.bincount(tokens.text, np.log10(known + 1.0), len(docs)), "score": model.scores()})


def score_texts(docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES, prior: float = PRIOR) -> DataFrame:
    """Language-model scores of every document, learned from those where ``learn`` holds.

    One row per document: doc_id, learn, n_tokens (words and one end), n_known (tokens seen in
    learned documents), train_tokens, base_score (of an add-one unigram model over tokens) and
    score, the automaton's log10 probability of the whole text. ``prior`` is how many words the next
    shorter context counts for. A null or empty text is just an end. Repeated rows each count and
    are each scored; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // block_bytes))
    bits = (max(LEAST_PARTS, size // (4 * block_bytes)) - 1).bit_length()  # groups of n-grams grow in number, not in size
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))

    def ask(block: pa.Table) -> pa.Table:
        return _ask(block, bits)

    asked = rows.groupBy("block").applyInArrow(ask, REQUEST)
    answers = stage(asked.groupBy("words", "part").applyInArrow(_answer, ANSWER), "model-parts")
    totals = answers.agg(F.sum("tokens").alias("n"), F.sum("types").alias("v")).first()
    n, v = totals["n"] or 0, totals["v"] or 0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(block, answers, bits, n + v + 1, prior)

    scored = rows.groupBy("block").cogroup(answers.select("block", "words", "part", "counts").groupBy("block")).applyInArrow(score, SCORES)
    base = F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")
