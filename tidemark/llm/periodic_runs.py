"""Stretches of text in which the same few words repeat again and again.

A run is a stretch of words with a smallest period, long enough to hold it several times, that
neither neighbouring word extends. Every run holds a place, on a grid whose step grows with the
period, that equals the place one period on. Such places are extended both ways as far as
they agree.

How far two places agree is answered without reading on: only the suffixes at a difference
cover's places are sorted. Any two places are a few words before two of those at once, so a few
words are compared, and the rest is the least common length between two sorted suffixes, which a
sparse table holds. Many texts are joined into one sequence, so that NumPy works on long arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import texts

# Differences of these numbers give every remainder modulo SPAN.
COVER, SPAN = np.array([0, 1, 3, 9]), 13
CHUNK_BYTES = 1 << 20
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"

_place_in_cover = np.full(SPAN, -1)
_place_in_cover[COVER] = np.arange(len(COVER))
_steps = np.array([[min(k for k in range(SPAN) if min(_place_in_cover[(x + k) % SPAN], _place_in_cover[(y + k) % SPAN]) >= 0)
                    for y in range(SPAN)] for x in range(SPAN)])


def _starts(new: np.ndarray) -> np.ndarray:
    """For each element the place of the last True at or before it."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns differs from the element before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


class Agreement:
    """How many elements from two places of a sequence on are equal.

    The sequence must end in an element that occurs nowhere else.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        self.places = np.flatnonzero(_place_in_cover[np.arange(len(sequence)) % SPAN] >= 0)
        levels = self._sorted_prefixes()
        self.rank = levels[-1]
        self.least = self._common_lengths(levels)

    def _sorted_prefixes(self) -> list[np.ndarray]:
        """Ranks of the cover's suffixes by their first SPAN elements, then by twice as many, until all differ."""
        padded = np.concatenate([self.sequence, np.zeros(SPAN, np.int64)])
        bits = max(1, int(padded.max()).bit_length())
        keys = []
        for low in range(0, SPAN, 63 // bits):
            key = np.zeros(len(self.places), np.int64)
            for k in range(low, min(low + 63 // bits, SPAN)):
                key = (key << bits) | padded[self.places + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = _changes(*[k[order] for k in keys])
        rank = np.empty(len(order), np.int32)
        rank[order] = _starts(new)
        levels, ahead = [rank], len(COVER)
        tied = order[~(new & np.append(new[1:], True))]
        while len(tied):
            group, follows = rank[tied], rank[tied + ahead]
            order = np.lexsort((follows, group))
            tied, group, follows = tied[order], group[order], follows[order]
            new = _changes(group, follows)
            rank = rank.copy()
            rank[tied] = group + _starts(new) - _starts(_changes(group))
            tied = tied[~(new & np.append(new[1:], True))]
            levels.append(rank)
            ahead *= 2
        return levels

    def _common_lengths(self, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Common lengths of neighbouring sorted suffixes, and their minima over 2, 4, 8 .. neighbours."""
        order = np.empty(len(self.rank), np.int64)
        order[self.rank] = np.arange(len(order))
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        deep = np.flatnonzero(levels[0][a] == levels[0][b])
        for k in range(len(levels) - 1, -1, -1):
            same = deep[levels[k][a[deep]] == levels[k][b[deep]]]
            common[same] += SPAN << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        common += self._one_by_one(self.places[a], self.places[b], np.full(len(a), SPAN))
        least, width = [common.astype(np.int32)], 1
        while 2 * width <= len(common):
            least.append(np.minimum(least[-1][:-width], least[-1][width:]))
            width *= 2
        return least

    def _one_by_one(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal elements from i and j on, counting no more than ``most``."""
        common, k = np.zeros(len(i), np.int64), 0
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.sequence[i[left] + k] == self.sequence[j[left] + k]]
            k += 1
            common[left] = k
            left = left[most[left] > k]
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For pairs of different places, the number of equal elements from there on."""
        steps = _steps[i % SPAN, j % SPAN]
        common = self._one_by_one(i, j, steps)
        on = np.flatnonzero(common == steps)
        ranks = [self.rank[len(COVER) * (p // SPAN) + _place_in_cover[p % SPAN]] for p in (i[on] + steps[on], j[on] + steps[on])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            common[on[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return common


def runs_in(sequence: np.ndarray, ends: np.ndarray, sizes: np.ndarray, power: int, least: int) -> tuple[np.ndarray, ...]:
    """Starts, lengths and smallest periods of all runs, in order of start, then period.

    ``sequence`` holds texts of descending ``sizes``, each ending before its place in ``ends``,
    with an element that occurs nowhere else before, between and after them.
    """
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for p in range(1, int(sizes[0]) // power + 1):
        long_enough = np.searchsorted(-sizes, -max(power * p, least), side="right")
        if not long_enough:
            break
        end, step = ends[long_enough - 1], (power - 1) * p
        same = np.flatnonzero(sequence[:end - p:step] == sequence[p:end:step]) * step
        places.append(same)
        periods.append(np.full(len(same), p))
    i, p = np.concatenate(places), np.concatenate(periods)
    if not len(i):
        return i, i, i
    after = Agreement(sequence)(i, i + p)
    # What lies before a place follows it in the reversed sequence.
    before = Agreement(sequence[::-1])(len(sequence) - i, len(sequence) - i - p)
    start, length = i - before, before + p + after
    found = length >= np.maximum(power * p, least)
    start, length, p = start[found], length[found], p[found]
    order = np.lexsort((p, length, start))
    start, length, p = start[order], length[order], p[order]
    smallest = _changes(start, length)  # a multiple of a run's period gives the same stretch again
    start, length, p = start[smallest], length[smallest], p[smallest]
    order = np.lexsort((p, start))
    return start[order], length[order], p[order]


def _runs_of_texts(split: list[list[bytes]], power: int, least: int) -> tuple[list[list[dict]], list[bytes]]:
    """Every text's runs, and its words without the repetitions; texts come in descending length."""
    sizes = np.array([len(t) for t in split])
    starts = np.cumsum(sizes + 1) - sizes
    words = pa.array([w for t in split for w in t], pa.binary()).dictionary_encode()
    sequence = np.full(len(words) + len(split) + 1, -1, np.int64)
    own = np.append(starts - 1, len(sequence) - 1)
    is_word = np.ones(len(sequence), bool)
    is_word[own] = False
    sequence[is_word] = words.indices.to_numpy(zero_copy_only=False)
    sequence[own] = len(words.dictionary) + np.arange(len(own))
    start, length, period = runs_in(sequence, starts + sizes, sizes, power, least)
    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    repeated = np.cumsum(change) > 0
    edges = np.searchsorted(start, np.append(starts, len(sequence)))
    runs, left = [], []
    for text, at, a, b in zip(split, starts.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        runs.append([{"start": s - at, "length": n, "period": p}
                     for s, n, p in zip(start[a:b].tolist(), length[a:b].tolist(), period[a:b].tolist())])
        gone = repeated[at:at + len(text)].tolist() if a < b else None
        left.append(b" ".join([w for w, g in zip(text, gone) if not g] if gone else text))
    return runs, left


def periodic_runs(docs: DataFrame, power: int = 4, least_words: int = 6) -> DataFrame:
    """doc_id, runs and text of every document, the text with each run cut to its first period.

    ``runs`` holds start (the number of its first word, from 0), length and period, in words, in
    order of start, then period. A run has at least ``power`` periods and ``least_words`` words.
    Words are separated by ASCII white space and compared exactly; the returned text joins what
    is left by single spaces. Null, empty and blank texts have no runs and give an empty text.
    Repeated rows are each returned; only doc_id and text are read. A task holds one batch of
    rows and, of the indexes, those of CHUNK_BYTES of text or of one longer text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), texts(batch.column(1))
            order = sorted(range(len(found)), key=lambda i: -len(found[i]))
            while order:
                size = n = 0
                while n < len(order) and (not n or size + len(found[order[n]]) <= CHUNK_BYTES):
                    size += len(found[order[n]])
                    n += 1
                chunk, order = order[:n], order[n:]
                split = [found[i].split() for i in chunk]
                by_words = sorted(range(n), key=lambda i: -len(split[i]))
                runs, left = _runs_of_texts([split[i] for i in by_words], power, least_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[[chunk[i] for i in by_words]], pa.int64()),
                     pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUNS)
