"""MinHash signatures and exact similarity of lines, for whole Arrow columns at once.

A line's shingles are its distinct runs of five characters. Lines with many shingles are signed
by runs of nine characters, which unlike lines rarely share; lines with few are signed by the
shingles themselves. Lines in between are signed both ways, so that two similar lines always
have one way in common. Work goes in slices of bounded size, whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.text import mix

_U = np.uint64
SHINGLE, SIGNED_SHINGLE = 5, 9
MANY, FEW = 18, 24  # as 18 / 24 is the least similarity, a line below MANY has no similar line from FEW on
ROWS, BANDS = 4, 16
SKETCH = 32  # a power of two
SLICE_CHARACTERS, SLICE_LINES = 1 << 17, 1 << 12
HASH_BITS = 48  # the bits above number the lines of a slice
_BASE = _U(0x9E3779B97F4A7C15)
_random = np.random.RandomState(20240301)
_FLIPS = _random.randint(0, 2**32, ROWS * BANDS, np.uint32)
_FACTORS = _random.randint(0, 2**31, ROWS * BANDS, np.uint32) * np.uint32(2) + np.uint32(1)


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character of a string column without nulls, and the edges of its texts."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, _U), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    leads = (data & 0xC0) != 0x80
    if leads.all():
        return data.astype(_U), edges
    first = np.flatnonzero(leads)
    codes, inside = data[first].astype(_U), np.ones(len(first), bool)
    for i in range(1, 4):
        at = np.minimum(first + i, len(data) - 1)
        inside &= (first + i < len(data)) & ~leads[at]
        codes[inside] = (codes[inside] << _U(8)) | data[at[inside]]
    return codes, np.searchsorted(first, edges)


def slices(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of lines that hold few characters together; a longer line is a range of its own."""
    low = 0
    while low < len(edges) - 1:
        high = int(np.searchsorted(edges, edges[low] + SLICE_CHARACTERS, side="right")) - 1
        high = min(max(high, low + 1), low + SLICE_LINES)
        yield low, high
        low = high


def window_hashes(codes: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` characters within a line, and how many each line has."""
    counts = np.maximum(np.diff(edges) - width + 1, 0)
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, _U), counts
    hashes = codes[:n].copy()
    for i in range(1, width):
        hashes *= _BASE
        hashes += codes[i:i + n]
    whole = np.ones(n, bool)
    for i in range(1, width):
        at = edges[1:] - i
        whole[at[(at >= 0) & (at < n)]] = False
    return mix(hashes[whole]), counts


def distinct_shingles(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Every line's distinct shingles, ascending: the line's number above HASH_BITS bits of hash."""
    hashes, counts = window_hashes(codes, edges, SHINGLE)
    keys = np.sort((np.repeat(np.arange(len(counts), dtype=_U), counts) << _U(HASH_BITS)) | (hashes >> _U(64 - HASH_BITS)))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def minima(hashes: np.ndarray, counts: np.ndarray, n: int = ROWS * BANDS) -> np.ndarray:
    """The smallest hash of each line, none without any, under ``n`` random orders."""
    short = (hashes >> _U(16)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    return np.stack([np.minimum.reduceat((short ^ flip) * factor, starts) for flip, factor in zip(_FLIPS[:n], _FACTORS)])


def _band_keys(smallest: np.ndarray, way: int) -> np.ndarray:
    """One key for every ROWS minima of a line: lines by bands."""
    keys = np.zeros((BANDS, smallest.shape[1]), _U) + (np.arange(BANDS, dtype=_U) + _U(way * BANDS))[:, None]
    for row in smallest.reshape(BANDS, ROWS, -1).swapaxes(0, 1):
        keys = mix(keys * _BASE + row)
    return keys.T


def bands(column: pa.Array) -> pa.Array:
    """The keys by which similar lines meet, as a list per line; none for lines without a shingle."""
    codes, edges = characters(column)
    found, sizes = [np.empty(0, _U)], [np.empty(0, np.int64)]
    for low, high in slices(edges):
        part, inner = codes[edges[low]:edges[high]], edges[low:high + 1] - edges[low]
        sets = distinct_shingles(part, inner)
        size = np.bincount((sets >> _U(HASH_BITS)).astype(np.int64), minlength=high - low)
        wide, counts = window_hashes(part, inner, SIGNED_SHINGLE)
        lines, keys = [], []
        for way, (hashes, number, chosen) in enumerate([(sets << _U(64 - HASH_BITS), size, (size > 0) & (size < FEW)),
                                                        (wide, counts, (size >= MANY) & (counts > 0))]):
            if chosen.any():
                keys.append(_band_keys(minima(hashes[np.repeat(chosen, number)], number[chosen]), way).ravel())
                lines.append(np.repeat(np.flatnonzero(chosen), BANDS))
        if lines:
            of = np.concatenate(lines)
            found.append(np.concatenate(keys)[np.argsort(of, kind="stable")])
            sizes.append(np.bincount(of, minlength=high - low))
        else:
            sizes.append(np.zeros(high - low, np.int64))
    ends = np.cumsum(np.concatenate([[0], *sizes]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))


def sketches(column: pa.Array) -> pa.Array:
    """SKETCH minima of every line's shingles, each with its place in the lowest bits.

    The share of numbers that two lines have in common estimates their similarity.
    """
    codes, edges = characters(column)
    found = [np.empty((0, SKETCH), np.uint32)]
    for low, high in slices(edges):
        sets = distinct_shingles(codes[edges[low]:edges[high]], edges[low:high + 1] - edges[low])
        size = np.bincount((sets >> _U(HASH_BITS)).astype(np.int64), minlength=high - low)
        sketch = np.zeros((high - low, SKETCH), np.uint32)
        if len(sets):
            sketch[size > 0] = minima(sets << _U(64 - HASH_BITS), size[size > 0], SKETCH).T
        found.append((sketch & np.uint32(2**32 - SKETCH)) | np.arange(SKETCH, dtype=np.uint32))
    numbers = np.concatenate(found)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1) * SKETCH, pa.int32()), pa.array(numbers.ravel().view(np.int32)))


def similar(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Whether the shingle sets of two lines, row by row, have a Jaccard similarity of ``percent`` in a hundred."""
    a, a_edges = characters(left)
    b, b_edges = characters(right)
    out = np.zeros(len(left), bool)
    for low, high in slices(a_edges + b_edges):
        sets = [distinct_shingles(codes[edges[low]:edges[high]], edges[low:high + 1] - edges[low])
                for codes, edges in ((a, a_edges), (b, b_edges))]
        both = np.sort(np.concatenate(sets))
        per_line = lambda keys: np.bincount((keys >> _U(HASH_BITS)).astype(np.int64), minlength=high - low)
        common, total = per_line(both[1:][both[1:] == both[:-1]]), per_line(both)
        out[low:high] = (common > 0) & ((100 + percent) * common >= percent * total)
    return out
