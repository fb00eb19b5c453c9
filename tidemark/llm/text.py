"""Words and hashes of texts, as NumPy arrays; used inside Arrow functions.

A word is a run of characters other than ASCII white space, and A-Z count as a-z. Hashes are
the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = 32
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.RandomState(20240229).randint(0, 2**63 - 1, 256).astype(_U) * _U(2) + _U(1)
_powers: dict[int, np.ndarray] = {}


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text of an Arrow string column; a null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.ones(max(1 << 16, 1 << (n - 1).bit_length()), _U)
        done = 1
        while done < len(have):
            have[done:2 * done] = have[:done] * _U(pow(base, done, 2**64))
            done *= 2
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U(32))


def window_hashes(tokens: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` words; of the whole, if there are fewer words.

    Differences of one running polynomial sum give all windows at once, so the work doesn't
    depend on the width.
    """
    if not tokens:
        return np.empty(0, _U)
    joined = np.frombuffer(b" ".join(tokens) + b" ", np.uint8)
    sums = np.zeros(len(joined) + 1, _U)
    np.cumsum(_BYTE_VALUES[joined] * _powers_of(_BASE, len(joined)), out=sums[1:])
    ends = np.flatnonzero(joined == SPACE) + 1
    starts = np.concatenate(([0], ends[:-1]))
    if len(tokens) > width:
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(joined))[starts])


def shingles(text: bytes, width: int) -> np.ndarray:
    """The text's set of distinct word windows, as ascending hashes."""
    return np.unique(window_hashes(words(text), width))


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's LONG."""
    return h.view(np.int64)
