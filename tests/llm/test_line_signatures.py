"""Line signatures against plain sets of shingles. All lines are invented."""

from __future__ import annotations

import random

import pyarrow as pa

from tests.llm.corpora import sentence
from tidemark.llm import line_signatures


def shingles(line: str) -> set[str]:
    return {line[i:i + 5] for i in range(len(line) - 4)}


def jaccard(a: str, b: str) -> float:
    both = shingles(a) | shingles(b)
    return len(shingles(a) & shingles(b)) / len(both) if both else 0.0


def edited(line: str, changes: int, rng: random.Random) -> str:
    letters = list(line)
    for _ in range(changes):
        letters[rng.randrange(len(letters))] = rng.choice("xyzéß語😀")
    return "".join(letters)


def pairs() -> list[tuple[str, str]]:
    """Lines of all lengths with copies that differ in a few characters, and odd ones."""
    rng = random.Random(7)
    lines = [sentence(i, rng.randint(1, 60)) for i in range(600)]
    found = [(line, edited(line, rng.randint(0, 1 + len(line) // 40), rng)) for line in lines]
    odd = [("", ""), ("abc", "abc"), ("é" * 40, "é" * 80), ("-" * 9, "-" * 5000), ("語" * 4 + "a", "語" * 4 + "b"),
           (sentence(1, 60000), sentence(1, 60000) + " more")]
    return found + odd


def test_similarity_equals_that_of_plain_sets():
    left, right = zip(*pairs())
    got = line_signatures.similar(pa.array(left), pa.array(right), 75)
    assert got.tolist() == [jaccard(a, b) >= 0.75 for a, b in zip(left, right)]
    sliced = line_signatures.similar(pa.array(left)[100:], pa.array(right)[100:], 75)
    assert sliced.tolist() == got.tolist()[100:]


def test_similar_lines_share_a_band_and_unlike_ones_do_not():
    left, right = zip(*pairs())
    a, b = (line_signatures.bands(pa.array(side)).to_pylist() for side in (left, right))
    met = [bool(set(x) & set(y)) for x, y in zip(a, b)]
    similar = [jaccard(x, y) >= 0.75 for x, y in zip(left, right)]
    assert sum(m for m, s in zip(met, similar) if s) >= 0.97 * sum(similar)
    assert not any(set(x) & set(y) for x, y in zip(a[:300], a[300:600]))


def test_sketches_of_similar_lines_share_half_their_numbers():
    left, right = zip(*pairs())
    a, b = (line_signatures.sketches(pa.array(side)).to_pylist() for side in (left, right))
    assert all(len(set(x) & set(y)) >= 16 for x, y, p, q in zip(a, b, left, right) if jaccard(p, q) >= 0.75)


def test_no_lines_give_no_signatures():
    none = pa.array([], pa.string())
    assert len(line_signatures.bands(none)) == len(line_signatures.sketches(none)) == 0
    assert len(line_signatures.similar(none, none, 75)) == 0
