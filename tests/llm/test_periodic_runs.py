"""Periodic runs against a word-by-word search, on random and odd texts."""

import hashlib
import random

import numpy as np

from tests.llm.corpora import DOCS, frame, odd_texts, sentence
from tidemark.llm import periodic_runs, queries


def runs_by_brute_force(words, power=4, least=6):
    found = {}
    for p in range(1, len(words) // power + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if i > start and length >= max(power * p, least):
                found.setdefault((start, length), p)  # the smallest period comes first
            i += i == start or i + p < len(words)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_texts(count):
    """Texts over few words, of which most repeat a phrase somewhere."""
    rng, texts = random.Random(3), []
    for _ in range(count):
        n, kinds = rng.choice([1, 5, 6, 7, 40, 150]), rng.randint(1, 5)
        words = [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
        if n > 20:
            start, period = rng.randrange(n - 12), rng.randint(1, 7)
            for i in range(start, min(n, start + rng.randint(8, 90))):
                words[i] = words[start + (i - start) % period]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force(spark):
    phrase = sentence(5, 90)
    texts = random_texts(300) + odd_texts() + [f"{phrase} " * 5, "na " * 70_000, "  " * 8, "a\rb\x0b" * 4]
    docs = frame(spark, texts).withColumnsRenamed({"lang": "runs", "source": "start"})
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = [(0, 70_000, 1)] if len(words) == 70_000 else runs_by_brute_force(words)
        assert [tuple(r) for r in got[i]["runs"]] == want
        gone = {j for s, n, p in want for j in range(s + p, s + n)}
        assert got[i]["text"].encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)


def test_agreement_equals_reading_on():
    rng = np.random.default_rng(4)
    sequence = np.concatenate([np.tile(rng.integers(0, 2, 29), 12), rng.integers(0, 2, 300), [9]])
    agreement = periodic_runs.Agreement(sequence)
    i, j = rng.integers(0, len(sequence), (2, 4000))
    i, j = i[i != j], j[i != j]
    for a, b, n in zip(i, j, agreement(i, j)):
        same = sequence[a:len(sequence) - max(0, b - a)][:len(sequence) - max(a, b)] == sequence[b:][:len(sequence) - max(a, b)]
        assert n == (len(same) if same.all() else same.argmin())


def test_digests_name_the_strongest_run(spark):
    texts = ["x y x y x y x y z z z z z z z z", "plain words", None]
    docs = spark.createDataFrame([(i, t, "en", "src", 0) for i, t in enumerate([*texts, texts[0]])], DOCS)
    rows = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("x y z"))
    assert tuple(rows[1]) == (1, 0, None, None, None, None, sha(""), sha("plain words"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[3])[1:] == tuple(rows[0])[1:]


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCS)).count() == 0
