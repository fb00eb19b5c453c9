"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from tests.llm.corpora import DOCS, frame, odd_texts
from tidemark.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_brute_force(texts, ratio=5):
    lower = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts():
    """Words over few letters, so that many are one edit apart, in very different numbers."""
    rng = random.Random(8)
    texts = [" ".join([("".join(rng.choice("abÀ") for _ in range(rng.randint(5, 8))))] * rng.choice([1, 2, 5, 30, 160])) for _ in range(250)]
    chain = ["letter " * 4000, "lettter " * 700, "LETTTERS " * 130, "letttersé " * 25, "lettersé " * 5]
    return texts + chain + ["ÉCOLES Écoles écoles " * 5, "under_score snake_case " * 6]


def test_variants_equal_brute_force(spark):
    texts = made_up_texts() + odd_texts()
    docs = frame(spark, texts).withColumnsRenamed({"lang": "word", "source": "n"})
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == variants_by_brute_force(texts)
    assert {r[0]: r[2] for r in got}["letttersé"] == "letter"


def test_tables_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling.spelling_variants(frame(spark, [None, "", "short words only"])).count() == 0
