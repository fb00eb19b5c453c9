"""Small made-up document tables for tests; all texts are invented."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, non-ASCII and very long texts, and near copies."""
    base = sentence(1, 120)
    edited = base.split()
    edited[60] = "changed"
    return [None, "", "  \n\t ", "one", "One", "a b c d", "a b c d e", base, base, base.upper(), " ".join(edited),
            "é" * 40 + " ñandú\x1cß", sentence(2, 30) + "\n" + base, sentence(3, 9000), sentence(4, 60) + "\r\n" + sentence(5, 60)]


def frame(spark, texts: list[str | None], **columns):
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
