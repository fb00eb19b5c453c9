"""Scoring a block of documents takes bounded memory for each of its tokens."""

import random
import tracemalloc

import pytest

pytest.importorskip("tidemark.llm")

import pyarrow as pa

from tidemark.llm import language_model


def test_memory_of_scoring_a_token():
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 50_000}" for _ in range(400)) for _ in range(500)]
    n = len(texts)
    docs = pa.table({"doc_id": list(range(n)), "text": texts, "learn": [True] * n, "block": pa.array([0] * n, pa.int32())})
    asked = language_model._ask(docs, 0)
    answers = pa.concat_tables([language_model._answer(asked.slice(i, 1)) for i in range(len(asked))])
    tracemalloc.start()
    try:
        scores = language_model._score(docs, answers, 0, 10**6, 30.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    per_token = peak / sum(scores["n_tokens"].to_pylist())
    assert per_token < 122, per_token
