"""Each corpus operator against a brute-force version or an exact round trip, with odd rows."""

import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import DOCS, frame, odd_texts, sentence
from tidemark.llm import (
    components,
    language_model,
    lines,
    mixing,
    packing,
    passages,
    quality,
    rules,
    search,
    sharding,
    similar_documents,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, odd_texts()).withColumns({"node": F.lit(1), "shard": F.lit(2), "copy": F.lit(3), "id": F.lit(4)}).cache()


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert sharding.shard(none, 3).count() == 0
    assert mixing.mix(none).count() == 0
    assert rules.judge(none).count() == 0
    assert lines.deduplicate_lines(none).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    found = search.top_k(search.quantized(vectors), F.lit(True))
    assert found is None or found.count() == 0
    assert packing.pack(packing.token_pieces(none, TOKENIZER, 1)).count() == 0


def test_packing_round_trip(odd):
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(TOKENIZER), odd_texts()
    rows = packing.pack(packing.token_pieces(odd, TOKENIZER, 1, window=256), window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [x for r in sorted(by_doc[i], key=lambda r: r["start"]) for x in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 65, 300))[::-1]
    numbers, offsets = packing.best_fit_decreasing(lengths, 64)
    room: list[int] = []
    for length, number, offset in zip(lengths, numbers, offsets):
        fits = [r for r in room if r >= length]
        if fits:
            assert room[number] == min(fits)
        else:
            assert number == len(room)
            room.append(64)
        assert offset == 64 - room[number]
        room[number] -= length


def test_shards_keep_equal_texts_together_and_bytes_even(spark):
    texts = [sentence(i % 400, 5 + i % 50) for i in range(900)] + odd_texts()
    rows = sharding.shard(frame(spark, texts), shards=4).collect()
    home, load, slots = {}, Counter(), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 8 and r["text_crc32"] == zlib.crc32(text.encode())
        assert home.setdefault(text, r["shard"]) == r["shard"]
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = [load[s] for s in load if load[s] < max(load.values())]
    assert max(rest) - min(rest) < 1000  # one text alone outweighs a fourth of all


def test_poisson_counts_have_the_wanted_mean_and_repeat(spark):
    rows = spark.range(20_000).select(*[mixing.poisson_count(F.lit(rate), F.col("id")).alias(f"r{i}")
                                        for i, rate in enumerate((0.0, 0.3, 4.0, 100.0))])
    found = rows.agg(*[f(c) for c in rows.columns for f in (F.avg, F.var_samp)]).first()
    for i, rate in enumerate((0.0, 0.3, 4.0, 100.0)):
        assert found[2 * i] == pytest.approx(rate, rel=0.03) and found[2 * i + 1] == pytest.approx(rate, rel=0.06)


def test_mixing_reaches_target_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "en", "big" if i % 10 else None, 99) for i in range(6000)], DOCS)
    mixed = mixing.mix(docs, {"big": 1.0})
    assert mixed.where("source is null").count() == 0 and mixed.count() == pytest.approx(6000, rel=0.05)
    even = mixing.mix(docs, temperature=1e9).groupBy("source").count().collect()
    assert {r["source"] for r in even} == {"big", None} and all(r["count"] == pytest.approx(3000, rel=0.1) for r in even)
    again = [r["doc_id"] for r in mixing.mix(docs, {"big": 1.0}).select("doc_id").collect()]
    assert sorted(again) == sorted(r["doc_id"] for r in mixed.select("doc_id").collect())


def test_quality_learns_to_reject_what_looks_different(spark):
    good = [sentence(i, 60) for i in range(300)]
    bad = [sentence(i, 60).upper().replace(" ", "!! ") for i in range(300, 400)]
    docs = frame(spark, good + bad + odd_texts())
    model = quality.fit(docs, docs.where("doc_id < 150").select("doc_id"), prior=0.75)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score("text", model)).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([scores[i] >= 0.7 for i in range(150, 300)]) > 0.9
    assert np.mean([scores[i] >= 0.7 for i in range(300, 400)]) < 0.1


def test_rules_count_as_a_plain_reading_does(odd):
    texts = odd_texts()
    for r in rules.judge(odd).collect():
        text = texts[r["doc_id"]] or ""
        tokens = text.encode().split()
        windows = Counter(tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7))
        repeated = {j for i in range(len(tokens) - 7) if windows[tuple(tokens[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert r["n_words"] == len(tokens) and r["n_repeat_words"] == len(repeated)
        assert r["word_chars"] == sum(len(w.decode()) for w in tokens)
        assert r["base_failed"] == (len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))
        assert not (r["base_failed"] and r["kept"])
    assert rules.repeated_words(b"a b c d e f g h a b c d e f g h".split()) == 16


def test_rules_reject_symbols_and_keep_prose(spark):
    prose = [sentence(i, 80) for i in range(40)]
    noise = [" ".join(w + "###" for w in sentence(i, 80).split()) for i in range(40, 44)]
    kept = {r["doc_id"]: r["kept"] for r in rules.judge(frame(spark, prose + noise)).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, 44))


def test_top_k_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(120)]
    rows = [*vectors, (200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4)]
    table = search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = search.top_k(table, F.col("vec_id") % 10 == 0, k=5, block=5).collect()
    want = []
    for q, v in vectors[::10]:
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)}


def groups_by_brute_force(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in enumerate(sets)}


def near_copies(count, size, changes):
    """Copies of one text with ``changes`` different words replaced in each."""
    base, out = sentence(77, size).split(), []
    for i in range(count):
        rng, copy = np.random.default_rng(i), list(base)
        for at in rng.choice(size, changes, replace=False):
            copy[at] = f"new{i}x{at}"
        out.append(" ".join(copy))
    return out


def test_similar_documents_equal_brute_force(spark):
    short = [" ".join("abcdefghijkl"[i:i + n]) for i in range(3) for n in range(1, 11)]
    texts = odd_texts() + short + near_copies(60, 150, 2) + near_copies(60, 150, 4) + near_copies(20, 11, 1)
    got = {tuple(r) for r in similar_documents.similar_documents(frame(spark, texts)).collect()}
    assert got == groups_by_brute_force(texts)


def test_near_copies_go_by_id_and_text(spark):
    copied, unique = sentence(15, 60), sentence(16, 60)
    rows = [(1, copied), (2, copied + " more"), (2, unique), (3, sentence(17, 60)), (3, sentence(17, 60)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], DOCS)
    left = corpus_pipeline.drop_similar_documents(spark, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, left)) == Counter([(1, copied), (2, unique), (3, sentence(17, 60)), (4, None), (5, "")])


def test_passages_that_repeat_are_found_once_and_others_left(spark):
    shared = sentence(900, 70)
    edited = shared.split()
    edited[30] = "other"
    texts = [f"{sentence(i, 60)}\n{shared if i % 2 else ' '.join(edited)}\nshort line" for i in range(20)] + [sentence(99, 80), None, ""]
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r["doc_id"], r["passage"]) for r in rows} == {(i, 1) for i in range(20)}
    assert [r["doc_id"] for r in rows if not r["removed"]] == [0] and {r["first_doc_id"] for r in rows} == {0}


def test_passages_are_found_across_line_ends_and_inside_longer_lines(spark):
    shared = sentence(901, 60).split()
    wrapped = "\n".join(" ".join(shared[i:i + 12]) for i in range(0, 60, 12))
    texts = [f"{sentence(1, 90)} {' '.join(shared)} {sentence(2, 90)}", f"{sentence(3, 20)}\n{wrapped}\n{sentence(4, 20)}",
             f"{sentence(5, 70)} {' '.join(shared)}", " ".join(shared[:49]), "na " * 80]
    rows = {(r["doc_id"], r["passage"], r["start"], r["n_words"], r["first_doc_id"], r["removed"])
            for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert rows == {(0, 0, 90, 60, 0, False), (2, 0, 70, 60, 0, True)} | {(1, i, 0, 12, 0, True) for i in range(1, 6)}


def test_lines_leave_one_of_each_near_equal_group(spark):
    line = sentence(11, 40)
    texts = [f"{line}\n\n{sentence(i, 12)}" for i in range(5)] + [line + " more", "ab", "ab", None, "", sentence(50, 30)]
    out = {r["doc_id"]: r for r in lines.deduplicate_lines(frame(spark, texts)).collect()}
    assert out[0]["text"] == texts[0] and out[0]["removed_lines"] == 0
    assert all(out[i]["text"] == "\n" + sentence(i, 12) for i in range(1, 5))
    assert [out[i]["text"] for i in range(5, 11)] == ["", "ab", "", None, "", sentence(50, 30)]


def test_blank_lines_of_any_kind_and_odd_columns_stay(spark):
    texts = ["first line here\r\n\r\n\t\nlast line of one\r", "another one\r\n\r\n\t\n \x0b\nlast line of two\r", None, "", "ab\n" * 9000]
    docs = frame(spark, texts).withColumnsRenamed({"lang": "_text", "source": "places"}).withColumns({"doc": F.lit(1), "row": F.lit(2), "a.b": F.lit(3)})
    rows = {r["doc_id"]: r for r in lines.deduplicate_lines(docs).collect()}
    assert [rows[i]["text"] for i in range(4)] == texts[:4] and rows[4]["text"] == "ab\n" and rows[4]["removed_lines"] == 8999
    assert lines.deduplicate_lines(docs).columns == [*docs.columns, "removed_lines"]


def test_near_equal_lines_without_spaces_meet_wherever_they_differ(spark):
    line = sentence(12, 40).replace(" ", "")
    texts = [line, "#" + line[1:], line[:-1] + "#", "abcdefghi", "abcdefghij", "abcdefgh"]
    left = [r["text"] for r in lines.deduplicate_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert left == [line, "", "", "abcdefghi", "", ""]


def test_lines_that_repeat_themselves_match_by_their_distinct_shingles(spark):
    phrase = sentence(13, 12) + " "
    texts = ["-" * 40, "-" * 80, phrase * 2, phrase * 4]
    left = [r["text"] for r in lines.deduplicate_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], "", texts[2], ""]


def test_lines_that_meet_only_beside_an_unlike_line_are_compared(spark):
    common = sentence(14, 6)
    pairs = [f"{common} {sentence(i, 14)}" for i in range(200, 400)]
    texts = pairs + [line + " more" for line in pairs]
    gone = {r["doc_id"]: r["removed_lines"] for r in lines.deduplicate_lines(frame(spark, texts)).collect()}
    assert gone == {i: int(i >= 200) for i in range(400)}


def test_language_model_matches_plain_recursion_and_sums_to_one(spark):
    texts = [sentence(i % 7, 30) for i in range(30)] + odd_texts()
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    learned = [[*words(t), None] for i, t in enumerate(texts) if i % 5]
    grams = Counter(tuple(text[i:i + k]) for text in learned for k in range(1, language_model.ORDER + 1)
                    for i in range(len(text) - k + 1))
    counts = {g[0]: c for g, c in grams.items() if len(g) == 1}
    n, v, prior = sum(counts.values()), len(counts), language_model.PRIOR

    def chance(context, word):
        if not context:
            return (counts.get(word, 0) + 1) / (n + v + 1)
        return (grams[(*context, word)] + prior * chance(context[1:], word)) / (grams[context] + prior)

    for context in ((), tuple(learned[0][:1]), tuple(learned[0][:2]), (b"never", b"seen")):
        assert sum(chance(context, w) for w in [*counts, b"unseen"]) == pytest.approx(1)
    for i in range(len(texts)):
        text, row = [*words(texts[i]), None], rows[i]
        score = sum(np.log10(chance(tuple(text[max(0, j - language_model.ORDER + 1):j]), w)) for j, w in enumerate(text))
        assert row["score"] == pytest.approx(score)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in text))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in counts for w in text), n)
    assert len(rows) == len(texts)


def test_idle_workers_let_go_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(packing, "IDLE_SECONDS", 0.5)
    with packing._tokenizer(TOKENIZER) as first:
        assert b"".join(first.encode(["a b"]))
    with packing._tokenizer(TOKENIZER) as second:
        assert second is first
        time.sleep(0.8)
        assert TOKENIZER in packing._tokenizers
    time.sleep(0.8)
    assert TOKENIZER not in packing._tokenizers
