"""Spelling variants: words one letter apart from a far more frequent word.

A permuterm index lists every rotation of every word, closed by a terminator that is rotated with
it. Seen from an edited letter, the rotation that starts behind it holds the rest of the word
unchanged. So two words that differ by one replaced letter have rotations that agree up to
their last letter, and a word that lacks one letter of another has a rotation that is the
other's without its last letter. Sorting all rotations brings both together, and each group of
the sort holds at most one word per letter of the alphabet, however large the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import discard, stage

LETTER = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "$"  # not a letter


def frequent_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """word and n: words of ``least_letters`` letters or more that occur ``least_count`` times or more.

    A word is a whole run of Latin letters, with A-Z as a-z.
    """
    letters = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTER}{{{least_letters},}})"), F.lit(1))
    as_written = docs.select(F.explode(letters).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (as_written.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _rotations(words: DataFrame) -> DataFrame:
    """Each rotation of each word, under itself and under itself without its last letter.

    ``rest`` is what it is listed under; ``letter`` is the letter left out, null for whole
    rotations. ``first`` marks the first of several equal letters in a row: leaving out any of
    them gives the same word, so only that one counts as an insertion.
    """
    size, at = F.length("word"), F.col("at")
    whole = words.withColumn("at", F.explode(F.sequence(F.lit(0), size))).select(
        F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)")).alias("rest"),
        F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"), "word", "n")
    cut = words.withColumn("at", F.explode(F.sequence(F.lit(1), size))).select(
        F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at - 1)")).alias("rest"),
        F.expr("substring(word, at, 1)").alias("letter"),
        ((at == 1) | (F.expr("substring(word, at, 1)") != F.expr("substring(word, at - 1, 1)"))).alias("first"), "word", "n")
    return whole.unionByName(cut)


def _best(condition: Column) -> Column:
    """The most frequent word where the condition holds, the smallest of several, as a minimum."""
    return F.min(F.when(condition, F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best: how many words are one edit away, and the most frequent of them.

    An edit inserts, deletes or replaces one letter. Words without such a neighbour are left out.
    """
    group = Window.partitionBy("rest")
    sorted_group = group.orderBy("letter")
    is_cut = F.col("letter").isNotNull()
    inserted = is_cut & F.col("first")
    scanned = _rotations(words).withColumns({
        "size": F.count("*").over(group),
        "cuts": F.count("letter").over(group),
        "wholes": F.count(F.when(~is_cut, 1)).over(group),
        "insertions": F.count(F.when(inserted, 1)).over(group),
        "before": _best(is_cut).over(sorted_group.rowsBetween(Window.unboundedPreceding, -1)),
        "after": _best(is_cut).over(sorted_group.rowsBetween(1, Window.unboundedFollowing)),
        "shorter": _best(~is_cut).over(group),
        "longer": _best(inserted).over(group),
    }).where("size > 1")
    near = F.when(is_cut, F.col("cuts") - 1 + F.when(inserted, F.col("wholes")).otherwise(0)).otherwise(F.col("insertions"))
    best = F.when(is_cut, F.least("before", "after", F.when(inserted, F.col("shorter")))).otherwise(F.col("longer"))
    return (scanned.select("word", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the word it is a variant of: word, form, root, n, n_near and form_n.

    ``form`` is the word's most frequent neighbour one letter away, if that occurs at least
    ``ratio`` times as often; of equally frequent ones, the smallest in code-point order. Following
    forms leads to ``root``, which is the word itself if it has none. Documents without text
    have no words; repeated rows count each time; only ``text`` is read.
    """
    words = stage(frequent_words(docs, least_letters, least_count), "frequent-words")
    best_n = -F.col("best.less")
    is_variant = best_n >= ratio * F.col("n")
    found = stage(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_variant, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, best_n).alias("form_n")), "word-forms")
    discard(words)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the count, so paths are short; every round doubles what is followed.
    most = found.agg(F.max("n")).first()[0] or 0
    length = 0
    while least_count * ratio ** (length + 1) <= most:
        length += 1
    for _ in range((max(length, 1) - 1).bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        discard(roots)
        roots = followed
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
