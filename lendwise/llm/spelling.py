"""Words that differ by one inserted, deleted or replaced character, found in a permuterm index.

A word is closed with a terminator and rotated to every position.  Two words
that differ by one replaced character have rotations that are alike but for
their last character.  If a word lacks one character of another, one of its
rotations is the other's without that last character.  So all rotations are
sorted by what comes before the edited character, and every word finds its
neighbours beside it.

A group holds at most one word for each character of the alphabet, and one
without any, so that no group grows with the corpus.  Pairs are never written
out: each word takes a count and its best neighbour from each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendwise.llm.staging import staged

#: Closes a word before it is rotated; sorts before every other character.
TERMINATOR = "\0"

#: Longest runs of Latin letters with or without marks.
LETTERS = r"[A-Za-zÀ-ÿ]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each match of ``pattern`` occurs in the whole texts, with A-Z in lower case.

    Null and empty texts have no words; repeated rows count each time.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("word"))
    # Counted as written first, so that few words are left to be put in lower case.
    counted = found.groupBy("word").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, as a whole and without its last character.

    ``key`` is the rotation or what is left of it, ``whole`` tells which, and
    ``counts`` is false where the same two words also meet in another group:
    a character taken from a row of equal ones counts only as the first.
    """
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    turned = turned.select("word", "n", "at", F.expr("substring(word, at + 1)").alias("tail"), F.expr("left(word, at)").alias("head"))
    rest, last = F.expr("left(head, at - 1)"), F.right("head", F.lit(1))
    key = lambda head: F.concat("tail", F.lit(TERMINATOR), head).alias("key")
    forms = F.array(
        F.struct(key("head"), F.lit(True).alias("whole"), F.lit(True).alias("counts")),
        F.struct(key(rest), F.lit(False).alias("whole"), (F.right(rest, F.lit(1)) != last).alias("counts")),
    )
    return turned.select("word", "n", "at", F.inline(forms)).where("whole OR at > 0").drop("at")


def _better_first(n: Column, word: Column) -> Column:
    """Sorts by the larger n, then by the smaller word."""
    return F.struct((-n).alias("least"), word.alias("word"))


def _neighbours(words: DataFrame) -> DataFrame:
    """Per word and group: the number of its neighbours there that no other group counts, and the best of all."""
    group = Window.partitionBy("key")
    best_first = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = _better_first(F.col("n"), F.col("word"))
    seen = _rotations(words).select(
        "word",
        "whole",
        "counts",
        F.count("*").over(group).alias("size"),
        F.max("whole").over(group).alias("has_whole"),
        F.count_if(~F.col("whole") & F.col("counts")).over(group).alias("counted"),
        F.first(rank).over(best_first).alias("best"),
        F.nth_value(rank, 2).over(best_first).alias("second"),
    )
    others = F.col("size") - 1 - F.col("has_whole").cast("int")
    near = F.when(F.col("whole"), F.col("counted")).otherwise(others + (F.col("has_whole") & F.col("counts")).cast("int"))
    best = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    return seen.where("size > 1").select("word", near.alias("near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word reached by following ``form``.

    Each pass doubles the steps taken.  As every step leads to a word several
    times as frequent, a few passes reach the end.
    """
    current = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        current = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return current


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of.

    ``words`` has distinct, non-null ``word`` and their frequency ``n``.  Two
    words are near if one inserted, deleted or replaced character turns one
    into the other.  Returns ``word``, ``n``, ``n_near`` (near words), ``form``
    (the near word with the largest n, ties to the smaller word, if that n is at
    least ``ratio`` times the word's own, which must be above 1), ``form_n`` and
    ``root`` (where following the forms ends; the word itself if it has none).

    An empty table gives an empty result.  Words must not hold the character
    U+0000.  The work on one word grows with the square of its length.
    """
    words = staged(words.select("word", "n"), "words")
    alone = words.select("word", F.lit(0).cast("long").alias("near"), F.lit(None).alias("best"), "n")
    met = _neighbours(words).withColumn("n", F.lit(None).cast("long"))
    near = alone.withColumn("best", F.col("best").cast(met.schema["best"].dataType)).unionByName(met)
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.least") >= ratio * F.col("n")
    found = staged(
        found.select(
            "word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.least")).alias("form_n")
        ),
        "variants",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    joined = found.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
