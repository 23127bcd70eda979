"""Joins of texts whose sets of words overlap, through an index of their rarest words.

Two sets that are similar enough share at least one of their rarest words, so
only sets that meet at such a word are compared.  Each set takes part once,
however many rows carry it, and the joined rows are read back from storage, so
Spark can split the partition of a word that many sets have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def words_of(text: str | Column) -> Column:
    """Different words of a text, lower-cased and sorted: its longest runs of letters and digits."""
    runs = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(r"([\p{L}\p{Nd}]+)"))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _index(sets: DataFrame, counts: DataFrame, min_similarity: float) -> DataFrame:
    """``word, words, ranked`` for each of a set's rarest words; ``ranked`` has all of them, rarest first."""
    each = sets.select("words", F.explode("words").alias("word")).join(counts, "word")
    ranked = each.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    ranked = ranked.select("words", F.transform("ranked", lambda r: r["word"]).alias("ranked"))
    # A partner must hold this many of the words; the margin keeps rounding from raising the number.
    needed = F.ceil(F.size("ranked") * F.lit(float(min_similarity)) - F.lit(1e-9))
    rarest = F.slice("ranked", F.lit(1), (F.size("ranked") - needed + 1).cast("int"))
    return ranked.withColumn("word", F.explode(rarest))


def matching_word_sets(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of word sets, one from each side, with at least this share of common words.

    Both sides have a column ``words`` as :func:`words_of` gives it; sets that are
    NULL or empty match nothing.  Returns ``left_words, right_words, similarity``
    (words in both, divided by words in either), one row per pair of different sets.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    sides = [stored(df.select("words").filter(F.size("words") > 0).distinct(), "word-sets") for df in (left, right)]
    words = sides[0].unionAll(sides[1]).select(F.explode("words").alias("word"))
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    a, b = (stored(_index(side, counts, min_similarity), "word-index").alias(name) for side, name in zip(sides, "ab", strict=True))
    shorter, longer = F.least(F.size("a.words"), F.size("b.words")), F.greatest(F.size("a.words"), F.size("b.words"))
    met = a.join(b, (F.col("a.word") == F.col("b.word")) & (shorter / longer >= min_similarity))
    common = F.array_intersect("a.ranked", "b.ranked")
    size = F.size("common")
    # A pair can meet at several words; it counts where it meets first.
    return (met.select(F.col("a.words").alias("left_words"), F.col("b.words").alias("right_words"),
                       F.col("a.word").alias("word"), common.alias("common"))
               .filter(F.col("common")[0] == F.col("word"))
               .select("left_words", "right_words",
                       (size / (F.size("left_words") + F.size("right_words") - size)).alias("similarity"))
               .filter(F.col("similarity") >= min_similarity))
