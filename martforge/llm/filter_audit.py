"""Filter interaction audit: what each of several text filters removes, alone and after others.

A document is removed by a set of filters if it fails one of them, so the number
removed by every set (2^n of them) describes all orders in which the filters may
run.  Differences between two sets give what a step of an order removes.  The fair share
of a filter, its Shapley value, is the solution of a least-squares fit: shares that add up
to what all filters remove, and otherwise come closest to what each set
removes, weighted by set size.  Its normal equations are solved once in
fractions; as they are linear in the set counts, the solution holds for every part of a corpus.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm import common

#: Few words, few different words, many capitals, odd marks, a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

FEWEST_WORDS = 50
LEAST_PERCENT_DISTINCT = 65
MOST_PERCENT_CAPITALS = 5
_MARKS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that continue a character.
_CONTINUED = bytes(range(0x80, 0xC0))


def text_failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each."""
    words = text.split()  # bytes split at the six ASCII blanks only
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < FEWEST_WORDS)
            | (100 * len(set(words)) < LEAST_PERCENT_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_PERCENT_CAPITALS * characters) << 2
            | (_MARKS.search(text) is not None) << 3)


def share_weights(filters: int) -> np.ndarray:
    """Whole numbers W with ``W @ removed_by_set = filters! * Shapley values``; sets are bit masks.

    Minimises the sum over proper sets S of k(S) * (removed(S) - sum of the shares in S)^2, where
    k(S) = (n - 1) / (C(n, |S|) |S| (n - |S|)), under the condition that all shares add up to
    removed(all).  The condition enters with a multiplier as last unknown.
    """
    sets, last = 1 << filters, (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 1 + sets) for _ in range(filters + 1)]
    for chosen in range(1, last):
        size = chosen.bit_count()
        weight = Fraction(filters - 1, math.comb(filters, size) * size * (filters - size))
        members = [i for i in range(filters) if chosen >> i & 1]
        for i in members:
            rows[i][filters + 1 + chosen] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][filters + 1 + last] = Fraction(1)
    for at in range(filters + 1):
        pivot = next(r for r in range(at, filters + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [value / rows[at][at] for value in rows[at]]
        for r in range(filters + 1):
            if r != at and rows[r][at]:
                factor = rows[r][at]
                rows[r] = [a - factor * b for a, b in zip(rows[r], rows[at], strict=True)]
    scaled = [[value * math.factorial(filters) for value in row[filters + 1:]] for row in rows[:filters]]
    return np.array([[int(value) for value in row] for row in scaled], np.int64)


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents per source and set of failed filters.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``.  A null text is
    empty and a null source is the empty string.  A document is good or toxic if any label row of its
    id says 1.  A text is a copy if a smaller id has the same text; a missing id is neither
    smaller nor larger than another, and rows that repeat an id are no copies of each other.
    """
    common.require(docs, "doc_id", "text", "source")
    common.require(labels, "doc_id", "quality", "toxic")
    key = docs.schema["doc_id"].dataType
    known = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches):
            texts = common.text_bytes(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array([text_failures(t) for t in texts], pa.int32())], names=["doc_id", "part", "digest", "fails"])

    judged = known.mapInArrow(judge, f"doc_id {key.simpleString()}, part string, digest binary, fails int")
    judged = judged.groupBy("doc_id", "part", "digest", "fails").agg(F.count("*").alias("n"))
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    marked = judged.join(marks, "doc_id", "left").select(
        *judged.columns, *[(F.coalesce(F.col(c), F.lit(0)) == 1).alias(c) for c in ("quality", "toxic")])

    # Copies share the filters they fail, so a text needs only one row per part and label, however often it occurs.
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    texts = marked.groupBy("digest", "part", "fails", "quality", "toxic").agg(
        F.sum("n").alias("n"), F.min(own).alias("first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("earliest", earliest).withColumn(
        "originals", F.col("nameless") + F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct("fails", F.col("originals").alias("n")),
                              F.struct((F.col("fails") + COPY).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    return (texts.select("part", "quality", "toxic", split.alias("row")).select("part", "quality", "toxic", "row.*")
            .groupBy("part", "fails").agg(F.sum("n").alias("n"), *[
                F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
            .filter("n > 0"))


def order_effects(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from ``part, fails, n, good, toxic``.

    ``kept`` are left after the step, ``removed`` go at it, ``redundant`` fail its filter but went before,
    ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are removed at it, and ``shapley`` is
    what the filter removes in all orders together.  An empty table gives no rows.
    """
    count, sets = len(filters), 1 << len(filters)
    weights = share_weights(count)
    steps = [(order, step, order[step - 1], order[:step - 1]) for order in map("".join, itertools.permutations(filters))
             for step in range(1, count + 1)]
    own = np.array([filters.index(name) for _, _, name, _ in steps])
    before = np.array([sum(1 << filters.index(f) for f in earlier) for *_, earlier in steps])
    after = before | 1 << own
    orders, numbers = [s[0] for s in steps], [s[1] for s in steps]
    # Row: failed filters; column: a set of filters; 1 where the set removes such documents.
    hit = (np.arange(sets)[:, None] & np.arange(sets)[None] != 0).astype(np.int64)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch["part"].to_pylist(), batch["rows"].to_pylist(), strict=True):
                counts = np.zeros((3, sets), np.int64)
                for row in rows:
                    counts[:, row["fails"]] = row["n"], row["good"], row["toxic"]
                gone, good, toxic = counts @ hit
                removed = gone[after] - gone[before]
                values = [counts[0].sum() - gone[after], removed, gone[1 << own] - removed,
                          gone[-1] - gone[(sets - 1) ^ 1 << own], good[after] - good[before], toxic[after] - toxic[before],
                          (weights @ gone)[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), pa.array(orders), pa.array(numbers, pa.int32()), *map(pa.array, values)],
                    names=["part", "filter_order", "step", *names])

    parts = failures.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("rows"))
    return parts.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def source_filter_effects(spark: SparkSession, root: str) -> DataFrame:
    """Effects of five text filters in all 120 orders, per source of ``documents``."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return order_effects(count_failures(docs, labels))
