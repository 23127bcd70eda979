"""Deterministic deduplication and occurrence numbering.

"First" always means the earliest by an explicit, total order (load time,
file path, position in the file), never whatever row a task sees first.

``row_number() == 1`` over a partitioned window is planned by Spark with a
partial ``WindowGroupLimit`` before the shuffle, so a hot key that holds a
large share of the rows is cut down to one row per map task before it is
exchanged; a single group never has to be gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.keys import number_within_groups

# Order that defines "first delivered" for CSV-landed rows.
CSV_FILE_ORDER = ("_loaded_at", "_source_file", "_file_row")


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_group(df: DataFrame, keys: Sequence[str | Column],
                    order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first under ``order_by``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return (df.withColumn("_mf_rn", F.row_number().over(w))
              .filter(F.col("_mf_rn") == 1)
              .drop("_mf_rn"))


def dedup_first(df: DataFrame, keys: Sequence[str | Column],
                order_by: Sequence[str | Column] = CSV_FILE_ORDER) -> DataFrame:
    """Earliest delivered row per natural key, by load time, file and row."""
    return first_per_group(df, keys, order_by)


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column],
                order_by: Sequence[str | Column]) -> DataFrame:
    """First row per group under any ordering, for example the latest version.

    Unlike ``dropDuplicates``, which keeps an arbitrary row, the survivor is
    fixed by ``order_by``.
    """
    return first_per_group(df, partition_by, order_by)


def number_occurrences(df: DataFrame, keys: Sequence[str],
                       order_by: Sequence[str | Column], name: str = "copy_no") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_by`` order.

    Every row keeps its number, so no group can be cut down before the
    shuffle; the numbering is distributed (:func:`number_within_groups`) so
    that a key holding a large share of the rows still spreads over tasks.
    """
    return number_within_groups(df, list(keys), order_by, name)


def flag_duplicates(df: DataFrame, keys: Sequence[str | Column],
                    order_by: Sequence[str | Column] = CSV_FILE_ORDER,
                    number_name: str = "copy_no", flag_name: str = "is_duplicate") -> DataFrame:
    """Keep every row; mark the second and later occurrences of each key."""
    numbered = number_occurrences(df, keys, order_by, number_name)
    return numbered.withColumn(flag_name, F.col(number_name) > 1)
