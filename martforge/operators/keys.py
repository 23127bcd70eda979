"""Surrogate keys, global row numbers and dimension lookups.

A plain ``row_number()`` over an unpartitioned window runs in one task.
:func:`assign_dense_key` numbers rows globally without that bottleneck:
range-partition and sort on the key, materialise the result (range bounds
are sampled, so a re-run could cut elsewhere), count each partition, turn
the counts into offsets and add each row's position inside its partition.
Only one row per partition ever meets in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_root


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def assign_dense_key(df: DataFrame, order_by: Sequence[str | Column], name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ``order_by`` order, the same for any partitioning.

    ``order_by`` must be a total order on the rows (ties get an arbitrary but
    fixed order once materialised).  Use ``asc_nulls_last`` columns to put
    NULL keys last.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = _cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input twice (a sample for the bounds, then
    # the shuffle); keeping the input cached lets both reads share one
    # computation of whatever produced it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (source.repartitionByRange(n, *order)
                        .sortWithinPartitions(*order)
                        .withColumn("_mf_part", F.spark_partition_id())
                        .withColumn("_mf_pos", F.monotonically_increasing_id())
                        .checkpoint(eager=True))
    finally:
        source.unpersist()
    # One row per partition: how many rows it holds and where its ids start.
    sizes = ranged.groupBy("_mf_part").agg(F.count(F.lit(1)).alias("_mf_n"),
                                           F.min("_mf_pos").alias("_mf_first"))
    before = Window.orderBy("_mf_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_mf_offset", F.coalesce(F.sum("_mf_n").over(before), F.lit(0)))
    keyed = ranged.join(F.broadcast(offsets), "_mf_part")
    key = (F.col("_mf_offset") + F.col("_mf_pos") - F.col("_mf_first") + 1).cast("bigint")
    return (keyed.withColumn(name, key)
                 .drop("_mf_part", "_mf_pos", "_mf_n", "_mf_first", "_mf_offset"))


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "rank_no",
                limit: int | None = None) -> DataFrame:
    """Global 1-based row numbers in ``order_by`` order, optionally only the first ``limit``.

    With a limit the first rows are taken by a distributed top-k
    (``TakeOrderedAndProject``), so at most ``limit`` rows meet in one task.
    """
    order = _cols(order_by)
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return assign_dense_key(df, order, name).withColumn(name, F.col(name).cast("int"))


def add_unknown_member(dim: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append the Unknown row, typed like the dimension; absent columns are NULL."""
    row = dim.sparkSession.range(1).select([
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def lookup_key(facts: DataFrame, dim: DataFrame, on: Sequence[str], key: str,
               default: Any = -1, flag: str | None = None, dim_broadcast: bool = False) -> DataFrame:
    """Left join a dimension on natural key columns; a miss takes ``default``.

    ``flag``, when given, names a boolean column that is true where the key
    ended up as ``default``.  Broadcast only dimensions whose size is bounded
    by construction; others are left to the planner and AQE, which turns the
    join into a broadcast at run time when the side proves small.
    """
    side = dim.select(*on, F.col(key).alias("_mf_key"))
    if dim_broadcast:
        side = F.broadcast(side)
    joined = facts.join(side, list(on), "left")
    joined = joined.withColumn(key, F.coalesce(F.col("_mf_key"), F.lit(default)).cast(
        dim.schema[key].dataType)).drop("_mf_key")
    if flag:
        joined = joined.withColumn(flag, F.col(key) == F.lit(default))
    return joined


def previous_values(df: DataFrame, order_by: str | Column, columns: Sequence[str],
                    num_partitions: int | None = None, keys: Sequence[str] = (),
                    descending: bool = False) -> DataFrame:
    """Add ``previous_<c>`` for each column: its value on the preceding row of the same group.

    The same as ``lag`` over a window partitioned by ``keys`` (all rows when
    empty) and ordered by ``order_by``, without gathering a group in one task:
    rows are range-partitioned on (keys, order) and materialised; each
    partition takes ``lag`` inside each group's rows, and a group's first row
    in a partition takes the group's last row from the nearest earlier
    partition (one row per group and partition meets in one task).  With
    ``descending`` the order is reversed, which gives the following row's
    values (``lead``).  ``order_by`` may be a column expression such as a
    struct of several columns.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    o = F.col(order_by) if isinstance(order_by, str) else order_by
    order = [F.col(k).asc_nulls_first() for k in keys] + [o.desc_nulls_last() if descending else o.asc_nulls_first()]
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mf_part", F.spark_partition_id())
                .withColumn("_mf_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    inside = Window.partitionBy("_mf_part", *keys).orderBy("_mf_pos")
    lagged = ranged.select("*", *[F.lag(c).over(inside).alias(f"previous_{c}") for c in columns],
                           F.row_number().over(inside).alias("_mf_rank"))
    last = ranged.groupBy("_mf_part", *keys).agg(
        *[F.max_by(c, "_mf_pos").alias(f"_mf_last_{c}") for c in columns])
    before = Window.partitionBy(*keys).orderBy("_mf_part")
    carried = last.select(F.col("_mf_part").alias("_mf_carry_part"),
                          *[F.col(k).alias(f"_mf_carry_key_{k}") for k in keys],
                          *[F.lag(f"_mf_last_{c}").over(before).alias(f"_mf_carry_{c}") for c in columns])
    cond = [lagged["_mf_part"] == carried["_mf_carry_part"]] + [
        lagged[k].eqNullSafe(carried[f"_mf_carry_key_{k}"]) for k in keys]
    joined = lagged.join(carried, cond, "left")
    out = joined.withColumns({f"previous_{c}": F.when(F.col("_mf_rank") == 1, F.col(f"_mf_carry_{c}"))
                                                 .otherwise(F.col(f"previous_{c}")) for c in columns})
    return out.drop("_mf_part", "_mf_pos", "_mf_rank", "_mf_carry_part",
                    *[f"_mf_carry_key_{k}" for k in keys], *[f"_mf_carry_{c}" for c in columns])


def number_within_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                         name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys`` in ``order_by`` order.

    The same numbers as ``row_number()`` over a window partitioned by the
    keys, without gathering a group in one task: rows are range-partitioned
    on (keys, order) and materialised, so a very large group spans many
    partitions; each partition counts the rows it holds per group, a group's
    offset in a partition is the count of its rows in earlier partitions
    (one row per group and partition meets), and a row's number is that
    offset plus its position among the group's rows in its partition.  NULL
    keys form one group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys] + _cols(order_by)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (source.repartitionByRange(n, *order).sortWithinPartitions(*order)
                        .withColumn("_mf_part", F.spark_partition_id())
                        .withColumn("_mf_pos", F.monotonically_increasing_id())
                        .checkpoint(eager=True))
    finally:
        source.unpersist()
    segments = ranged.groupBy("_mf_part", *keys).agg(F.min("_mf_pos").alias("_mf_first"),
                                                     F.count(F.lit(1)).alias("_mf_n"))
    earlier = Window.partitionBy(*keys).orderBy("_mf_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_mf_before", F.coalesce(F.sum("_mf_n").over(earlier), F.lit(0)))
    seg = segments.select(F.col("_mf_part").alias("_mf_seg_part"),
                          *[F.col(k).alias(f"_mf_seg_{k}") for k in keys], "_mf_first", "_mf_before")
    cond = [ranged["_mf_part"] == seg["_mf_seg_part"]] + [ranged[k].eqNullSafe(seg[f"_mf_seg_{k}"]) for k in keys]
    joined = ranged.join(seg, cond)
    number = (F.col("_mf_before") + F.col("_mf_pos") - F.col("_mf_first") + 1).cast("int")
    return (joined.withColumn(name, number)
                  .drop("_mf_part", "_mf_pos", "_mf_first", "_mf_before", "_mf_seg_part",
                        *[f"_mf_seg_{k}" for k in keys]))
