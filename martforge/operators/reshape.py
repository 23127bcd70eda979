"""Reshaping, unions and ordered outputs."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.keys import number_rows


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of conformed frames with the same columns, matched by name."""
    return functools.reduce(DataFrame.unionByName, frames)


def union_relations(frames: Sequence[DataFrame], names: Sequence[str] | None = None,
                    include: Iterable[str] | None = None, exclude: Iterable[str] | None = None,
                    source_column_name: str | None = "_source_relation",
                    column_override: Mapping[str, str] | None = None,
                    where: str | Column | None = None) -> DataFrame:
    """Union over the superset of columns.

    Columns appear in first-seen order and are matched case-insensitively;
    a column an input lacks is NULL there.  When inputs disagree on a
    column's type the first type seen wins and other values are cast to it;
    ``column_override`` sets the type of the columns it names instead.
    ``where`` filters each input before the union.
    ``source_column_name`` names a column holding each row's relation name.
    """
    if include is not None and exclude is not None:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include} if include is not None else None
    exc = {c.lower() for c in (exclude or ())}
    types = {c.lower(): t for c, t in (column_override or {}).items()}
    columns: dict[str, tuple[str, object]] = {}
    for df in frames:
        for f in df.schema.fields:
            k = f.name.lower()
            if k in exc or (inc is not None and k not in inc):
                continue
            columns.setdefault(k, (f.name, types.get(k, f.dataType)))
    names = list(names) if names is not None else [f"relation_{i}" for i in range(len(frames))]
    parts = []
    for df, rel in zip(frames, names):
        present = {c.lower(): c for c in df.columns}
        cols = [(F.col(f"`{present[k]}`") if k in present else F.lit(None)).cast(t).alias(name)
                for k, (name, t) in columns.items()]
        if source_column_name:
            cols.append(F.lit(rel).alias(source_column_name))
        parts.append((df if where is None else df.filter(where)).select(cols))
    return union_all(parts)


def like_to_regex(pattern: str) -> str:
    """A SQL ``LIKE`` pattern (``%`` and ``_`` wildcards) as a full-match regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "".join(out)


def tables_by_pattern(spark: SparkSession, table_pattern: str, exclude: str | None = None,
                      database: str | None = None) -> list[str]:
    """Registered table and view names matching a case-insensitive ``LIKE`` pattern, sorted.

    With ``database`` only tables of that namespace count (for example
    ``global_temp`` for global temporary views).
    """
    rx = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    ex = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    found = {t.name for t in spark.catalog.listTables(database)
             if (database is None or (t.database or "").lower() == database.lower())
             and rx.fullmatch(t.name) and not (ex and ex.fullmatch(t.name))}
    return sorted(found)


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str | None = None,
                     database: str | None = None) -> DataFrame | None:
    """Read every table whose name matches the pattern as one table (see :func:`union_relations`).

    Returns ``None`` when nothing matches.
    """
    names = tables_by_pattern(spark, table_pattern, exclude, database)
    if not names:
        return None
    qualified = [f"{database}.{n}" if database else n for n in names]
    return union_relations([spark.table(q) for q in qualified], names)


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence[str],
          measure: str | Column, then_value: str | Column | None = None,
          else_value: object = 0, cmp: str = "=", prefix: str = "", suffix: str = "",
          aggregate: Callable[[Column], Column] = F.sum) -> DataFrame:
    """One ``aggregate(case when column <cmp> value then measure else else_value end)`` per value.

    Unlike ``GroupedData.pivot`` an absent pair gives ``else_value`` (0), not NULL.
    ``aggregate`` is any aggregate function of one column, such as ``F.max`` or
    ``F.count_distinct``; counts need ``else_value=None``, as they also count zeros.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    then = m if then_value is None else (F.col(then_value) if isinstance(then_value, str) else then_value)
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    test = ops[cmp]
    aggs = [aggregate(F.when(test(F.col(column), F.lit(v)), then).otherwise(F.lit(else_value)))
            .alias(f"{prefix}{v}{suffix}") for v in values]
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, exclude: Sequence[str], remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value",
            cast_to: str = "string") -> DataFrame:
    """Columns to rows: ``exclude`` columns stay as ids, ``remove`` columns are dropped.

    Values are cast to ``cast_to``; NULL values stay as rows.
    """
    drop = set(remove) | set(exclude)
    values = [c for c in df.columns if c not in drop]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(list(exclude), values, field_name, value_name)


def column_values(df: DataFrame | None, column: str, max_records: int | None = None,
                  where: str | Column | None = None, default: Sequence[object] | None = None,
                  spark: SparkSession | None = None,
                  order_by: Sequence[Column] | None = None) -> DataFrame:
    """Distinct values of a column, most frequent first, with ``n_records`` and ``rank_no``.

    ``order_by`` ranks them otherwise, by the column or ``n_records``.  NULL counts as one value.  Ties break on the value, NULL last.  When the
    model is missing (``None``) or empty and ``default`` is given, the
    default values are returned in their order with ``n_records`` NULL.
    """
    if default is not None and (df is None or df.isEmpty()):
        session = spark or (df.sparkSession if df is not None else SparkSession.getActiveSession())
        rows = [(i + 1, None if v is None else str(v), None) for i, v in enumerate(default)]
        return session.createDataFrame(rows, f"rank_no int, `{column}` string, n_records bigint")
    if df is None:
        raise ValueError("no model and no default values")
    if where is not None:
        df = df.filter(where)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    order = [*(order_by or [F.col("n_records").desc()]), F.col(column).asc_nulls_last()]
    ranked = number_rows(counts, order, "rank_no", limit=max_records)
    return ranked.select("rank_no", column, "n_records")


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in key order with ``rank_no``; a distributed top-k."""
    ranked = number_rows(df, order_by, "rank_no", limit=n)
    return ranked.select("rank_no", *df.columns)


def sorted_output(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows ordered by ``keys`` ascending with NULLs last, for presentation.

    A global sort is a range-partitioned shuffle; apply it only to the final
    result a person reads, never inside a model.
    """
    return df.orderBy(*[(F.col(k) if isinstance(k, str) else k).asc_nulls_last() for k in keys])
