"""Data-quality checks.  Each check returns the rows that violate it.

An empty result means the check passes.  :func:`check_suite` runs many
checks and reduces each to a failure count and a pass/fail status in one
result table; a failing check never stops the others.  Checks that look at one
row or value at a time are declared as :class:`ColumnCheck`; a suite reads each
model once for all of them.

Grouped checks (``group_by``) aggregate with partial, map-side combining, so
a group holding a large share of the rows never has to be gathered whole.
Row-count comparisons treat a group missing on one side as 0.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.keys import previous_values


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def unique(model: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring twice or more, with ``n_records``."""
    return (model.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def not_null(model: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL."""
    return model.filter(F.col(column).isNull())


def accepted_values(model: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-NULL values outside the list (exact comparison), with ``n_records``."""
    return (model.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
                 .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def relationships(model: DataFrame, column: str, to: DataFrame, field: str,
                  from_condition: str | Column | None = None,
                  to_condition: str | Column | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent; each side may be filtered first."""
    child = model if from_condition is None else model.filter(from_condition)
    parent = to if to_condition is None else to.filter(to_condition)
    keys = parent.select(F.col(field).alias("_mf_parent")).filter(F.col("_mf_parent").isNotNull()).distinct()
    return (child.filter(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_mf_parent"), "left_anti"))


def accepted_range(model: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return model.filter(F.coalesce(bad, F.lit(False)))


def at_least_one(model: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups without any non-NULL value, with ``non_null_count`` 0.

    Without grouping, an empty model gives one failing row.
    """
    agg = model.groupBy(*group_by).agg(F.count(column).alias("non_null_count"))
    return agg.filter(F.col("non_null_count") == 0)


def cardinality_equality(model: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs present on one side only, tagged ``a_minus_b`` / ``b_minus_a``.

    NULL is counted as a value.
    """
    a = model.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("n_records"))
    b = to.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("n_records"))
    return (a.subtract(b).select(F.lit("a_minus_b").alias("side"), column, "n_records")
             .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("side"), column, "n_records")))


def _grouped_counts(model: DataFrame, compare: DataFrame, group_by: Sequence[str]) -> DataFrame:
    a = model.groupBy(*group_by).agg(F.count(F.lit(1)).alias("model_count"))
    b = compare.groupBy(*group_by).agg(F.count(F.lit(1)).alias("compare_count"))
    if group_by:
        joined = a.join(b, list(group_by), "full")
    else:
        joined = a.withColumn("_mf", F.lit(1)).join(b.withColumn("_mf", F.lit(1)), "_mf", "full").drop("_mf")
    return joined.select(*group_by, F.coalesce("model_count", F.lit(0)).alias("model_count"),
                         F.coalesce("compare_count", F.lit(0)).alias("compare_count"))


def equal_rowcount(model: DataFrame, compare: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ; ``difference`` is the absolute difference."""
    counts = _grouped_counts(model, compare, group_by)
    return (counts.withColumn("difference", F.abs(F.col("model_count") - F.col("compare_count")))
                  .filter(F.col("difference") != 0))


def fewer_rows_than(model: DataFrame, compare: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where the model does not have strictly fewer rows; ``excess`` is the
    difference, or 1 on a tie."""
    counts = _grouped_counts(model, compare, group_by)
    diff = F.col("model_count") - F.col("compare_count")
    return (counts.filter(diff >= 0)
                  .withColumn("excess", F.when(diff == 0, F.lit(1)).otherwise(diff).cast("bigint")))


def equality(model: DataFrame, compare: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] = (), precision: int | None = None) -> DataFrame:
    """Distinct rows present on one side only, tagged ``a_minus_b`` or ``b_minus_a``.

    NULLs compare equal.  ``precision`` rounds numeric columns first.
    Different column sets are an error.
    """
    if compare_columns is None:
        a_cols = [c for c in model.columns if c not in exclude_columns]
        b_cols = [c for c in compare.columns if c not in exclude_columns]
        if sorted(c.lower() for c in a_cols) != sorted(c.lower() for c in b_cols):
            raise ValueError(f"column sets differ: {a_cols} vs {b_cols}")
        compare_columns = a_cols

    def prepared(df: DataFrame) -> DataFrame:
        out = []
        for c in compare_columns:
            col = F.col(c)
            if precision is not None and df.schema[c].dataType.typeName() in (
                    "decimal", "double", "float"):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(out)

    a, b = prepared(model), prepared(compare)
    return (a.subtract(b).select(F.lit("a_minus_b").alias("side"), *compare_columns)
             .unionByName(b.subtract(a).select(F.lit("b_minus_a").alias("side"), *compare_columns)))


def equality_failures(differences: DataFrame) -> DataFrame:
    """One ``failures`` count for the rows of :func:`equality`: all of them plus the imbalance between the sides."""
    first, second = (F.count_if(F.col("side") == side) for side in ("a_minus_b", "b_minus_a"))
    return differences.agg((F.count(F.lit(1)) + F.abs(first - second)).alias("failures"))


def expression_is_true(model: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return model.filter(~F.coalesce(e, F.lit(True)))


def mutually_exclusive_ranges(model: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that break ordering within their partition.

    A row fails when a bound is NULL, its lower bound is not below (or, with
    zero-length ranges allowed, not at most) its upper bound, or its upper
    bound against the next row's lower bound breaks ``<=`` (gaps allowed),
    ``=`` (not allowed) or ``<`` (required).  The next row (ordered by lower,
    then upper bound) comes from a range-partitioned ordering
    (:func:`previous_values` in reverse), so no partition is ordered in one task.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be allowed, not_allowed or required")
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    ordered = model.withColumn("_mf_bounds", F.struct(lo.alias("lo"), hi.alias("hi")))
    following = previous_values(ordered, "_mf_bounds", [lower_bound_column, "_mf_bounds"],
                                keys=list(partition_by), descending=True)
    checked = (following.withColumnRenamed(f"previous_{lower_bound_column}", "next_lower_bound")
                        .withColumn("_mf_last", F.col("previous__mf_bounds").isNull())
                        .drop("_mf_bounds", "previous__mf_bounds"))
    nxt = F.col("next_lower_bound")
    next_ok = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    own_ok = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    ok = (lo.isNotNull() & hi.isNotNull() & F.coalesce(own_ok, F.lit(False))
          & (F.col("_mf_last") | F.coalesce(next_ok, F.lit(False))))
    return checked.filter(~ok).drop("_mf_last")


def not_accepted_values(model: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct values that are in the forbidden list (exact comparison)."""
    return model.filter(F.col(column).isin(*values)).select(column).distinct()


def not_constant(model: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value, reported as ``column``."""
    agg = model.groupBy(*group_by).agg(F.count_distinct(column).alias("_mf_n"),
                                       F.min(column).alias(column))
    return agg.filter(F.col("_mf_n") == 1).drop("_mf_n")


def not_empty_string(model: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is empty (after trimming spaces, by default); NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return model.filter(c == "")


def not_null_proportion(model: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL share lies outside ``[at_least, at_most]``."""
    agg = model.groupBy(*group_by).agg(
        F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double")).alias("non_null_share"))
    share = F.col("non_null_share")
    return agg.filter((share < at_least) | (share > at_most))


def recency(model: DataFrame, field: str, as_of: _dt.datetime | str, datepart: str = "day",
            interval: int = 1, group_by: Sequence[str] = (),
            ignore_time_component: bool = False) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval.

    An empty model passes.
    """
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    ref = F.lit(as_of).cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), ref)
    most_recent = F.max(field)
    if ignore_time_component:
        threshold = threshold.cast("date")
        most_recent = F.max(F.col(field).cast("date"))
    agg = model.groupBy(*group_by).agg(most_recent.alias("most_recent"))
    return (agg.withColumn("threshold", threshold)
               .filter(F.col("most_recent").isNotNull() & (F.col("most_recent") < F.col("threshold"))))


def sequential_values(model: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      group_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is not the previous value plus the step; the first row of a group passes.

    The previous value comes from a range-partitioned ordering
    (:func:`previous_values`), so neither the whole model nor one large group
    is ordered in a single task.  Returns the rows with ``previous_<column>``.
    """
    with_prev = previous_values(model, column, [column], keys=list(group_by))
    p = F.col(f"previous_{column}")
    if datepart is None:
        expected = p + F.lit(interval)
    elif datepart.lower() == "day":
        expected = F.date_add(p, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), p)
    return with_prev.filter(p.isNotNull() & (F.col(column) != expected))


def unique_combination_of_columns(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column combinations occurring twice or more (NULLs group together), with ``n_records``."""
    return (model.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
                 .filter(F.col("n_records") > 1))


def assert_equal(model: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows where two columns differ; NULL on either side passes."""
    return model.filter(F.col(actual) != F.col(expected))


@dataclass(frozen=True)
class Check:
    """A named check: a function producing violations and how to count them.

    ``count_column`` sums a column of the violations instead of counting rows
    (for example the total ``difference`` of a row-count comparison).
    """

    name: str
    violations: Callable[[], DataFrame]
    count_column: str | None = None
    warn_after: int | None = None
    error_after: int = 0


@dataclass(frozen=True)
class ColumnCheck:
    """A named check on single rows or values of ``model``, which shares its scan with others.

    Use :func:`failing_rows`, :func:`repeated_values`, :func:`found_values` or :func:`orphans` to declare one.
    """

    name: str
    model: DataFrame
    kind: str
    applies: Column
    value: Column
    parent: DataFrame | None = None
    warn_after: int | None = None
    error_after: int = 0


def failing_rows(name: str, model: DataFrame, condition: str | Column, **thresholds) -> ColumnCheck:
    """Counts the rows for which ``condition`` is true."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return ColumnCheck(name, model, "rows", condition, F.lit(None), **thresholds)


def repeated_values(name: str, model: DataFrame, column: str, **thresholds) -> ColumnCheck:
    """Counts the non-NULL values that occur twice or more, as :func:`unique` returns them."""
    return ColumnCheck(name, model, "repeated", F.col(column).isNotNull(), F.col(column), **thresholds)


def found_values(name: str, model: DataFrame, column: str, condition: Column, **thresholds) -> ColumnCheck:
    """Counts the distinct non-NULL values among rows for which ``condition`` is true."""
    return ColumnCheck(name, model, "found", F.col(column).isNotNull() & condition, F.col(column), **thresholds)


def orphans(name: str, model: DataFrame, column: str, to: DataFrame, field: str, from_condition: Column | None = None,
            to_condition: Column | None = None, **thresholds) -> ColumnCheck:
    """Counts the rows whose non-NULL value is missing among ``field`` of ``to``, as :func:`relationships` returns them."""
    applies = F.col(column).isNotNull() if from_condition is None else F.col(column).isNotNull() & from_condition
    parent = to if to_condition is None else to.filter(to_condition)
    kind = model.schema[column].dataType
    return ColumnCheck(name, model, "orphans", applies, F.col(column), parent.select(F.col(field).cast(kind).alias("value")), **thresholds)


def _count_shared(checks: Sequence[ColumnCheck]) -> DataFrame:
    """``test_name, failures, warn_after, error_after`` of all checks, from one scan per model.

    A scan gives every value that some check looks at; equal ones are counted before they are shuffled.
    """
    spark = checks[0].model.sparkSession
    models: dict[int, list[int]] = {}
    for number, check in enumerate(checks):
        models.setdefault(id(check.model), []).append(number)
    looked_at = []
    for numbers in models.values():
        values = F.array(*[F.when(checks[n].applies, F.struct(F.lit(n).alias("number"), checks[n].value.cast("string").alias("value")))
                           for n in numbers])
        looked_at.append(checks[numbers[0]].model.select(F.explode(F.filter(values, lambda v: v.isNotNull())).alias("v")).select("v.*"))
    counted = functools.reduce(DataFrame.unionByName, looked_at).groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))

    failing = {"rows": F.col("n"), "repeated": (F.col("n") > 1).cast("bigint"), "found": F.lit(1), "orphans": F.col("n")}
    kinds = {kind: [n for n, check in enumerate(checks) if check.kind == kind] for kind in failing}
    parents = [checks[n].parent.filter("value is not null").select(F.lit(n).alias("number"), F.col("value").cast("string").alias("value"))
               for n in kinds["orphans"]]
    if parents:
        counted = counted.join(functools.reduce(DataFrame.unionByName, parents), ["number", "value"], "left_anti")
    measure = F.coalesce(*[F.when(F.col("number").isin(numbers), failing[kind]) for kind, numbers in kinds.items() if numbers])
    failures = counted.groupBy("number").agg(F.sum(measure).alias("failures"))
    declared = spark.createDataFrame([(n, c.name, c.warn_after, c.error_after) for n, c in enumerate(checks)],
                                     "number int, test_name string, warn_after long, error_after long")
    return declared.join(failures, "number", "left").select(
        "test_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "warn_after", "error_after")


def check_suite(checks: Sequence[Check | ColumnCheck]) -> DataFrame:
    """One row per check: ``test_name``, ``failures`` and ``status`` (pass, warn or fail)."""
    shared = [chk for chk in checks if isinstance(chk, ColumnCheck)]
    rows = [_count_shared(shared)] if shared else []
    for chk in checks:
        if isinstance(chk, Check):
            measure = (F.coalesce(F.sum(chk.count_column), F.lit(0)) if chk.count_column
                       else F.count(F.lit(1)))
            rows.append(chk.violations().agg(measure.cast("bigint").alias("failures")).select(
                F.lit(chk.name).alias("test_name"), "failures", F.lit(chk.warn_after).cast("bigint").alias("warn_after"),
                F.lit(chk.error_after).cast("bigint").alias("error_after")))
    status = (F.when(F.col("failures") > F.col("error_after"), "fail")
               .when(F.col("failures") > F.col("warn_after"), "warn").otherwise("pass"))
    return functools.reduce(DataFrame.unionByName, rows).select("test_name", "failures", status.alias("status"))
