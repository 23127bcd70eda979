"""Table generators: calendars, date spines and number series.

Rows come from ``spark.range``, which splits the id range across tasks, so
long spines are generated in parallel rather than by one recursive step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIXED_STEP = {"second": _dt.timedelta(seconds=1), "minute": _dt.timedelta(minutes=1),
               "hour": _dt.timedelta(hours=1), "day": _dt.timedelta(days=1),
               "week": _dt.timedelta(weeks=1)}
_MONTH_STEP = {"month": 1, "quarter": 3, "year": 12}
_SPARK_UNIT = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
               "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}


def _as_date(d: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def calendar_days(spark: SparkSession, start: _dt.date | str, end: _dt.date | str,
                  name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"calendar start {s} is after its end {e}")
    n = (e - s).days + 1
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def date_spine(spark: SparkSession, datepart: str, start_date: _dt.date | str,
               end_date: _dt.date | str) -> DataFrame:
    """One row per period start from ``start_date`` while before ``end_date`` (end excluded).

    The column is ``date_<datepart>``: a date for day and coarser parts, a
    timestamp for hour and finer.  An end at or before the start gives no rows.
    """
    part = datepart.lower()
    if part not in _SPARK_UNIT:
        raise ValueError(f"unsupported datepart {datepart!r}")
    s = _dt.datetime.combine(_as_date(start_date), _dt.time())
    e = _dt.datetime.combine(_as_date(end_date), _dt.time())
    if e <= s:
        n = 0
    elif part in _FIXED_STEP:
        step = _FIXED_STEP[part]
        n = -(-(e - s) // step)
    else:
        months = (e.year - s.year) * 12 + (e.month - s.month) + 1
        n = -(-months // _MONTH_STEP[part]) + 1
    start_ts = F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    ts = F.timestamp_add(_SPARK_UNIT[part], F.col("id"), start_ts)
    end_ts = F.lit(e.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    rows = spark.range(n).select(ts.alias("_ts")).filter(F.col("_ts") < end_ts)
    value = F.col("_ts").cast("date") if part in ("day", "week", "month", "quarter", "year") else F.col("_ts")
    return rows.select(value.alias(f"date_{part}"))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..``upper_bound`` in ``generated_number``; a bound below 1 is an error."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))
