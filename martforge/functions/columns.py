"""General column operators: projection helpers, keys, arithmetic and URL parts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder that stands for NULL inside a hashed surrogate key.
SURROGATE_NULL_TOKEN = "<null>"

# Earth radius in miles, and miles to kilometres, for great-circle distances.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934

# Scheme prefixes removed before taking a URL's host or path.
HOST_PREFIXES = ("android-app://", "http://", "https://")
PATH_PREFIXES = ("http://", "https://")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star(df: DataFrame, except_: Iterable[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """Every column but the excluded ones (compared case-insensitively), renamed.

    Naming an absent column in ``except_`` is not an error.
    """
    drop = {c.lower() for c in except_}
    return df.select([F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}")
                      for c in df.columns if c.lower() not in drop])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Turn exact empty strings into NULL in every string column."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in string_cols})


def surrogate_key(fields: Sequence[str | Column], null_token: str = SURROGATE_NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; NULL becomes ``null_token``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(fields: Sequence[str | Column]) -> Column:
    """Row-wise sum with NULL counting as 0."""
    total = None
    for c in fields:
        term = F.coalesce(_col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def safe_subtract(fields: Sequence[str | Column]) -> Column:
    """First field minus the others, NULL counting as 0."""
    first, *rest = fields
    result = F.coalesce(_col(first), F.lit(0))
    for c in rest:
        result = result - F.coalesce(_col(c), F.lit(0))
    return result


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives NULL instead of an error when the divisor is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def width_bucket(expr: str | Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below ``min_value``, ``num_buckets + 1`` at or above the top."""
    return F.width_bucket(_col(expr).cast("double"), F.lit(float(min_value)),
                          F.lit(float(max_value)), F.lit(num_buckets))


def haversine_distance(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                       lon2: str | Column, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in ``mi`` or ``km``."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def _strip_prefixes(c: Column, prefixes: Iterable[str]) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: str | Column) -> Column:
    """Host of a URL, with or without a scheme: text before the first ``/`` and ``?``."""
    s = _strip_prefixes(_col(url), HOST_PREFIXES)
    before_slash = F.split_part(s, F.lit("/"), F.lit(1))
    return F.split_part(before_slash, F.lit("?"), F.lit(1))


def url_path(url: str | Column) -> Column:
    """Path of a URL without the leading slash and without the query string.

    A value with a ``?`` but no ``/`` has an empty path; one with neither is
    returned as it is.
    """
    s = _strip_prefixes(_col(url), PATH_PREFIXES)
    slash = F.instr(s, "/")
    after_slash = s.substr(slash + 1, F.lit(2147483647))
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(slash > 0, F.split_part(after_slash, F.lit("?"), F.lit(1)))
            .when(F.instr(s, "?") > 0, F.lit(""))
            .otherwise(s))


def url_parameter(url: str | Column, name: str) -> Column:
    """Raw value after the first ``name=`` up to the next ``&``; NULL when absent or empty."""
    key = f"{name}="
    u = _col(url)
    at = F.instr(u, key)
    tail = u.substr(at + len(key), F.lit(2147483647))
    value = F.split_part(tail, F.lit("&"), F.lit(1))
    return F.when(at > 0, F.nullif(value, F.lit("")))
