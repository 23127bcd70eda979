"""Column-level cleansing rules for raw feed values.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that stand for a missing value in the raw feeds, after trimming.
NULL_TOKENS = ("", "NULL", "null")

# Lower-cased spellings accepted as booleans.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")

# An e-mail is valid when the whole value is: non-@ non-space characters, @,
# the same, a dot, the same.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A number as Spark writes large and small JSON numbers, such as 1.2345678E7.
JSON_EXPONENT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+$"

# A calendar date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Client C customer segments and the loyalty tier each maps to; others are UNKNOWN.
SEGMENT_TIERS = {"VIP": "PLATINUM", "REGULAR": "SILVER", "NEW": "BRONZE"}

# The canonical loyalty tiers, compared case-sensitively.
CANONICAL_TIERS = ("PLATINUM", "GOLD", "SILVER", "BRONZE")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(_col(c), F.lit(" \t"))


def clean_text(c: str | Column) -> Column:
    """Trim spaces and tabs; empty, ``NULL`` and ``null`` become NULL."""
    t = trim_blanks(c)
    return F.when(~t.isin(*NULL_TOKENS), t)


def clean_feed(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`clean_text` to the named columns, keeping all others."""
    return df.withColumns({c: clean_text(c) for c in columns})


def parse_boolean(c: str | Column) -> Column:
    """true/1/yes and false/0/no in any case; anything else is NULL."""
    v = F.lower(trim_blanks(c))
    return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(p, s)``, rounding half away from zero.

    NULL when the trimmed text is not a plain signed decimal number (so
    ``12,50``, ``$5`` and ``N/A`` are NULL) or does not fit the type.
    """
    t = F.btrim(_col(c), F.lit(" \t\r\n"))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def parse_json_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Like :func:`parse_decimal` for JSON numbers read as text, which Spark may write with an exponent."""
    t = F.btrim(_col(c), F.lit(" \t\r\n"))
    number = F.when(t.rlike(JSON_EXPONENT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))
    return F.coalesce(parse_decimal(c, precision, scale), number)


def parse_whole_number(c: str | Column) -> Column:
    """Text to a whole ``bigint``; fractions round half away from zero."""
    return parse_decimal(c, 38, 0).try_cast("bigint")


def parse_iso_date(c: str | Column) -> Column:
    """A ``date`` when the text is a valid calendar date written exactly YYYY-MM-DD."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_valid_email(c: str | Column) -> Column:
    """True when the value matches :data:`EMAIL_PATTERN`; NULL is false."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def is_valid_price(c: str | Column) -> Column:
    """True when the price is not NULL and above zero."""
    return F.coalesce(_col(c) > 0, F.lit(False))


def strip_annotation(c: str | Column) -> Column:
    """Cut a value before its first run of two or more whitespace characters."""
    return F.regexp_replace(_col(c), r"(?s)\s{2,}.*$", "")


def map_codes(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Look a code up in a small literal mapping, falling back to ``default``."""
    expr = None
    for code, target in mapping.items():
        expr = (F.when(_col(c) == code, F.lit(target)) if expr is None
                else expr.when(_col(c) == code, F.lit(target)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def segment_to_tier(c: str | Column) -> Column:
    """Client C segment, upper-cased, to a loyalty tier; anything else is UNKNOWN."""
    return map_codes(F.upper(_col(c)), SEGMENT_TIERS, "UNKNOWN")


def canonical_tier(c: str | Column) -> Column:
    """Keep a tier only when it is exactly one of :data:`CANONICAL_TIERS`."""
    return F.when(_col(c).isin(*CANONICAL_TIERS), _col(c)).otherwise(F.lit("UNKNOWN"))


def first_token(c: str | Column) -> Column:
    """First space-separated token; NULL when empty."""
    return F.nullif(F.split_part(_col(c), F.lit(" "), F.lit(1)), F.lit(""))


def second_token(c: str | Column) -> Column:
    """Second space-separated token; NULL for one token or an empty token."""
    return F.nullif(F.split_part(_col(c), F.lit(" "), F.lit(2)), F.lit(""))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def flag_negative_payment(amount: str | Column, status: str | Column) -> Column:
    """Suspicious payment amounts, judged on the upper-cased status.

    Negative unless REFUNDED, or zero unless REFUNDED or CANCELLED.  A NULL
    amount or status is never flagged.
    """
    a, s = _col(amount), F.upper(_col(status))
    return (F.when(a.isNull() | s.isNull(), F.lit(False))
            .when((a < 0) & (s != "REFUNDED"), F.lit(True))
            .when((a == 0) & ~s.isin("REFUNDED", "CANCELLED"), F.lit(True))
            .otherwise(F.lit(False)))


def absolute_line_total(quantity: str | Column, unit_price: str | Column) -> Column:
    """``abs(quantity * unit_price)`` as ``decimal(38,2)``; 0 when an operand is NULL."""
    product = _col(quantity).cast("decimal(20,0)") * _col(unit_price)
    return F.abs(F.coalesce(product, F.lit(0))).cast("decimal(38,2)")


def signed_line_total(quantity: str | Column, unit_price: str | Column) -> Column:
    """``quantity * unit_price`` as ``decimal(38,2)``; 0 when an operand is NULL."""
    product = _col(quantity).cast("decimal(20,0)") * _col(unit_price)
    return F.coalesce(product, F.lit(0)).cast("decimal(38,2)")


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value that is empty after trimming spaces and tabs."""
    return F.coalesce(trim_blanks(c) == "", F.lit(True))


def anomaly_notes(flags: Mapping[str, Column]) -> Column:
    """Pipe-delimited names of the flags that are true; NULL when none fired."""
    parts = [F.when(flag, F.lit(name)) for name, flag in flags.items()]
    return F.nullif(F.concat_ws("|", *parts), F.lit(""))
