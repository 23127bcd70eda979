"""Cleansing rules on hand-built values, odd ones included."""

from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions import cleanse as C


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_clean_text_trims_spaces_and_tabs_and_nulls_tokens(spark):
    df = one_col(spark, ["  a ", "\tb\t", "", "   ", "NULL", "null", "Null", None, " x y "])
    got = [r[0] for r in df.select(C.clean_text("v")).collect()]
    assert got == ["a", "b", None, None, None, None, "Null", None, "x y"]


def test_parse_boolean_accepts_only_listed_words(spark):
    df = one_col(spark, ["TRUE", " yes ", "1", "False", "no", "0", "Y", "N", "maybe", "2", None])
    got = [r[0] for r in df.select(C.parse_boolean("v")).collect()]
    assert got == [True, True, True, False, False, False, None, None, None, None, None]


def test_parse_decimal_rounds_half_away_and_rejects_non_numbers(spark):
    df = one_col(spark, ["19.9950", "-2.005", "12,50", "$5", "N/A", "1e2", " 3 ", "", None, "-0.00",
                         "99999999999.99"])
    got = [r[0] for r in df.select(C.parse_decimal("v", 12, 2)).collect()]
    assert got == [Decimal("20.00"), Decimal("-2.01"), None, None, None, None, Decimal("3.00"), None, None,
                   Decimal("0.00"), None]


def test_parse_whole_number(spark):
    df = one_col(spark, ["2", "-2", "2.5", "-2.5", "x", ""])
    got = [r[0] for r in df.select(C.parse_whole_number("v")).collect()]
    assert got == [2, -2, 3, -3, None, None]


def test_parse_iso_date_is_strict(spark):
    df = one_col(spark, ["2025-11-05", "2025-1-5", "05/11/2025", "2025-13-01", "2025-02-30",
                         "2025-11-05 10:00", None])
    got = [r[0] for r in df.select(C.parse_iso_date("v").cast("string")).collect()]
    assert got == ["2025-11-05", None, None, None, None, None, None]


def test_email_rule(spark):
    df = one_col(spark, ["a@b.co", "A@B.CO", "a@bco", "a@@b.co", "", None, "a b@c.d", "a@b.c\n",
                         "x.y@sub.example.org"])
    got = [r[0] for r in df.select(C.is_valid_email("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True]


def test_strip_annotation_cuts_at_double_whitespace(spark):
    df = one_col(spark, ["Mobile \t <-- corrected", "Web", "In Store", "Phone  x  y"])
    got = [r[0] for r in df.select(C.strip_annotation("v")).collect()]
    assert got == ["Mobile", "Web", "In Store", "Phone"]


def test_tiers(spark):
    df = one_col(spark, ["vip", "REGULAR", "New", "other", None])
    assert [r[0] for r in df.select(C.segment_to_tier("v")).collect()] == [
        "PLATINUM", "SILVER", "BRONZE", "UNKNOWN", "UNKNOWN"]
    df = one_col(spark, ["GOLD", "gold", "Silver", "BRONZE", "UNKNOWN"])
    assert [r[0] for r in df.select(C.canonical_tier("v")).collect()] == [
        "GOLD", "UNKNOWN", "UNKNOWN", "BRONZE", "UNKNOWN"]


def test_name_tokens(spark):
    df = one_col(spark, ["Ann Lee", "Cher", "Ann  Lee", "José María Núñez", None])
    got = [(r[0], r[1]) for r in df.select(C.first_token("v"), C.second_token("v")).collect()]
    assert got == [("Ann", "Lee"), ("Cher", None), ("Ann", None), ("José", "María"), (None, None)]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(C.full_name("f", "l")).collect()] == ["A B", None, None]


def test_negative_payment_flag(spark):
    df = spark.createDataFrame(
        [(Decimal("-5"), "REFUNDED"), (Decimal("-5"), "settled"), (Decimal("0"), "SETTLED"),
         (Decimal("0"), "cancelled"), (Decimal("0"), "REFUNDED"), (None, "SETTLED"), (Decimal("-1"), None),
         (Decimal("3"), "SETTLED")], "a decimal(14,2), s string")
    got = [r[0] for r in df.select(C.flag_negative_payment("a", "s")).collect()]
    assert got == [False, True, True, False, False, False, False, False]


def test_line_totals(spark):
    df = spark.createDataFrame([(2, Decimal("-1.50")), (None, Decimal("1.00")), (3, None)],
                               "q bigint, p decimal(12,2)")
    got = [(r[0], r[1]) for r in df.select(C.absolute_line_total("q", "p"), C.signed_line_total("q", "p")).collect()]
    assert got == [(Decimal("3.00"), Decimal("-3.00")), (Decimal("0.00"), Decimal("0.00")),
                   (Decimal("0.00"), Decimal("0.00"))]


def test_anomaly_notes(spark):
    df = spark.createDataFrame([(True, False), (True, True), (False, False)], "a boolean, b boolean")
    got = [r[0] for r in df.select(C.anomaly_notes({"a": F.col("a"), "b": F.col("b")})).collect()]
    assert got == ["a", "a|b", None]
