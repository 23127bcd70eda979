"""General table operators on small inputs."""

import datetime as dt
import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions import columns as cols
from martforge.operators import generate, reshape


def test_star_is_case_insensitive_and_renames(spark):
    df = spark.createDataFrame([(1, "a", "b")], "Id int, EMAIL string, loaded_at string")
    out = cols.star(df, except_=["email", "LOADED_AT", "missing"], prefix="p_", suffix="_s")
    assert out.columns == ["p_Id_s"]


def test_nullcheck_only_touches_exact_empty_strings(spark):
    df = spark.createDataFrame([("", " ", "NULL", 1), (None, "x", "", 2)], "a string, b string, c string, n int")
    got = [tuple(r) for r in cols.nullcheck_table(df).collect()]
    assert got == [(None, " ", "NULL", 1), (None, "x", None, 2)]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("A", "C-1"), ("A", None)], "c string, k string")
    got = [r[0] for r in df.select(cols.surrogate_key(["c", "k"])).collect()]
    assert got == [hashlib.md5(b"A-C-1").hexdigest(),
                   hashlib.md5(b"A-<null>").hexdigest()]


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (6, 0, 2)], "a int, b int, c int")
    got = [tuple(r) for r in df.select(cols.safe_add(["a", "b", "c"]), cols.safe_subtract(["a", "b", "c"]),
                                       cols.safe_divide("a", "b")).collect()]
    assert got == [(4, -2, None), (0, 0, None), (8, 4, None)]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("-0.01", "0", "99.99", "100", "999.99", "1000")],
                               "v decimal(38,2)")
    got = [r[0] for r in df.select(cols.width_bucket("v", 0, 1000, 10)).collect()]
    assert got == [0, 1, 1, 2, 10, 11]


def test_haversine_against_python(spark):
    pts = [(0.0, 0.0, 0.0, 1.0), (51.5, -0.12, 40.7, -74.0), (-33.9, 151.2, -33.9, 151.2)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = df.select(cols.haversine_distance("a", "b", "c", "d"), cols.haversine_distance("a", "b", "c", "d", "km")).collect()
    for (la1, lo1, la2, lo2), r in zip(pts, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin(math.radians(la2 - la1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        mi = 2 * 3961 * math.asin(math.sqrt(h))
        assert r[0] == pytest.approx(mi) and r[1] == pytest.approx(mi * 1.60934)
    with pytest.raises(ValueError):
        cols.haversine_distance("a", "b", "c", "d", "furlong")


@pytest.mark.parametrize("url,host,path,param", [
    ("https://www.shop.test/a/b?utm_source=news&x=1", "www.shop.test", "a/b", "news"),
    ("http://shop.test", "shop.test", "shop.test", None),
    ("shop.test/p/?q=1#frag", "shop.test", "p/", None),
    ("android-app://com.app/path", "com.app", "/com.app/path", None),
    ("https://h.test?utm_source=", "h.test", "", None),
    ("https://h.test/x?xutm_source=ads#top", "h.test", "x", "ads#top"),
    ("https://user@h.test:8080/p#f", "user@h.test:8080", "p#f", None),
    (None, None, None, None),
])
def test_url_parts(spark, url, host, path, param):
    df = spark.createDataFrame([(url,)], "u string")
    r = df.select(cols.url_host("u"), cols.url_path("u"), cols.url_parameter("u", "utm_source")).first()
    assert tuple(r) == (host, path, param)


def test_union_relations_superset_and_first_type_wins(spark):
    a = spark.createDataFrame([(1, "x")], "ID int, name string")
    b = spark.createDataFrame([("2", "y", True)], "id string, other string, flag boolean")
    out = reshape.union_relations([a, b], ["a", "b"])
    assert out.columns == ["ID", "name", "other", "flag", "_source_relation"]
    assert [tuple(r) for r in out.collect()] == [(1, "x", None, None, "a"), (2, None, "y", True, "b")]
    with pytest.raises(ValueError):
        reshape.union_relations([a, b], include=["id"], exclude=["name"])


def test_union_by_pattern(spark):
    spark.createDataFrame([(1,)], "v int").createOrReplaceTempView("shard_b_orders")
    spark.createDataFrame([(2, "x")], "v int, w string").createOrReplaceTempView("shard_a_orders")
    try:
        out = reshape.union_by_pattern(spark, "SHARD_%_ORDERS")
        assert [tuple(r) for r in out.collect()] == [(2, "x", "shard_a_orders"), (1, None, "shard_b_orders")]
        assert reshape.union_by_pattern(spark, "nothing_%") is None
    finally:
        spark.catalog.dropTempView("shard_a_orders")
        spark.catalog.dropTempView("shard_b_orders")


def test_pivot_gives_zero_for_absent_pairs(spark):
    df = spark.createDataFrame([(1, "A", Decimal("2.00")), (1, "B", Decimal("1.00")), (2, "A", Decimal("5.00"))],
                               "k int, m string, v decimal(38,2)")
    got = {r.k: (r.A, r.B, r.C) for r in reshape.pivot(df, ["k"], "m", ["A", "B", "C"], "v").collect()}
    assert got == {1: (Decimal("2.00"), Decimal("1.00"), 0), 2: (Decimal("5.00"), 0, 0)}


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame([(1, True, None, Decimal("1.50"), "x")], "k int, b boolean, s string, d decimal(12,2), drop string")
    got = sorted(tuple(r) for r in reshape.unpivot(df, ["k"], ["drop"]).collect())
    assert got == [(1, "b", "true"), (1, "d", "1.50"), (1, "s", None)]


def test_column_values_ranks_with_null_last(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "m string")
    got = [tuple(r) for r in reshape.column_values(df, "m").orderBy("rank_no").collect()]
    assert got == [(1, "b", 2), (2, None, 2), (3, "a", 1), (4, "c", 1)]
    assert [r.rank_no for r in reshape.column_values(df, "m", max_records=2).collect()] == [1, 2]


def test_generators(spark):
    days = [r[0] for r in generate.date_spine(spark, "day", "2025-10-01", "2025-10-11").orderBy("date_day").collect()]
    assert len(days) == 10 and days[0] == dt.date(2025, 10, 1) and days[-1] == dt.date(2025, 10, 10)
    assert generate.date_spine(spark, "day", "2025-10-11", "2025-10-01").count() == 0
    months = [r[0] for r in generate.date_spine(spark, "month", "2025-10-15", "2026-01-15").orderBy("date_month").collect()]
    assert months == [dt.date(2025, 10, 15), dt.date(2025, 11, 15), dt.date(2025, 12, 15)]
    assert generate.date_spine(spark, "week", "2025-10-01", "2025-10-16").count() == 3
    assert generate.date_spine(spark, "hour", "2025-10-01", "2025-10-02").count() == 24
    assert [r[0] for r in generate.generate_series(spark, 5).collect()] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        generate.generate_series(spark, 0)
    cal = generate.calendar_days(spark, "2025-11-01", "2025-12-31")
    assert cal.count() == 61
    with pytest.raises(ValueError):
        generate.calendar_days(spark, "2025-12-31", "2025-11-01")


def test_column_values_default_for_missing_or_empty_model(spark):
    empty = spark.createDataFrame([], "m string")
    got = [tuple(r) for r in reshape.column_values(empty, "m", default=["x", "y"]).collect()]
    assert got == [(1, "x", None), (2, "y", None)]
    assert reshape.column_values(None, "m", default=["z"], spark=spark).count() == 1
    full = spark.createDataFrame([("a",)], "m string")
    assert [tuple(r) for r in reshape.column_values(full, "m", default=["x"]).collect()] == [(1, "a", 1)]


def test_union_relations_filters_inputs_and_overrides_types(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "id int, v string")
    out = reshape.union_relations([a, b], ["a", "b"], column_override={"ID": "string"}, where="id >= 2")
    assert out.schema["id"].dataType.simpleString() == "string"
    assert sorted(tuple(r) for r in out.collect()) == [("2", "y", "a"), ("2", "z", "b"), ("3", "w", "b")]


def test_pivot_with_other_aggregates(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "a", 5), ("g", "a", 7), ("g", "b", -1)], "k string, c string, m int")
    assert tuple(reshape.pivot(df, ["k"], "c", ["a", "b"], "m", aggregate=F.max).first()) == ("g", 7, 0)
    counted = reshape.pivot(df, ["k"], "c", ["a", "b", "z"], "m", else_value=None, aggregate=F.count_distinct)
    assert tuple(counted.first()) == ("g", 2, 1, 0)


def test_column_values_in_a_given_order(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "m string")
    ranked = reshape.column_values(df, "m", order_by=[F.col("n_records").asc(), F.col("m").desc()])
    assert [r.m for r in ranked.orderBy("rank_no").collect()] == ["c", "a", "b"]
