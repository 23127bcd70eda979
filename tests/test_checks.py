"""Every check on a passing and a failing input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import checks as Q


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "a", "GOLD", 10), (2, "b", "gold", None), (2, "c", None, 5), (None, "d", "SILVER", 7), (None, "e", "GOLD", 1)],
        "id int, name string, tier string, score int")


def test_unique_and_not_null(people):
    assert [tuple(r) for r in Q.unique(people, "id").collect()] == [(2, 2)]
    assert Q.unique(people, "name").count() == 0
    assert Q.not_null(people, "id").count() == 2
    assert Q.not_null(people, "name").count() == 0


def test_accepted_and_not_accepted_values(people):
    assert [tuple(r) for r in Q.accepted_values(people, "tier", ["GOLD", "SILVER"]).collect()] == [("gold", 1)]
    assert Q.accepted_values(people, "tier", ["GOLD", "SILVER", "gold"]).count() == 0
    assert [r[0] for r in Q.not_accepted_values(people, "tier", ["gold", "BRONZE"]).collect()] == ["gold"]
    assert Q.not_accepted_values(people, "tier", ["BRONZE"]).count() == 0


def test_relationships_with_conditions(spark, people):
    parent = spark.createDataFrame([(1, "x"), (3, "y")], "id int, kind string")
    assert sorted(r.name for r in Q.relationships(people, "id", parent, "id").collect()) == ["b", "c"]
    got = Q.relationships(people, "id", parent, "id", from_condition=F.col("name") == "a",
                          to_condition=F.col("kind") == "y")
    assert [r.name for r in got.collect()] == ["a"]


def test_accepted_range(people):
    assert sorted(r.name for r in Q.accepted_range(people, "score", 5, 9).collect()) == ["a", "e"]
    assert sorted(r.name for r in Q.accepted_range(people, "score", 5, 10, inclusive=False).collect()) == ["a", "c", "e"]
    assert Q.accepted_range(people, "score", None, 100).count() == 0


def test_at_least_one(spark, people):
    assert [tuple(r) for r in Q.at_least_one(people, "score", ["tier"]).collect()] == [("gold", 0)]
    assert Q.at_least_one(people, "score").count() == 0
    empty = people.filter("false")
    assert [tuple(r) for r in Q.at_least_one(empty, "score").collect()] == [(0,)]


def test_cardinality_equality(spark):
    a = spark.createDataFrame([("o1",), ("o1",), ("o2",), (None,)], "v string")
    b = spark.createDataFrame([("o1",), ("o2",), (None,)], "w string")
    got = sorted(tuple(r) for r in Q.cardinality_equality(a, "v", b, "w").collect())
    assert got == [("a_minus_b", "o1", 2), ("b_minus_a", "o1", 1)]
    assert Q.cardinality_equality(a, "v", a.withColumnRenamed("v", "w"), "w").count() == 0


def test_rowcount_comparisons_count_missing_groups_as_zero(spark):
    a = spark.createDataFrame([("A",), ("A",), ("B",)], "g string")
    b = spark.createDataFrame([("A",), ("C",), ("C",), ("B",)], "g string")
    eq = sorted(tuple(r) for r in Q.equal_rowcount(a, b, ["g"]).collect())
    assert eq == [("A", 2, 1, 1), ("C", 0, 2, 2)]
    fewer = sorted(tuple(r) for r in Q.fewer_rows_than(a, b, ["g"]).collect())
    assert fewer == [("A", 2, 1, 1), ("B", 1, 1, 1)]
    assert Q.equal_rowcount(a, a, ["g"]).count() == 0
    assert Q.fewer_rows_than(a, a.union(a)).count() == 0


def test_equality(spark):
    a = spark.createDataFrame([(1, "x", 1.004), (2, None, 2.0)], "k int, s string, d double")
    b = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (2, None, 2.0)], "k int, s string, d double")
    assert sorted(tuple(r) for r in Q.equality(a, b).collect()) == [("a_minus_b", 1, "x", 1.004), ("b_minus_a", 1, "x", 1.0)]
    assert Q.equality(a, b, precision=2).count() == 0
    with pytest.raises(ValueError):
        Q.equality(a, b.withColumnRenamed("s", "t"))


def test_expression_is_true_lets_null_pass(people):
    assert sorted(r.name for r in Q.expression_is_true(people, "score > 5").collect()) == ["c", "e"]


def test_mutually_exclusive_ranges(spark):
    df = spark.createDataFrame([("p", 1, 3), ("p", 3, 5), ("p", 7, 9), ("q", 1, 4), ("q", 2, 6), ("r", 5, 5)],
                               "g string, lo int, hi int")
    allowed = sorted((r.g, r.lo) for r in Q.mutually_exclusive_ranges(df, "lo", "hi", ["g"]).collect())
    assert allowed == [("q", 1), ("r", 5)]
    not_allowed = sorted((r.g, r.lo) for r in Q.mutually_exclusive_ranges(df, "lo", "hi", ["g"], "not_allowed").collect())
    assert not_allowed == [("p", 3), ("q", 1), ("r", 5)]
    required = sorted((r.g, r.lo) for r in Q.mutually_exclusive_ranges(df, "lo", "hi", ["g"], "required", True).collect())
    assert required == [("p", 1), ("q", 1)]


def test_not_constant(spark):
    df = spark.createDataFrame([(1, 4), (1, 4), (1, None), (2, 1), (2, 2), (3, None)], "g int, v int")
    assert [tuple(r) for r in Q.not_constant(df, "v", ["g"]).collect()] == [(1, 4)]


def test_not_empty_string(spark):
    df = spark.createDataFrame([("",), ("  ",), ("x",), (None,)], "v string")
    assert Q.not_empty_string(df, "v").count() == 2
    assert Q.not_empty_string(df, "v", trim_whitespace=False).count() == 1


def test_not_null_proportion(people):
    got = sorted(tuple(r) for r in Q.not_null_proportion(people, "score", 0.9, group_by=["tier"]).collect())
    assert got == [("gold", 0.0)]


def test_recency(spark):
    df = spark.createDataFrame([("A", dt.datetime(2026, 1, 10, 5)), ("B", dt.datetime(2026, 1, 14, 23))],
                               "g string, t timestamp_ntz")
    got = [tuple(r) for r in Q.recency(df, "t", "2026-01-15 12:00:00", "day", 1, ["g"]).collect()]
    assert got == [("A", dt.datetime(2026, 1, 10, 5), dt.datetime(2026, 1, 14, 12))]
    assert Q.recency(df.filter("false"), "t", "2026-01-15 00:00:00").count() == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([("A", dt.date(2025, 11, d)) for d in (1, 2, 4, 5)] + [("B", dt.date(2025, 11, 9))],
                               "g string, d date")
    got = [(r.g, r.d, r.previous_d) for r in Q.sequential_values(df, "d", 1, "day", ["g"]).collect()]
    assert got == [("A", dt.date(2025, 11, 4), dt.date(2025, 11, 2))]
    nums = spark.createDataFrame([(1,), (2,), (2,), (5,)], "n int")
    assert sorted(r.n for r in Q.sequential_values(nums, "n").collect()) == [2, 5]


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([("p", None), ("p", None), ("p", "o"), ("q", "o")], "a string, b string")
    assert [tuple(r) for r in Q.unique_combination_of_columns(df, ["a", "b"]).collect()] == [("p", None, 2)]


def test_check_suite_reports_each_check(spark, people):
    suite = Q.check_suite([
        Q.Check("unique:people.id", lambda: Q.unique(people, "id")),
        Q.Check("not_null:people.name", lambda: Q.not_null(people, "name")),
        Q.Check("rowcount", lambda: Q.equal_rowcount(people, people.limit(1)), count_column="difference"),
        Q.Check("warned", lambda: Q.not_null(people, "id"), warn_after=0, error_after=5),
    ])
    got = {r.test_name: (r.failures, r.status) for r in suite.collect()}
    assert got == {"unique:people.id": (1, "fail"), "not_null:people.name": (0, "pass"),
                   "rowcount": (4, "fail"), "warned": (2, "warn")}


def test_shared_scans_count_what_single_checks_return(spark):
    child = spark.createDataFrame([(1, "a", 5), (1, "b", None), (2, None, 7), (None, "a", 9), (3, " ", 7), (3, "c", 7)], "id int, v string, n long")
    parent = spark.createDataFrame([(5, "x"), (None, "x"), (7, "y"), (7, "x")], "k int, side string")
    empty = child.limit(0)
    suite = Q.check_suite([
        Q.failing_rows("null", child, F.col("v").isNull()), Q.failing_rows("expression", child, "n > 7"),
        Q.repeated_values("unique", child, "id"), Q.found_values("accepted", child, "v", ~F.col("v").isin("a", "b")),
        Q.orphans("parent", child, "n", parent, "k"), Q.orphans("side", child, "n", parent, "k", F.col("id") > 1, F.col("side") == "x"),
        Q.orphans("no parent", child, "n", parent.limit(0), "k"), Q.repeated_values("empty", empty, "id"),
        Q.failing_rows("warned", child, "n = 7", warn_after=2, error_after=3),
        Q.Check("alone", lambda: Q.not_null(child, "id")),
    ])
    assert {r.test_name: (r.failures, r.status) for r in suite.collect()} == {
        "null": (Q.not_null(child, "v").count(), "fail"), "expression": (1, "fail"), "unique": (Q.unique(child, "id").count(), "fail"),
        "accepted": (Q.accepted_values(child, "v", ["a", "b"]).count(), "fail"), "parent": (Q.relationships(child, "n", parent, "k").count(), "fail"),
        "side": (0, "pass"), "no parent": (5, "fail"), "empty": (0, "pass"), "warned": (3, "warn"), "alone": (1, "fail")}
    assert Q.relationships(child, "n", parent, "k", F.col("id") > 1, F.col("side") == "x").count() == 0


def test_each_mart_is_read_once_for_all_its_tests(spark, small_dir):
    from martforge.plans.warehouse import Warehouse
    wh = Warehouse.from_root(spark, small_dir)
    wh.materialize_marts()
    checks = jobs.mart_checks(wh)
    assert len(checks) == 37 and all(isinstance(c, Q.ColumnCheck) for c in checks)
    assert len({id(c.model) for c in checks}) == 7
    plan = Q.check_suite(checks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 7


def test_all_checks_report_what_each_finds(spark, small_dir):
    found = {r.check_name: (r.failures, r.status) for r in jobs.run_all_checks(spark, small_dir).collect()}
    assert set(found) == {check.__name__ for check in jobs.ALL_CHECKS}
    shared = {check.name for check in jobs.shared_checks(jobs.warehouse(spark, small_dir))}
    for name in (*shared, "check_unique_combination"):
        assert found[name][0] == getattr(jobs, name)(spark, small_dir).count(), name
    sides = [r.side for r in jobs.check_equality(spark, small_dir).collect()]
    assert found["check_equality"][0] == len(sides) + abs(2 * sides.count("a_minus_b") - len(sides))
    differences = jobs.check_equal_rowcount(spark, small_dir).collect()
    assert found["check_equal_rowcount"][0] == sum(r.difference for r in differences)
    assert all(status == ("fail" if failures else "pass") for failures, status in found.values())
    with pytest.raises(RuntimeError, match="check_unique_combination"):
        jobs.run_all_checks(spark, small_dir, stop_on_failure=True)
