"""Invariants of the warehouse on the sample tables, and runs over the odd sample."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import marts
from martforge.plans.warehouse import Warehouse

RUN = "2026-01-01 00:00:00"


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return Warehouse.from_root(spark, small_dir, run_time=RUN)


def test_fact_rows_are_conserved(wh):
    lines = wh.stg_transactions.filter(F.col("client_id").isin("A", "B", "C")).count()
    assert wh.fact_orders.count() == lines
    assert wh.fact_transactions.agg(F.sum("item_count")).first()[0] == lines


def test_dimension_keys_are_dense_with_unknown_members(wh):
    for dim, key, n_staged in ((wh.dim_customer, "customer_key", wh.stg_customer.count()),
                               (wh.dim_product, "product_key", wh.stg_products.count())):
        keys = sorted(r[0] for r in dim.select(key).collect())
        assert keys == [-1] + list(range(1, n_staged + 1))
    assert wh.dim_date.count() == 62
    unknown = wh.dim_date.filter("date_key = -1").first()
    assert (unknown.month_name, unknown.day_name, unknown.year) == ("Unknown", "Unknown", None)
    assert [tuple(r) for r in wh.dim_payment_type.select("payment_method", "payment_type_key").collect()] == [
        ("BankTransfer", 1), ("CreditCard", 2), ("PayPal", 3), ("Unknown", 4)]


def test_calendar_attributes(wh):
    d = {r.date_key: r for r in wh.dim_date.collect()}
    last = d[20251231]
    assert (last.week_of_year, last.day_of_week, last.day_name, last.is_weekend, last.quarter) == (1, 3, "Wednesday", False, 4)
    first = d[20251101]
    assert (first.month_name, first.day_of_week, first.is_weekend) == ("November", 6, True)


def test_flags_match_fallback_keys(wh):
    bad = wh.fact_orders.filter((F.col("unmatched_customer") != (F.col("customer_key") == -1))
                                | (F.col("unmatched_product") != (F.col("product_key") == -1))
                                | (F.col("unmatched_date") != (F.col("date_key") == -1)))
    assert bad.count() == 0
    assert wh.fact_orders.filter(F.col("line_total") < 0).count() == 0


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    def snapshot(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            w = Warehouse.from_root(spark, small_dir, run_time=RUN)
            return sorted(tuple(str(v) for v in r) for r in w.fact_orders.collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert snapshot(1) == snapshot(13)


def test_mart_suite_runs_every_declared_test(spark, small_dir):
    results = {r.test_name: (r.failures, r.status) for r in jobs.mart_test_suite(spark, small_dir).collect()}
    assert len(results) == 37
    for name in ("unique:customer.customer_key", "not_null:orders.client_key", "relationships:orders.product_key",
                 "relationships:transactions.date_key", "unique:date.full_date"):
        assert results[name] == (0, "pass")
    assert all(status in ("pass", "fail") for _, status in results.values())


def test_build_warehouse_reports_every_relation_and_is_repeatable(spark, small_dir, scratch):
    first = {r.relation: r.row_count for r in jobs.build_warehouse(spark, small_dir, scratch, RUN).collect()}
    again = {r.relation: r.row_count for r in jobs.build_warehouse(spark, small_dir, scratch, RUN).collect()}
    assert first == again and len(first) == 12
    assert first["build_fact_orders"] == first["stage_transactions"]
    assert first["build_dim_client"] == 3 and first["build_dim_payment_type"] == 4


ODD_JOBS = ["stage_customers", "stage_orders", "stage_products", "stage_payments", "stage_transactions",
            "build_fact_orders", "build_fact_transactions", "build_fact_lines_flagged", "anomaly_report",
            "raw_feed_profile", "duplicate_transaction_report", "flag_duplicate_orders", "email_identity_groups",
            "product_category_classifier", "check_sequential_days", "top_customers", "monthly_volume"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_jobs_run_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd sample next to the scale folders")
    found = getattr(jobs, name)(spark, odd)
    assert len(found.collect()) == found.count()


def test_latest_build_reads_the_newest_version(spark, small_dir, scratch):
    from martforge.plans.warehouse import latest_build
    jobs.build_warehouse(spark, small_dir, scratch, "2026-01-01 00:00:00")
    jobs.build_warehouse(spark, small_dir, scratch, "2026-02-01 00:00:00")
    dim = latest_build(spark, scratch, "build_dim_client")
    assert dim.count() == 3
    assert {str(r.loaded_at) for r in dim.collect()} == {"2026-02-01 00:00:00"}


def test_sorted_output_puts_nulls_last(spark):
    from martforge.operators.reshape import sorted_output
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "k string, v int")
    assert [r.k for r in sorted_output(df, ["k"]).collect()] == ["a", "b", None]


def test_lines_are_rolled_up_before_orders_are_looked_up(spark):
    line = ("T1", "O1", "A", "C1", "PayPal", 2, Decimal("2.50"), Decimal("7.50"), "f.xml", None)
    lines = spark.createDataFrame([line, (*line[:5], 1, *line[6:])], (
        "transaction_id string, order_id string, client_id string, customer_id string, payment_method string, quantity bigint, "
        "unit_price decimal(12,2), payment_amount decimal(14,2), _source_file string, _loaded_at timestamp_ntz"))
    orders = spark.createDataFrame([("A", "O1", "2025-11-01", "DONE", "Web")],
                                   "client_id string, order_id string, order_date string, order_status string, channel string")
    headers = marts.rollup_lines(lines, orders)
    found = headers.select("item_count", "total_line_amount", "order_status", "order_channel", "_mf_order_date").collect()
    assert [tuple(r) for r in found] == [(2, Decimal("7.50"), "DONE", "Web", "2025-11-01")]
    plan = headers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
