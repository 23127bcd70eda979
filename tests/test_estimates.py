"""Approximate reports, the classifier and identity groups against exact or brute-force answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.functions import cleanse as C
from martforge.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, medium_dir):
    return Warehouse.from_root(spark, medium_dir, run_time="2026-01-01 00:00:00")


def test_distinct_customer_estimates_within_five_percent(spark, medium_dir, wh):
    d = C.parse_iso_date("order_date")
    exact = {(r.client_id, r.year, r.month): (r.n, r.exact) for r in
             wh.stg_orders.groupBy("client_id", F.year(d).alias("year"), F.month(d).alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact")).collect()}
    got = {(r.client_id, r.year, r.month): r for r in jobs.approx_distinct_customers(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for key, (n, count) in exact.items():
        assert got[key].n_orders == n
        assert abs(got[key].customers_estimate - count) <= 0.05 * count


def test_quantiles_within_one_percent_rank_error(spark, medium_dir, wh):
    values = {}
    for r in wh.fact_transactions.filter(F.col("total_line_amount").isNotNull()).select(
            "client_key", F.col("total_line_amount").cast("double").alias("v")).collect():
        values.setdefault(r.client_key, []).append(r.v)
    got = {r.client_key: r for r in jobs.approx_order_value_quantiles(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].n_values == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            lo, hi = bisect.bisect_left(vs, est), bisect.bisect_right(vs, est)
            target = q * n
            assert est in vs
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_approximate_profile_matches_exact_counts(spark, medium_dir):
    exact = {(r.table_name, r.column_name): r for r in jobs.raw_feed_profile(spark, medium_dir).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.approx_raw_feed_profile(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.null_count, a.blank_count) == (e.row_count, e.null_count, e.blank_count)
        assert abs(a.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count
        assert e.row_count >= e.null_count + e.blank_count


def test_classifier_held_out_agreement(spark, medium_dir):
    report = jobs.product_category_holdout(spark, medium_dir).first()
    assert report.n_held_out > 0
    assert report.agreement >= 0.8
    preds = jobs.product_category_classifier(spark, medium_dir)
    staged = Warehouse.from_root(spark, medium_dir).stg_products
    labels = {r[0] for r in staged.select("category").where("category IS NOT NULL").distinct().collect()}
    missing = staged.filter(F.col("category").isNull()).count()
    rows = preds.collect()
    assert len(rows) == missing
    assert all(r.predicted_category in labels for r in rows)


def test_identity_groups_match_union_find(spark, medium_dir, wh):
    pairs = jobs.A.identity_pairs(wh.stg_customer, wh.stg_transactions).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_email = {}
    for r in pairs:
        node = (r.client_id, r.customer_id)
        find(node)
        key = (r.client_id, r.email_key)
        if key in first_by_email:
            a, b = find(first_by_email[key]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_email[key] = node
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        if len(members) > 1:
            for client, cid in members:
                expected[(client, cid)] = (min(m[1] for m in members), len(members))
    got = {(r.client_id, r.customer_id): (r.group_id, r.group_size)
           for r in jobs.email_identity_groups(spark, medium_dir).collect()}
    assert got == expected
