"""A client that is only declared arrives in full and leaves the others as they were."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from martforge.plans.warehouse import Warehouse, build_warehouse, rows_by_client
from martforge.sources.tables import CLIENTS, FEEDS, RAW_TABLES, Client, RawTables
from tests.conftest import rows

SUBJECTS = ("customers", "orders", "products", "payments")
# Differ by build or by client although the business data are the same.
OWN = {"client_id", "client_key", "customer_key", "product_key", "_source_file", "source_file", "loaded_at"}


@pytest.fixture(scope="module")
def extended(spark, small_dir):
    """Raw tables in which client D delivers copies of client C's feeds, so all its IDs equal client C's."""
    raw = RawTables(spark, small_dir)
    tables = {t: raw[t] for t in RAW_TABLES}
    for subject in (*SUBJECTS, "transaction_docs"):
        tables[f"d_{subject}"] = raw[f"c_{subject}"].withColumn("_source_file", F.concat(F.lit("d/"), "_source_file"))
    feeds = {s: replace(FEEDS[f"c_{s}"], table=f"d_{s}", client_id="D", folder=f"d/{s}") for s in SUBJECTS}
    return tables, (*CLIENTS, Client("D", "Client D", documents="d_transaction_docs", **feeds))


def _rows_of(wh, name, client):
    df = wh.relation(name)
    if "client_id" not in df.columns:
        keys = wh.dim_client.filter(F.col("client_id") == client).select("client_key")
        df = df.join(F.broadcast(keys), "client_key")
        df = df.filter(F.col("customer_id") != "UNKNOWN") if name == "build_dim_customer" else df
        df = df.filter(F.col("sku") != "UNKNOWN") if name == "build_dim_product" else df
    else:
        df = df.filter(F.col("client_id") == client)
    return rows(df, *[c for c in df.columns if c not in OWN])


def test_new_client_is_complete_and_apart(spark, small_dir, extended):
    tables, clients = extended
    before, after = Warehouse.from_root(spark, small_dir), Warehouse(spark, tables, clients=clients)
    for name in ("stage_customers", "stage_orders", "stage_products", "stage_payments", "stage_transactions",
                 "build_dim_customer", "build_dim_product", "build_fact_orders", "build_fact_transactions"):
        c = _rows_of(before, name, "C")
        assert c and _rows_of(after, name, "C") == c, name
        assert _rows_of(after, name, "D") == c, name
        assert _rows_of(after, name, "A") == _rows_of(before, name, "A"), name


def test_rows_by_client(spark, extended, scratch):
    tables, clients = extended
    build_warehouse(spark, tables, f"{scratch}/out", clients=clients)
    got = {(r.client_id, r.relation): r.row_count for r in rows_by_client(spark, clients).collect()}
    assert len(got) == 27
    assert got["A", "stage_payments"] == 0
    assert all(n == got["C", relation] > 0 for (client, relation), n in got.items() if client == "D")
    assert got["A", "build_dim_customer"] == got["A", "stage_customers"]
