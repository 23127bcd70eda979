"""Large JSON numbers, damaged documents, product history, builds that stop early, shared keys."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from martforge import jobs
from martforge.operators import nested
from martforge.operators.graph import connected_components
from martforge.plans import analytics, warehouse
from tests.conftest import rows

XML = "<SalesData><Transaction><TransactionID>T1</TransactionID></Transaction></SalesData>"


def batch(total, price, qty=1):
    return json.dumps({"transactions": [{"id": "T", "payment": {"total": total},
                                         "items": [{"sku": "S", "qty": qty, "price": {"amount": price}}]}]})


def test_large_and_tiny_json_numbers_are_read(spark):
    docs = spark.createDataFrame([("f1", batch(12345678.90, 10000000.00)), ("f2", batch(0.0004, "1E7"))], "_source_file string, _raw_json string")
    found = nested.json_items(nested.json_header(nested.json_records(docs))).orderBy("_source_file").collect()
    assert (found[0].payment_amount, found[0].unit_price) == (Decimal("12345678.90"), Decimal("10000000.00"))
    assert found[1].payment_amount == 0


def test_damaged_documents_are_reported(spark):
    xml = spark.createDataFrame([("a.xml", XML), ("b.xml", XML[:len(XML) // 2]), ("c.xml", None)], "_source_file string, _raw_xml string")
    assert rows(nested.malformed_documents(xml, "_raw_xml", "a"), "_source_file") == [("b.xml",), ("c.xml",)]
    whole = batch(1, 2)
    js = spark.createDataFrame([("a.json", whole), ("b.json", whole[:len(whole) // 2])], "_source_file string, _raw_json string")
    assert rows(nested.malformed_documents(js, "_raw_json", "c")) == [("c", "b.json")]


@pytest.fixture
def deliveries(spark):
    day = [dt.datetime(2025, 11, d) for d in (1, 2, 3, 4)]
    prices = ["5.00", "4.00", "5.00", "5.00"]
    return spark.createDataFrame([("A", "S", "Tea", "Drinks", p, "EUR", "true", t, "f", 1) for p, t in zip(prices, day, strict=True)],
                                 "client_id string, sku string, product_name string, category string, unit_price string, "
                                 "currency string, is_active string, _loaded_at timestamp_ntz, _source_file string, _file_row long")


def test_a_price_that_returns_starts_a_new_version(deliveries):
    found = analytics.product_version_ranges(deliveries).orderBy("version_no").collect()
    assert [(r.unit_price, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found] == [
        ("5.00", 1, 2, False), ("4.00", 2, 3, False), ("5.00", 3, None, True)]


def test_a_state_delivered_again_after_another_one_overlaps(deliveries):
    from martforge.plans.checks import mutually_exclusive_ranges
    spans = analytics.product_state_spans(deliveries)
    assert mutually_exclusive_ranges(spans, "valid_from", "valid_to", ["client_id", "sku"], "allowed", True).count() == 1


def test_readers_stay_on_the_last_complete_build(spark, small_dir, scratch, monkeypatch):
    jobs.build_warehouse(spark, small_dir, out_root=scratch)
    before = warehouse.latest_build(spark, scratch, "build_dim_customer").inputFiles()

    def stop(self):
        raise RuntimeError("stopped after the dimensions")

    monkeypatch.setattr(warehouse.Warehouse, "fact_orders", property(stop))
    with pytest.raises(RuntimeError):
        jobs.build_warehouse(spark, small_dir, out_root=scratch)
    assert warehouse.latest_build(spark, scratch, "build_dim_customer").inputFiles() == before


def test_models_are_published_and_replaced(spark, small_dir):
    first = jobs.build_dim_client(spark, small_dir).inputFiles()
    assert spark.table("build_dim_client").inputFiles() == first
    assert jobs.build_dim_client(spark, small_dir).inputFiles() != first
    jobs.stage_customers(spark, small_dir)
    assert spark.table("stage_customers").count() > 0


def test_reports_join_only_what_they_read(spark, small_dir):
    wh = jobs.warehouse(spark, small_dir)
    wh.order_lines("date")
    assert "dim_customer" not in wh.__dict__ and "dim_product" not in wh.__dict__


def test_components_with_one_dominant_value_and_a_long_chain(spark):
    pairs = [("A", i, "shared") for i in range(300)] + [("A", 1000 + i, f"c{i + s}") for i in range(40) for s in (0, 1)]
    df = spark.createDataFrame([*pairs, ("B", 5, "shared")], "client string, node int, attr string")
    found = {(r.client, r.node): r.label for r in connected_components(df, ["client"], "node", "attr").collect()}
    assert {found["A", i] for i in range(300)} == {0} and {found["A", 1000 + i] for i in range(40)} == {1000} and found["B", 5] == 5
