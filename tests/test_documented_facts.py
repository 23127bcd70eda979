"""Flags of the documented line and order facts on a few made-up lines, and the audit that lists them."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.plans import analytics, marts

LOADED = dt.datetime(2025, 12, 1)
LINES = [
    # client, transaction, order, customer, SKU, quantity, price, document's payment, item
    ("A", "T1", "O1", "C1", "S1", 2, "5.00", "10.00", 1),
    ("A", "T1", "O1", "C1", "S1", 2, "5.00", "10.00", 2),      # the same line again
    ("A", "T1", "O1", "C1", "S1", -2, "5.00", "10.00", 3),     # taken back: no copy of the first
    ("A", "T2", "O1", "C1", "S1", -1, "3.00", "10.00", 1),     # a second transaction on the order
    ("A", "T3", "O3", "C9", " ", 1, "1.00", "1.00", 1),        # no such order, customer or SKU
    ("C", "T4", "O4", "C4", "S4", 1, "-7.00", "7.00", 1),      # refunded
    ("C", "T5", "O5", "C4", "S4", 1, "7.00", "7.00", 1),       # the payment feed says -7.00
    ("C", "T6", None, "C4", "S4", None, None, None, 1),
]


@pytest.fixture(scope="module")
def facts(spark):
    lines = spark.createDataFrame(
        [(c, t, o, cu, s, abs(q) if q else q, q, p and Decimal(p), a and Decimal(a), "PayPal" if c == "A" else "Cheque", 1, i,
          "f.xml", LOADED) for c, t, o, cu, s, q, p, a, i in LINES],
        "client_id string, transaction_id string, order_id string, customer_id string, sku string, quantity bigint, "
        "signed_quantity bigint, unit_price decimal(12,2), payment_amount decimal(14,2), payment_method string, "
        "record_pos int, item_pos int, _source_file string, _loaded_at timestamp_ntz")
    orders = spark.createDataFrame(
        [("A", "O1", "2025-11-03", "COMPLETED", "Web"), ("C", "O4", "2025-11-04", "COMPLETED", None),
         ("C", "O5", "2025-10-04", "PENDING", None)],
        "client_id string, order_id string, order_date string, order_status string, channel string")
    payments = spark.createDataFrame(
        [("P1", "O4", "C", "REFUNDED", Decimal("-7.00"), LOADED), ("P2", "O5", "C", "SETTLED", Decimal("-7.00"), LOADED)],
        "payment_id string, order_id string, client_id string, status string, amount decimal(14,2), _loaded_at timestamp_ntz")
    clients = spark.createDataFrame([("A", 1, "Client A"), ("C", 3, "Client C")],
                                    "client_id string, client_key bigint, client_name string")
    customers = spark.createDataFrame([(1, "C1", 1), (3, "C4", 2), (1, "UNKNOWN", -1)],
                                      "client_key bigint, customer_id string, customer_key bigint")
    products = spark.createDataFrame([(1, "S1", 1), (3, "S4", 2)],
                                     "client_key bigint, sku string, product_key bigint")
    flagged = marts.fact_lines_flagged(lines, orders, payments, clients, customers, products,
                                       marts.dim_date(spark), marts.dim_payment_type(spark)).cache()
    return flagged, marts.fact_order_summary(flagged), clients


def test_line_flags(facts):
    found = {(r.transaction_id, r.item_pos): (r.quantity, r.payment_amount, r.anomaly_notes) for r in facts[0].collect()}
    assert found == {
        ("T1", 1): (2, Decimal("10.00"), None),
        ("T1", 2): (2, Decimal("10.00"), "is_duplicate"),
        ("T1", 3): (-2, Decimal("10.00"), "has_negative_qty"),
        ("T2", 1): (-1, Decimal("10.00"), "has_negative_qty"),
        ("T3", 1): (1, Decimal("1.00"), "has_missing_date|has_invalid_ref|has_missing_sku"),
        ("T4", 1): (1, Decimal("-7.00"), None),
        ("T5", 1): (1, Decimal("-7.00"), "has_negative_amt"),
        ("T6", 1): (None, None, "has_missing_date"),
    }


def test_unmatched_keys_are_null(facts):
    keys = {(r.transaction_id, r.item_pos): (r.customer_key, r.product_key, r.date_key, r.payment_type_key is None)
            for r in facts[0].collect()}
    assert keys["T1", 1] == (1, 1, 20251103, False)
    assert keys["T3", 1] == (None, None, None, False)
    assert keys["T5", 1] == (2, 2, None, True)


def test_order_flags_and_totals(facts):
    found = {r.order_id: (r.order_total, r.item_count, r.anomaly_notes) for r in facts[1].collect()}
    assert found == {
        "O1": (Decimal("-3.00"), 3, "is_duplicate|has_negative_amt"),
        "O3": (Decimal("1.00"), 1, "has_missing_date|has_invalid_ref"),
        "O4": (Decimal("-7.00"), 1, None),
        "O5": (Decimal("7.00"), 1, None),
    }


def test_audit_lists_flagged_rows_in_order(facts):
    audit = [(r.client_name, r.grain, r.order_id, r.transaction_id, r.item_pos) for r in analytics.anomaly_audit(*facts).collect()]
    assert audit == [
        ("Client A", "line", "O1", "T1", 2), ("Client A", "line", "O1", "T1", 3), ("Client A", "line", "O1", "T2", 1),
        ("Client A", "order", "O1", None, None), ("Client A", "line", "O3", "T3", 1), ("Client A", "order", "O3", None, None),
        ("Client C", "line", "O5", "T5", 1), ("Client C", "line", None, "T6", 1)]
