"""Staging models on small raw feeds with repeats, conflicts and junk."""

import datetime as dt
from decimal import Decimal

from martforge.plans import staging
from martforge.sources.tables import FEEDS

D1 = dt.datetime(2025, 11, 1, 2, 0)
D2 = dt.datetime(2025, 11, 2, 2, 0)


def raw(spark, table, records):
    cols = list(FEEDS[table].columns) + ["_source_file", "_file_row", "_loaded_at"]
    schema = ", ".join(f"{c} string" for c in FEEDS[table].columns)
    schema += ", _source_file string, _file_row bigint, _loaded_at timestamp_ntz"
    return spark.createDataFrame([tuple(r) for r in records], schema).select(*cols)


def test_stage_customer(spark):
    a = raw(spark, "a_customers", [
        (" CUST-A-1 ", "Ana", "Lee", "ana@x.test", "GOLD", "Web", "Yes", "a/1.csv", 1, D1),
        ("CUST-A-1", "Ana", "Lee", "changed@x.test", "GOLD", "Web", "no", "a/2.csv", 1, D2),
        ("CUST-A-2", "Bo", "Wu", "bo@@x.test", " ", "Store", "maybe", "a/1.csv", 2, D1),
        ("NULL", "X", "Y", "x@y.z", "gold", None, "1", "a/1.csv", 3, D1),
        ("", "Z", "Q", "z@q.r", "SILVER", None, "0", "a/1.csv", 4, D1),
    ])
    c = raw(spark, "c_customers", [
        ("C-CUST-1", "Mia Van Dyke", "MIA@X.TEST", "vip", "true", "b/1.csv", 1, D1),
        ("C-CUST-2", None, None, None, "false", "b/1.csv", 2, D1),
        ("C-CUST-3", "Solo", "s@x.io", "student", "TRUE", "b/1.csv", 3, D1),
    ])
    got = {(r.client_id, r.customer_id): r for r in staging.stage_customer(a, c).collect()}
    assert len(got) == 6
    first = got[("A", "CUST-A-1")]
    assert (first.email, first.is_active, first.is_email_valid) == ("ana@x.test", True, True)
    blank_tier = got[("A", "CUST-A-2")]
    assert (blank_tier.loyalty_tier, blank_tier.is_active, blank_tier.is_email_valid) == ("UNKNOWN", None, False)
    # Both blank IDs form one group: the first by file row survives.
    assert got[("A", None)].first_name == "X"
    mia = got[("C", "C-CUST-1")]
    assert (mia.first_name, mia.last_name, mia.loyalty_tier, mia.signup_source) == ("Mia", "Van", "PLATINUM", None)
    bare = got[("C", "C-CUST-2")]
    assert (bare.first_name, bare.last_name, bare.loyalty_tier, bare.is_email_valid) == (None, None, "UNKNOWN", False)
    assert got[("C", "C-CUST-3")].last_name is None


def test_stage_orders_validates_after_dedup(spark):
    a = raw(spark, "a_orders", [
        ("ORD-1", "CUST-A-1", "2025-1-5", "COMPLETED", "Web", "a/1.csv", 1, D1),
        ("ORD-1", "CUST-A-1", "2025-11-05", "COMPLETED", "Web", "a/2.csv", 1, D2),
        ("ORD-2", "CUST-A-1", "2025-11-06", "PENDING", "Mobile \t <-- fixed", "a/1.csv", 2, D1),
        ("ORD-3", " ", "2025-11-06", "PENDING", "Web", "a/1.csv", 3, D1),
        ("ORD-4", "CUST-A-9", "2025-11-07", "completed", None, "a/1.csv", 4, D1),
    ])
    c = raw(spark, "c_orders", [("ORD-2", "C-CUST-1", "2025-11-08", "COMPLETED", "b/1.csv", 1, D1)])
    got = {(r.client_id, r.order_id): r for r in staging.stage_orders(a, c).collect()}
    # The bad first copy of ORD-1 hides the good later one; ORD-3 has no customer.
    assert set(got) == {("A", "ORD-2"), ("A", "ORD-4"), ("C", "ORD-2")}
    assert got[("A", "ORD-2")].channel == "Mobile"
    assert got[("C", "ORD-2")].channel is None
    assert got[("A", "ORD-4")].order_status == "completed"
    assert all(not (r.has_missing_date or r.has_invalid_ref or r.is_duplicate) for r in got.values())


def test_stage_products_keeps_first_copy_and_flags_prices(spark):
    a = raw(spark, "a_products", [
        ("SKU-1", "Lamp", "Home", "59.99", "USD", "true", "a/1.csv", 2, D1),
        ("SKU-1", "Lamp", "Home", "-59.99", "USD", "true", "a/1.csv", 5, D1),
        ("SKU-2", "Cable", "Cables", "12,50", "usd", "Y", "a/1.csv", 3, D1),
        ("SKU-3", "Plug", None, "0.00", "", "1", "a/1.csv", 4, D1),
    ])
    c = raw(spark, "c_products", [("SKU-1", "Stand", "Home", "19.9950", "EUR", "no", "b/1.csv", 1, D1)])
    got = {(r.client_id, r.sku): r for r in staging.stage_products(a, c).collect()}
    assert got[("A", "SKU-1")].unit_price == Decimal("59.99")
    assert (got[("A", "SKU-2")].unit_price, got[("A", "SKU-2")].is_price_valid) == (None, False)
    assert (got[("A", "SKU-3")].is_price_valid, got[("A", "SKU-3")].currency) == (False, None)
    assert (got[("C", "SKU-1")].unit_price, got[("C", "SKU-1")].is_active) == (Decimal("20.00"), False)


def test_stage_payments(spark):
    p = raw(spark, "c_payments", [
        ("PAY-1", "ORD-1", "CreditCard", "-10.00", "USD", "REFUNDED", "b/1.csv", 1, D1),
        ("PAY-2", "ORD-2", "PayPal", "0", "USD", "settled", "b/1.csv", 2, D1),
        ("PAY-3", "ORD-3", "", "0.00", "USD", "CANCELLED", "b/1.csv", 3, D1),
        ("PAY-3", "ORD-3", "Crypto", "5.00", "USD", "SETTLED", "b/2.csv", 1, D2),
        ("PAY-4", "ORD-4", "Cash", "abc", "USD", "SETTLED", "b/1.csv", 4, D1),
    ])
    got = {r.payment_id: r for r in staging.stage_payments(p).collect()}
    assert [got[k].has_negative_amt for k in ("PAY-1", "PAY-2", "PAY-3", "PAY-4")] == [False, True, False, False]
    assert got["PAY-3"].payment_method is None and got["PAY-1"].amount == Decimal("-10.00")
