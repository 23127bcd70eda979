"""Spark's XML flattening against a plain ElementTree walk of the same documents."""

import os
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from martforge import jobs

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def text(node, path):
    el = node.find(path) if node is not None else None
    if el is None:
        return None
    return el.text if el.text is not None else ""


def number(value, places):
    if value is None:
        return None
    t = value.strip(" \t\r\n")
    if not PLAIN.match(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d


def expected_lines(path, raw):
    root = ET.fromstring(raw)
    out = []
    record_pos = 0
    for rec in root:
        if rec.tag != "Transaction":
            continue
        record_pos += 1
        items = rec.find("Items")
        if items is None:
            continue
        header = (text(rec, "TransactionID"), text(rec, "Order/OrderID"), text(rec, "Order/OrderDate"),
                  text(rec, "Order/Customer/CustomerID"), text(rec, "Order/Customer/Name/FirstName"))
        last = text(rec, "Order/Customer/Name/LastName")
        if last is None:
            last = text(rec, "Order/Customer/Name/LastLastName")
        email, method = text(rec, "Order/Customer/Email"), text(rec, "Payment/Method")
        amount = number(text(rec, "Payment/Amount"), 2)
        for item_pos, item in enumerate(items.findall("Item"), start=1):
            sku, desc, qty = text(item, "SKU"), text(item, "Description"), text(item, "Quantity")
            price_text = text(item, "UnitPrice")
            if all(v in (None, "") for v in (sku, desc, qty, price_text)):
                continue
            q = number(qty, 0)
            out.append((path, record_pos, item_pos, *header, last, email, method,
                        str(amount) if amount is not None else None, sku, desc,
                        abs(int(q)) if q is not None else None,
                        str(number(price_text, 2)) if number(price_text, 2) is not None else None))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_xml_lines_match_elementtree(spark, data_dir, sample):
    medium_dir = os.path.join(data_dir, sample)
    if not os.path.isdir(medium_dir):
        pytest.skip(f"no {sample} sample")
    docs = duckdb.connect().execute(
        f"SELECT _source_file, _raw_xml FROM read_parquet('{os.path.join(medium_dir, 'a_transaction_docs.parquet')}')"
        " WHERE _source_file LIKE '%.xml'").fetchall()
    expected = sorted((row for path, raw in docs for row in expected_lines(path, raw)),
                      key=lambda t: (t[0], t[1], t[2]))
    got = jobs.parse_xml_transactions(spark, medium_dir).collect()
    got = sorted(((r._source_file, r.record_pos, r.item_pos, r.transaction_id, r.order_id, r.order_date,
                   r.customer_id, r.first_name, r.last_name, r.email, r.payment_method,
                   str(r.payment_amount) if r.payment_amount is not None else None, r.sku, r.description,
                   r.quantity, str(r.unit_price) if r.unit_price is not None else None) for r in got),
                 key=lambda t: (t[0], t[1], t[2]))
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:3]
