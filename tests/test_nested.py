"""Flattening XML and JSON documents into line items."""

import datetime as dt
from decimal import Decimal

from martforge.plans import staging

LOADED = dt.datetime(2025, 11, 2, 3, 0, 0)

# Made-up documents for the test; they mimic the delivered layout.
XML_DOC = """<?xml version="1.0" encoding="UTF-8"?>
<SalesData client="ClientA" generatedAt="2025-11-02T01:00:00Z">
  <!-- first -->
  <Transaction>
    <TransactionID>TXN-1</TransactionID>
    <Order><OrderID>ORD-1</OrderID><OrderDate>2025-11-01</OrderDate>
      <Customer><CustomerID>CUST-A-1</CustomerID>
        <Name><FirstName>Ana</FirstName><LastName>Lee</LastName></Name>
        <Email>ana@x.test</Email><LoyaltyTier>GOLD</LoyaltyTier></Customer></Order>
    <Items>
      <Item><SKU>SKU-A-1</SKU><Description>Lamp</Description><Quantity>2</Quantity><UnitPrice currency="USD">10.50</UnitPrice></Item>
      <Item><SKU>SKU-A-2</SKU><Description>Cable</Description><Quantity>-3</Quantity><UnitPrice currency="USD">-1.25</UnitPrice></Item>
    </Items>
    <Payment><Method>CreditCard</Method><Amount currency="USD">-17.25</Amount></Payment>
    <Notes>extra node</Notes>
  </Transaction>
  <Transaction>
    <TransactionID>TXN-2</TransactionID>
    <Order><OrderID></OrderID><Customer><CustomerID>CUST-A-2</CustomerID>
      <Name><FirstName> Bo </FirstName><LastLastName>Wu</LastLastName></Name></Customer></Order>
    <Items><Item><SKU>SKU-A-3</SKU><Quantity>1.5</Quantity><UnitPrice currency="USD">abc</UnitPrice></Item></Items>
    <Payment><Method></Method></Payment>
  </Transaction>
  <Transaction>
    <TransactionID>TXN-3</TransactionID>
    <Items/>
  </Transaction>
  <Transaction>
    <TransactionID>TXN-4</TransactionID>
    <Items><Item><SKU></SKU><Description></Description><Quantity></Quantity><UnitPrice currency="USD"></UnitPrice></Item>
      <Item><SKU>SKU-A-9</SKU><Quantity></Quantity></Item></Items>
  </Transaction>
</SalesData>"""

JSON_DOC = """{
  "client": "ClientC", "batchTimestamp": "2025-11-02T04:00:00Z",
  "transactions": [
    {"id": "C-TXN-1", "order": {"id": "C-ORD-1", "date": "2025-11-01",
       "customer": {"id": "C-CUST-1", "name": "Mia Van Dyke", "email": "mia@x.test"}},
     "items": [{"sku": "C-SKU-1", "description": "Stand", "qty": -2, "price": {"amount": 9.90, "currency": "USD"}},
               {"sku": "C-SKU-2", "qty": "3", "price": {"amount": null}}],
     "payment": {"method": "PayPal", "total": 19.80}, "channel": "web"},
    {"id": "C-TXN-2", "order": {"id": "C-ORD-2", "customer": {"id": "C-CUST-2", "name": "Solo"}},
     "items": [], "payment": {"method": null, "total": "7.5"}},
    {"id": null, "items": [{"sku": "C-SKU-1", "qty": 1, "price": {"amount": 1}}]}
  ]
}"""


def docs(spark, name, text_col, text, path):
    return spark.createDataFrame([(path, text, LOADED)], f"_source_file string, {text_col} string, _loaded_at timestamp_ntz")


def test_xml_lines(spark):
    d = docs(spark, "a", "_raw_xml", XML_DOC, "client_a/t/2025-11-02/f.xml")
    got = staging.parse_xml_transactions(d).orderBy("record_pos", "item_pos").collect()
    assert [(r.record_pos, r.item_pos, r.transaction_id) for r in got] == [
        (1, 1, "TXN-1"), (1, 2, "TXN-1"), (2, 1, "TXN-2"), (4, 2, "TXN-4")]
    first, second, third, fourth = got
    assert (first.quantity, first.unit_price, first.payment_amount) == (2, Decimal("10.50"), Decimal("-17.25"))
    assert (second.quantity, second.unit_price) == (3, Decimal("-1.25"))
    assert (first.first_name, first.last_name, first.email) == ("Ana", "Lee", "ana@x.test")
    # Texts are kept as written; the misspelt tag stands in for the last name; empty is ''.
    assert (third.first_name, third.last_name, third.order_id, third.payment_method) == (" Bo ", "Wu", "", "")
    assert third.quantity == 2 and third.unit_price is None and third.payment_amount is None
    assert fourth.sku == "SKU-A-9" and fourth.quantity is None


def test_xml_txt_files_are_skipped_by_default(spark):
    d = docs(spark, "a", "_raw_xml", XML_DOC, "client_a/t/2025-11-02/f.txt")
    assert staging.parse_xml_transactions(d).count() == 0
    assert staging.parse_xml_transactions(d, r".*").count() == 4


def test_json_lines(spark):
    d = docs(spark, "c", "_raw_json", JSON_DOC, "client_b/t/2025-11-02/f.json")
    got = staging.parse_json_transactions(d).orderBy("record_pos", "item_pos").collect()
    assert [(r.record_pos, r.item_pos, r.transaction_id, r.sku) for r in got] == [
        (1, 1, "C-TXN-1", "C-SKU-1"), (1, 2, "C-TXN-1", "C-SKU-2"), (3, 1, None, "C-SKU-1")]
    a, b, c = got
    assert (a.first_name, a.last_name) == ("Mia", "Dyke")
    assert (a.quantity, a.unit_price, a.payment_amount) == (2, Decimal("9.90"), Decimal("19.80"))
    assert (b.quantity, b.unit_price) == (3, None)


def test_stage_transactions_merges_repeats_and_drops_blank_ids(spark):
    d1 = docs(spark, "c", "_raw_json", JSON_DOC, "client_b/t/2025-11-02/f.json")
    later = spark.createDataFrame([("client_b/t/2025-11-03/g.json", JSON_DOC, dt.datetime(2025, 11, 3))],
                                  "_source_file string, _raw_json string, _loaded_at timestamp_ntz")
    xml = docs(spark, "a", "_raw_xml", XML_DOC, "client_a/t/2025-11-02/f.xml")
    lines = staging.stage_transactions(xml, d1.unionByName(later))
    c_lines = lines.filter("client_id = 'C'").collect()
    # The repeated batch adds nothing; the line without an ID is dropped; the first file wins.
    assert sorted(r.sku for r in c_lines) == ["C-SKU-1", "C-SKU-2"]
    assert {r._source_file for r in c_lines} == {"client_b/t/2025-11-02/f.json"}
    assert lines.filter("client_id = 'A'").count() == 4
