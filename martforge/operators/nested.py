"""Flatten nested transaction documents into records and line items.

Each raw document is one row holding the whole file as text.  The XML and
JSON parsers run inside the JVM (``from_xml`` / ``from_json``) with explicit
schemas that read every leaf as text, so unknown nodes are ignored and
missing ones are NULL; ``posexplode`` then yields records and items with
their 1-based positions.  One item and many items need no separate paths:
the XML schema declares ``Item`` as an array, which covers both shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.cleanse import parse_decimal, parse_json_decimal, parse_whole_number

# Children of the XML root that are read; every leaf is text.
XML_DOCUMENT_SCHEMA = (
    "Transaction ARRAY<STRUCT<"
    "TransactionID: STRING, "
    "`Order`: STRUCT<OrderID: STRING, OrderDate: STRING, "
    "Customer: STRUCT<CustomerID: STRING, Email: STRING, "
    "Name: STRUCT<FirstName: STRING, LastName: STRING, LastLastName: STRING>>>, "
    "Items: STRUCT<Item: ARRAY<STRUCT<SKU: STRING, Description: STRING, Quantity: STRING, "
    "UnitPrice: STRUCT<_VALUE: STRING, _currency: STRING>>>>, "
    "Payment: STRUCT<Method: STRING, Amount: STRUCT<_VALUE: STRING, _currency: STRING>>>>"
)

# Texts are kept exactly as written; an empty element is the empty string.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# The JSON batch object; every leaf is text.
JSON_DOCUMENT_SCHEMA = (
    "client STRING, batchTimestamp STRING, "
    "transactions ARRAY<STRUCT<"
    "id: STRING, "
    "`order`: STRUCT<id: STRING, date: STRING, customer: STRUCT<id: STRING, name: STRING, email: STRING>>, "
    "items: ARRAY<STRUCT<sku: STRING, description: STRING, qty: STRING, "
    "price: STRUCT<amount: STRING, currency: STRING>>>, "
    "payment: STRUCT<method: STRING, total: STRING>>>"
)


def spread_documents(docs: DataFrame, key: str = "_source_file") -> DataFrame:
    """Spread whole documents over the cluster's cores before parsing them.

    A document table holds few, large rows, so its scan can yield far fewer
    partitions than there are cores.  Rows are placed by file path, which is
    the same whenever a lost partition is computed again.
    """
    spread = docs.sparkSession.sparkContext.defaultParallelism * 2
    return docs.repartition(spread if docs.isStreaming else max(spread, docs.rdd.getNumPartitions()), key)


def is_well_formed(text: Column, broken: Column, xml: bool) -> Column:
    """Whether a text is exactly one XML or JSON document; a missing or blank text is none.

    ``broken`` is what the parser noted as unreadable.  The XML parser stops at the end of the root
    element and the JSON parser at the end of the first value, so what follows is looked at here.
    An XML root's name must not recur inside it.
    """
    if not xml:
        # Only one value with nothing around it makes a list of one.
        return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)) & (F.trim(text) != "")
    bare = F.regexp_replace(text, r"(?s)<!--.*?-->|<\?.*?\?>", "")
    end = F.concat(F.lit("</"), F.regexp_extract(bare, r"<([^\s<>/!]+)", 1))
    at = F.instr(bare, end)
    after = bare.substr(at + F.length(end), F.lit(2147483647))
    closed = F.when(at > 0, after.rlike(r"^\s*>\s*$")).otherwise(bare.rlike(r"/>\s*$"))
    return F.coalesce(broken.isNull() & (F.trim(text) != "") & closed, F.lit(False))


def _parsed(text_col: str) -> Column:
    """A document as a struct, with ``_broken`` set where the parser failed."""
    if text_col == "_raw_xml":
        return F.from_xml(F.col(text_col), f"{XML_DOCUMENT_SCHEMA}, _broken STRING",
                          {**XML_OPTIONS, "columnNameOfCorruptRecord": "_broken"})
    return F.from_json(F.col(text_col), JSON_DOCUMENT_SCHEMA)


def _with_soundness(docs: DataFrame, text_col: str) -> DataFrame:
    """Each document parsed once: ``_doc`` and whether it is ``sound``."""
    xml = text_col == "_raw_xml"
    parsed = docs.withColumn("_doc", _parsed(text_col))
    broken = F.col("_doc._broken") if xml else F.lit(None)
    return parsed.withColumn("sound", is_well_formed(F.col(text_col), broken, xml))


def malformed_documents(docs: DataFrame, text_col: str, feed: str) -> DataFrame:
    """``feed, _source_file`` of each file that is not one well-formed XML or JSON document.

    ``text_col`` is ``_raw_xml`` or ``_raw_json``.
    """
    return (_with_soundness(spread_documents(docs), text_col).filter(~F.col("sound"))
            .select(F.lit(feed).alias("feed"), "_source_file").distinct())


def checked_records(docs: DataFrame, text_col: str) -> DataFrame:
    """:func:`xml_records` or :func:`json_records` with ``sound``; a damaged document is one row without record."""
    xml = text_col == "_raw_xml"
    keep = [c for c in docs.columns if c != text_col]
    header = [] if xml else [F.when(F.col("sound"), F.col("_doc.batchTimestamp")).alias("batch_timestamp")]
    records = F.when(F.col("sound"), F.col("_doc.Transaction" if xml else "_doc.transactions"))
    return (_with_soundness(docs, text_col).select(*keep, "sound", *header, F.posexplode_outer(records).alias("_pos", "rec"))
            .filter(~F.col("sound") | F.col("_pos").isNotNull())
            .withColumn("record_pos", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def checked_documents(docs: DataFrame, text_col: str) -> DataFrame:
    """The documents as they are, with ``sound``."""
    return _with_soundness(docs, text_col).drop("_doc")


def xml_records(docs: DataFrame, text_col: str = "_raw_xml") -> DataFrame:
    """One row per ``Transaction`` child of each document's root, with ``record_pos``.

    Other columns of ``docs`` (lineage) are carried along.
    """
    keep = [c for c in docs.columns if c != text_col]
    parsed = docs.select(*keep, F.from_xml(F.col(text_col), XML_DOCUMENT_SCHEMA, XML_OPTIONS).alias("_doc"))
    return (parsed.select(*keep, F.posexplode("_doc.Transaction").alias("_pos", "rec"))
                  .withColumn("record_pos", (F.col("_pos") + 1).cast("int"))
                  .drop("_pos"))


def xml_header(records: DataFrame) -> DataFrame:
    """Header fields of each XML record; ``LastLastName`` stands in for a missing ``LastName``."""
    r = F.col("rec")
    return records.withColumns({
        "transaction_id": r["TransactionID"],
        "order_id": r["Order"]["OrderID"],
        "order_date": r["Order"]["OrderDate"],
        "customer_id": r["Order"]["Customer"]["CustomerID"],
        "first_name": r["Order"]["Customer"]["Name"]["FirstName"],
        "last_name": F.coalesce(r["Order"]["Customer"]["Name"]["LastName"],
                                r["Order"]["Customer"]["Name"]["LastLastName"]),
        "email": r["Order"]["Customer"]["Email"],
        "payment_method": r["Payment"]["Method"],
        "payment_amount": parse_decimal(r["Payment"]["Amount"]["_VALUE"], 14, 2),
    })


def xml_items(records: DataFrame) -> DataFrame:
    """One row per ``Item`` of each record, dropping items with no SKU, text, quantity or price.

    Records without items give no rows.
    """
    exploded = records.select("*", F.posexplode("rec.Items.Item").alias("_ipos", "item"))
    i = F.col("item")
    empty_item = F.coalesce(F.nullif(i["SKU"], F.lit("")), F.nullif(i["Description"], F.lit("")),
                            F.nullif(i["Quantity"], F.lit("")),
                            F.nullif(i["UnitPrice"]["_VALUE"], F.lit(""))).isNull()
    return (exploded.filter(~empty_item)
                    .withColumns({
                        "item_pos": (F.col("_ipos") + 1).cast("int"),
                        "sku": i["SKU"],
                        "description": i["Description"],
                        "quantity": F.abs(parse_whole_number(i["Quantity"])),
                        "signed_quantity": parse_whole_number(i["Quantity"]),
                        "unit_price": parse_decimal(i["UnitPrice"]["_VALUE"], 12, 2),
                    })
                    .drop("_ipos", "item"))


def json_records(docs: DataFrame, text_col: str = "_raw_json") -> DataFrame:
    """One row per element of each batch's ``transactions`` array, with ``record_pos``."""
    keep = [c for c in docs.columns if c != text_col]
    parsed = docs.select(*keep, F.from_json(F.col(text_col), JSON_DOCUMENT_SCHEMA).alias("_doc"))
    return (parsed.select(*keep, F.col("_doc.batchTimestamp").alias("batch_timestamp"),
                          F.posexplode("_doc.transactions").alias("_pos", "rec"))
                  .withColumn("record_pos", (F.col("_pos") + 1).cast("int"))
                  .drop("_pos"))


def json_header(records: DataFrame) -> DataFrame:
    """Header fields of each JSON record; the customer name splits into first and last token."""
    r = F.col("rec")
    name = r["order"]["customer"]["name"]
    return records.withColumns({
        "transaction_id": r["id"],
        "order_id": r["order"]["id"],
        "order_date": r["order"]["date"],
        "customer_id": r["order"]["customer"]["id"],
        "first_name": F.split_part(name, F.lit(" "), F.lit(1)),
        "last_name": F.split_part(name, F.lit(" "), F.lit(-1)),
        "email": r["order"]["customer"]["email"],
        "payment_method": r["payment"]["method"],
        "payment_amount": parse_json_decimal(r["payment"]["total"], 14, 2),
    })


def json_items(records: DataFrame) -> DataFrame:
    """One row per element of each record's ``items``; empty or missing arrays give none."""
    exploded = records.select("*", F.posexplode("rec.items").alias("_ipos", "item"))
    i = F.col("item")
    signed_quantity = parse_json_decimal(i["qty"], 38, 0).try_cast("bigint")
    return (exploded.withColumns({
                "item_pos": (F.col("_ipos") + 1).cast("int"),
                "sku": i["sku"],
                "description": i["description"],
                "quantity": F.abs(signed_quantity),
                "signed_quantity": signed_quantity,
                "unit_price": parse_json_decimal(i["price"]["amount"], 12, 2),
            })
            .drop("_ipos", "item"))
