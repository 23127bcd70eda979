"""Staging models: every client's feeds conformed, cleaned, deduplicated and unioned.

Each function takes raw DataFrames and returns a lazy DataFrame; nothing
runs until a sink or an action.  Rules follow one order everywhere: trim and
null the raw text, conform columns per client, union the clients, then keep
the first delivered copy of each natural key.

The ``unify_*`` functions take any number of clients, as pairs of a declared
feed and its raw rows; how a feed is conformed follows from its columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators import nested
from martforge.operators.dedup import CSV_FILE_ORDER, dedup_first, first_per_group
from martforge.operators.reshape import union_all
from martforge.sources.tables import FEEDS, Feed

# Order that defines "first delivered" for lines of transaction documents.
LINE_ORDER = ("_loaded_at", "_source_file", "record_pos", "item_pos")

# The natural key of a staged transaction line.
LINE_KEY = ("client_id", "transaction_id", "customer_id", "order_id", "sku", "quantity", "unit_price")

XML_PATH_PATTERN = r".*\.xml$"

STAGE_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "loyalty_tier",
                          "signup_source", "is_active", "is_email_valid", "client_id", "_loaded_at")
STAGE_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "channel",
                       "has_missing_date", "has_invalid_ref", "is_duplicate", "client_id", "_loaded_at")
STAGE_PRODUCT_COLUMNS = ("sku", "product_name", "category", "unit_price", "currency", "is_active",
                         "is_price_valid", "client_id", "_loaded_at")
STAGE_PAYMENT_COLUMNS = ("payment_id", "order_id", "payment_method", "amount", "currency", "status",
                         "has_negative_amt", "client_id", "_loaded_at")
STAGE_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "email", "first_name", "last_name",
                             "order_id", "order_date", "payment_method", "payment_amount", "sku",
                             "quantity", "unit_price", "client_id", "_source_file", "_loaded_at")
PARSED_LINE_COLUMNS = ("_source_file", "record_pos", "item_pos", "transaction_id", "order_id",
                       "order_date", "customer_id", "first_name", "last_name", "email",
                       "payment_method", "payment_amount", "sku", "quantity", "unit_price")



def cleaned(raw: DataFrame, table: str) -> DataFrame:
    """A raw CSV feed with every business field trimmed and null tokens nulled."""
    return C.clean_feed(raw, FEEDS[table].columns)


def _delivered(feed: Feed, column: str) -> Column:
    """A text column, NULL where the feed lacks it."""
    return F.col(column) if column in feed.columns else F.lit(None).cast("string").alias(column)


def _conformed(feed: Feed, raw: DataFrame, *columns: str | Column) -> DataFrame:
    """A feed's rows with business fields trimmed and null tokens nulled, as ``columns``, client and lineage."""
    return C.clean_feed(raw, feed.columns).select(*columns, F.lit(feed.client_id).alias("client_id"), *CSV_FILE_ORDER)


def unify_customers(feeds: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Customers of all feeds, one row per client and customer ID (first delivered copy)."""
    frames = []
    for feed, raw in feeds:
        first, last, tier = F.col("first_name"), F.col("last_name"), F.coalesce("loyalty_tier", F.lit("UNKNOWN"))
        if "customer_name" in feed.columns:
            first, last = C.first_token("customer_name"), C.second_token("customer_name")
        if "segment" in feed.columns:
            tier = C.map_codes(F.upper("segment"), feed.tiers or {}, "UNKNOWN")
        frames.append(_conformed(
            feed, raw, "customer_id", first.alias("first_name"), last.alias("last_name"), "email",
            tier.alias("loyalty_tier"), _delivered(feed, "signup_source"), C.parse_boolean("is_active").alias("is_active")))
    unified = union_all(frames).withColumn("is_email_valid", C.is_valid_email("email"))
    return dedup_first(unified, ["client_id", "customer_id"]).select(*STAGE_CUSTOMER_COLUMNS)


def stage_customer(a_customers: DataFrame, c_customers: DataFrame) -> DataFrame:
    """:func:`unify_customers` of clients A and C."""
    return unify_customers([(FEEDS["a_customers"], a_customers), (FEEDS["c_customers"], c_customers)])


# Internal join key between staged lines and staged orders.  Staged orders
# are deduplicated on (client_id, ORDER_KEY), so the order lookup of the facts
# reuses that partitioning.  A line without an order ID gets a key that no
# order can have and that spreads such lines over the join by transaction
# instead of piling them into one partition.
ORDER_KEY = "_mf_order_key"


def order_key_of_orders() -> Column:
    return F.struct(F.col("order_id").isNull().alias("missing"), F.col("order_id").alias("id"))


def order_key_of_lines() -> Column:
    missing = C.is_blank("order_id")
    return F.struct(missing.alias("missing"),
                    F.when(missing, F.col("transaction_id")).otherwise(F.col("order_id")).alias("id"))


def stage_orders(a_orders: DataFrame, c_orders: DataFrame) -> DataFrame:
    """:func:`unify_orders` of clients A and C."""
    return unify_orders([(FEEDS["a_orders"], a_orders), (FEEDS["c_orders"], c_orders)]).select(*STAGE_ORDER_COLUMNS)


def unify_orders(feeds: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Orders of all feeds: first delivered copy per client and order, then only valid ones.

    Validation runs after deduplication, so a bad first copy hides a later
    good one; the flags of kept rows are therefore always false.  The rows
    carry the internal :data:`ORDER_KEY` and are partitioned on it.
    """
    frames = [_conformed(feed, raw, "order_id", "customer_id", "order_date", "order_status",
                         C.strip_annotation(_delivered(feed, "channel")).alias("channel")) for feed, raw in feeds]
    keyed = union_all(frames).withColumn(ORDER_KEY, order_key_of_orders())
    first = dedup_first(keyed, ["client_id", ORDER_KEY])
    flagged = first.withColumns({
        "has_missing_date": C.parse_iso_date("order_date").isNull(),
        "has_invalid_ref": F.col("customer_id").isNull(),
        "is_duplicate": F.lit(False),
    })
    return (flagged.filter(~F.col("has_missing_date") & ~F.col("has_invalid_ref"))
                   .select(*STAGE_ORDER_COLUMNS, ORDER_KEY))


def unify_products(feeds: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Catalogues of all feeds with typed prices, one row per client and SKU; bad prices are kept and flagged."""
    frames = [_conformed(feed, raw, "sku", "product_name", "category", C.parse_decimal("unit_price", 12, 2).alias("unit_price"),
                         "currency", C.parse_boolean("is_active").alias("is_active")) for feed, raw in feeds]
    typed = union_all(frames).withColumn("is_price_valid", C.is_valid_price("unit_price"))
    return dedup_first(typed, ["client_id", "sku"]).select(*STAGE_PRODUCT_COLUMNS)


def stage_products(a_products: DataFrame, c_products: DataFrame) -> DataFrame:
    """:func:`unify_products` of clients A and C."""
    return unify_products([(FEEDS["a_products"], a_products), (FEEDS["c_products"], c_products)])


def unify_payments(feeds: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Payments of all feeds, signed, with a refund-aware flag for suspicious amounts; one row per client and payment ID."""
    frames = [_conformed(feed, raw, "payment_id", "order_id", "payment_method", C.parse_decimal("amount", 14, 2).alias("amount"),
                         "currency", "status") for feed, raw in feeds]
    flagged = union_all(frames).withColumn("has_negative_amt", C.flag_negative_payment("amount", "status"))
    return dedup_first(flagged, ["client_id", "payment_id"]).select(*STAGE_PAYMENT_COLUMNS)


def stage_payments(c_payments: DataFrame) -> DataFrame:
    """:func:`unify_payments` of client C, the only one that delivers them."""
    return unify_payments([(FEEDS["c_payments"], c_payments)])


def parse_xml_transactions(a_transaction_docs: DataFrame, path_pattern: str = XML_PATH_PATTERN) -> DataFrame:
    """Client A XML documents as line items with header fields (see :mod:`nested`)."""
    docs = nested.spread_documents(a_transaction_docs.filter(F.col("_source_file").rlike(path_pattern)))
    records = nested.xml_header(nested.xml_records(docs))
    return nested.xml_items(records)


def parse_json_transactions(c_transaction_docs: DataFrame) -> DataFrame:
    """Client C JSON batches as line items with header fields (see :mod:`nested`)."""
    records = nested.json_header(nested.json_records(nested.spread_documents(c_transaction_docs)))
    return nested.json_items(records)


def unify_lines(documents: Iterable[tuple[str, DataFrame]], xml_pattern: str = XML_PATH_PATTERN) -> DataFrame:
    """Parsed lines of all clients with ``client_id`` and document ``_loaded_at``, before dedup.

    ``documents`` pairs client IDs with raw documents, XML (``_raw_xml``) or JSON (``_raw_json``).
    ``quantity`` is absolute; ``signed_quantity`` is as delivered.
    """
    frames = []
    for client_id, docs in documents:
        lines = parse_xml_transactions(docs, xml_pattern) if "_raw_xml" in docs.columns else parse_json_transactions(docs)
        frames.append(lines.select(*PARSED_LINE_COLUMNS, "signed_quantity", "_loaded_at", F.lit(client_id).alias("client_id")))
    return union_all(frames)


def transaction_lines(a_transaction_docs: DataFrame, c_transaction_docs: DataFrame,
                      xml_pattern: str = XML_PATH_PATTERN) -> DataFrame:
    """:func:`unify_lines` of clients A and C."""
    return unify_lines([("A", a_transaction_docs), ("C", c_transaction_docs)], xml_pattern)


def stage_transactions_from_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a transaction ID and merge repeated deliveries of a line."""
    return stage_transactions_keyed(lines).select(*STAGE_TRANSACTION_COLUMNS)


def stage_transactions_keyed(lines: DataFrame) -> DataFrame:
    """Staged lines plus the internal :data:`ORDER_KEY`.

    Deduplication is partitioned on the whole line key, so Spark cuts each
    group of copies down to one row per map task before the shuffle; even a
    line delivered a huge number of times never gathers in one task.
    """
    keyed = lines.filter(F.col("transaction_id").isNotNull() & (F.trim(F.col("transaction_id")) != ""))
    first = first_per_group(keyed, LINE_KEY, LINE_ORDER)
    return first.select(*STAGE_TRANSACTION_COLUMNS).withColumn(ORDER_KEY, order_key_of_lines())


def stage_transactions(a_transaction_docs: DataFrame, c_transaction_docs: DataFrame) -> DataFrame:
    """Unified staged transaction lines, one per client, transaction, customer, order, SKU,
    quantity and price; the first delivered copy wins."""
    return stage_transactions_from_lines(transaction_lines(a_transaction_docs, c_transaction_docs))
