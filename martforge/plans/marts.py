"""Star-schema marts: five dimensions and the line- and transaction-grain facts.

Join strategy: client, date and payment-type dimensions are bounded by
construction (a handful of clients, the calendar's days, four methods) and
are broadcast explicitly.  Customer and product dimensions grow with the
data; they are joined without hints, so the planner broadcasts them only
when their measured size is under the broadcast threshold and otherwise
uses a shuffle join, where AQE splits a skewed customer's partition.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators.dedup import first_per_group, flag_duplicates
from martforge.operators.generate import calendar_days
from martforge.operators.keys import add_unknown_member, assign_dense_key, lookup_key
from martforge.operators.reshape import union_all
from martforge.plans.staging import LINE_KEY, LINE_ORDER, ORDER_KEY, order_key_of_lines, order_key_of_orders
from martforge.session import run_timestamp
from martforge.sources.tables import ANNOUNCED_CLIENTS, Client

# The payment methods the business reports on, plus the fallback member.
PAYMENT_METHODS = ("BankTransfer", "CreditCard", "PayPal", "Unknown")
UNKNOWN_PAYMENT_METHOD = "Unknown"
# Keys are dense in method-name order, so the fallback member's key is fixed.
UNKNOWN_PAYMENT_TYPE_KEY = sorted(PAYMENT_METHODS).index(UNKNOWN_PAYMENT_METHOD) + 1

# Default calendar bounds, both included.
CALENDAR_START = _dt.date(2025, 11, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

UNKNOWN_CUSTOMER = {"customer_key": -1, "customer_id": "UNKNOWN", "client_key": 1,
                    "first_name": "Unknown", "last_name": "Customer", "full_name": "Unknown Customer",
                    "email": "unknown@unknown.com", "loyalty_tier": "UNKNOWN",
                    "signup_source": "UNMATCHED", "is_active": False, "is_email_valid": False}
UNKNOWN_PRODUCT = {"product_key": -1, "sku": "UNKNOWN", "client_key": 1,
                   "product_name": "Unknown Product", "category": "UNMATCHED", "unit_price": "0.00",
                   "currency": "USD", "is_active": False, "is_price_valid": False}
UNKNOWN_DATE = {"date_key": -1, "month_name": "Unknown", "day_name": "Unknown"}

FACT_ORDER_COLUMNS = ("transaction_id", "order_id", "client_key", "customer_key", "product_key",
                      "date_key", "payment_type_key", "quantity", "unit_price", "line_total",
                      "payment_amount", "payment_method", "sku", "customer_id", "first_name",
                      "last_name", "email", "unmatched_customer", "unmatched_product",
                      "unmatched_date", "_source_file", "_loaded_at")
FACT_TRANSACTION_COLUMNS = ("transaction_id", "order_id", "client_key", "customer_key", "date_key",
                            "payment_type_key", "order_status", "order_channel", "order_count",
                            "item_count", "total_quantity", "total_line_amount", "payment_amount",
                            "unmatched_customer", "unmatched_date", "source_file", "loaded_at")


def dim_client(spark: SparkSession, clients: Sequence[Client], raw: Mapping[str, DataFrame], run_time=None) -> DataFrame:
    """Delivering and announced clients with dense keys in client ID order and each one's delivery folder.

    The folder is the first part of the client's catalogue file paths; a
    client that delivers nothing has none.
    """
    listed = {**{i: (name, False) for i, name in ANNOUNCED_CLIENTS.items()}, **{c.client_id: (c.name, True) for c in clients}}
    rows = spark.createDataFrame([(n, i, *listed[i]) for n, i in enumerate(sorted(listed), 1)],
                                 "client_key bigint, client_id string, client_name string, is_active boolean")
    folders = (union_all([raw[c.products.table].select(F.lit(c.client_id).alias("client_id"), "_source_file") for c in clients])
               .groupBy("client_id")
               .agg(F.min(F.split_part("_source_file", F.lit("/"), F.lit(1))).alias("source_folder")))
    return (rows.join(F.broadcast(folders), "client_id", "left")
                .select("client_key", "client_id", "client_name", "source_folder", "is_active",
                        run_timestamp(run_time).alias("loaded_at")))


def dim_customer(stg_customer: DataFrame, clients: DataFrame, run_time=None) -> DataFrame:
    """Customers of listed clients with dense keys by client and customer ID, plus Unknown."""
    members = stg_customer.join(F.broadcast(clients.select("client_id", "client_key")), "client_id")
    keyed = assign_dense_key(members, [F.col("client_id").asc(), F.col("customer_id").asc_nulls_last()],
                             "customer_key")
    dim = keyed.select(
        "customer_key", "customer_id", "client_key", "first_name", "last_name",
        C.full_name("first_name", "last_name").alias("full_name"), "email",
        C.canonical_tier("loyalty_tier").alias("loyalty_tier"),
        "signup_source", "is_active", "is_email_valid", run_timestamp(run_time).alias("loaded_at"))
    return add_unknown_member(dim, UNKNOWN_CUSTOMER)


def dim_product(stg_products: DataFrame, clients: DataFrame, run_time=None) -> DataFrame:
    """Products of listed clients with dense keys by client and SKU, plus Unknown."""
    members = stg_products.join(F.broadcast(clients.select("client_id", "client_key")), "client_id")
    keyed = assign_dense_key(members, [F.col("client_id").asc(), F.col("sku").asc_nulls_last()],
                             "product_key")
    dim = keyed.select("product_key", "sku", "client_key", "product_name", "category", "unit_price",
                       "currency", "is_active", "is_price_valid", run_timestamp(run_time).alias("loaded_at"))
    return add_unknown_member(dim, UNKNOWN_PRODUCT)


def calendar_attributes(days: DataFrame, col: str = "full_date") -> DataFrame:
    """Key and calendar attributes of a day column (ISO week; Sunday is weekday 0)."""
    d = F.col(col)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"), (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).isin(1, 7).alias("is_weekend"))


def dim_date(spark: SparkSession, start_date=CALENDAR_START, end_date=CALENDAR_END,
             run_time=None) -> DataFrame:
    """The day calendar between two dates, both included, plus the Unknown day."""
    days = calendar_attributes(calendar_days(spark, start_date, end_date))
    dim = days.withColumn("loaded_at", run_timestamp(run_time))
    return add_unknown_member(dim, UNKNOWN_DATE)


def dim_payment_type(spark: SparkSession, run_time=None) -> DataFrame:
    """The reported payment methods keyed in name order; Unknown is a member, not -1."""
    rows = [(i + 1, m) for i, m in enumerate(sorted(PAYMENT_METHODS))]
    return (spark.createDataFrame(rows, "payment_type_key bigint, payment_method string")
                 .withColumn("loaded_at", run_timestamp(run_time)))


def _attach_client(lines: DataFrame, clients: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(clients.select("client_id", "client_key")), "client_id")


def _attach_date(df: DataFrame, dates: DataFrame, date_text: str) -> DataFrame:
    days = F.broadcast(dates.filter(F.col("date_key") != -1)
                            .select(F.col("full_date").alias("_mf_day"), F.col("date_key").alias("_mf_dk")))
    joined = df.join(days, C.parse_iso_date(F.col(date_text)) == F.col("_mf_day"), "left")
    return (joined.withColumn("date_key", F.coalesce("_mf_dk", F.lit(-1)).cast("int"))
                  .withColumn("unmatched_date", F.col("date_key") == -1)
                  .drop("_mf_day", "_mf_dk"))


def _attach_payment_type(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Exact, case-sensitive match on the method; a miss takes the Unknown member's key."""
    pt = payment_types.select(F.col("payment_method").alias("_mf_pm"), "payment_type_key")
    joined = df.join(F.broadcast(pt), F.col("payment_method") == F.col("_mf_pm"), "left")
    fallback = F.lit(UNKNOWN_PAYMENT_TYPE_KEY).cast("bigint")
    return (joined.withColumn("payment_type_key", F.coalesce("payment_type_key", fallback))
                  .drop("_mf_pm"))


def _order_context(stg_orders: DataFrame) -> DataFrame:
    """Order date, status and channel by (client_id, ORDER_KEY) for the line lookups."""
    if ORDER_KEY not in stg_orders.columns:
        stg_orders = stg_orders.withColumn(ORDER_KEY, order_key_of_orders())
    return stg_orders.select("client_id", ORDER_KEY, F.col("order_date").alias("_mf_order_date"),
                             "order_status", "channel")


def _keyed_lines(lines: DataFrame) -> DataFrame:
    return lines if ORDER_KEY in lines.columns else lines.withColumn(ORDER_KEY, order_key_of_lines())


def fact_orders(stg_transactions: DataFrame, stg_orders: DataFrame, clients: DataFrame,
                customers: DataFrame, products: DataFrame, dates: DataFrame,
                payment_types: DataFrame) -> DataFrame:
    """Line-grain fact: one row per staged line of a listed client.

    Keys fall back to -1 (customer, product, date) or the Unknown payment
    type; measures are absolute; ``line_total`` is 0 when an operand is NULL.
    The date comes from the staged order, never from the line itself.
    """
    return fact_order_lines(stg_transactions, stg_orders, clients, customers, products, dates,
                            payment_types).select(*FACT_ORDER_COLUMNS)


def fact_order_lines(stg_transactions: DataFrame, stg_orders: DataFrame | None, clients: DataFrame,
                     customers: DataFrame | None = None, products: DataFrame | None = None,
                     dates: DataFrame | None = None, payment_types: DataFrame | None = None) -> DataFrame:
    """The line fact plus ``signed_unit_price``, the staged price before ``abs``.

    Revenue reports leave out lines whose delivered price is negative; the
    published fact only keeps the absolute price, so they read this frame.
    A dimension left out is not joined, and its key and flag are missing.
    Orders are only needed for dates.
    """
    lines = _attach_client(_keyed_lines(stg_transactions), clients)
    if customers is not None:
        lines = lookup_key(lines, customers, ["client_key", "customer_id"], "customer_key",
                           flag="unmatched_customer")
    if products is not None:
        lines = lookup_key(lines, products, ["client_key", "sku"], "product_key", flag="unmatched_product")
    if dates is not None:
        orders = _order_context(stg_orders).select("client_id", ORDER_KEY, "_mf_order_date")
        lines = _attach_date(lines.join(orders, ["client_id", ORDER_KEY], "left"), dates, "_mf_order_date")
    if payment_types is not None:
        lines = _attach_payment_type(lines, payment_types)
    absent = {c for dimension, names in ((customers, ("customer_key", "unmatched_customer")),
                                         (products, ("product_key", "unmatched_product")),
                                         (dates, ("date_key", "unmatched_date")),
                                         (payment_types, ("payment_type_key",))) if dimension is None for c in names}
    return lines.withColumns({c: F.lit(None) for c in absent}).select(
        "transaction_id", "order_id", "client_key", "customer_key", "product_key", "date_key",
        "payment_type_key", F.abs("quantity").alias("quantity"), F.abs("unit_price").alias("unit_price"),
        C.absolute_line_total("quantity", "unit_price").alias("line_total"),
        F.abs("payment_amount").alias("payment_amount"),
        F.coalesce("payment_method", F.lit(UNKNOWN_PAYMENT_METHOD)).alias("payment_method"),
        "sku", "customer_id", "first_name", "last_name", "email", "unmatched_customer",
        "unmatched_product", "unmatched_date", "_source_file", "_loaded_at",
        F.col("unit_price").alias("signed_unit_price")).drop(*absent)


def rollup_lines(stg_transactions: DataFrame, stg_orders: DataFrame | None) -> DataFrame:
    """Staged lines rolled up per transaction header, with the context of its order.

    The grouping key is wider than the transaction ID, so conflicting copies
    of a header give several rows.  The aggregate runs before all joins, which
    then see one row per header instead of one per line.  An order's context
    follows from the header, so leaving orders out changes no row; the context
    is then NULL.
    """
    signed = F.coalesce(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"), F.lit(0))
    headers = (stg_transactions.groupBy("transaction_id", "order_id", "client_id", "customer_id", "payment_method")
               # order_id is a grouping column: its distinct count is 1 or 0.
               .agg(F.max(F.col("order_id").isNotNull().cast("bigint")).alias("order_count"),
                    F.count(F.lit(1)).alias("item_count"),
                    F.sum("quantity").alias("total_quantity"),
                    F.abs(F.sum(signed)).cast("decimal(38,2)").alias("total_line_amount"),
                    F.abs(F.max("payment_amount")).alias("payment_amount"),
                    F.max("_source_file").alias("source_file"),
                    F.max("_loaded_at").alias("loaded_at")))
    if stg_orders is None:
        return headers.withColumns({c: F.lit(None).cast("string") for c in ("_mf_order_date", "order_status", "order_channel")})
    return (_keyed_lines(headers).join(_order_context(stg_orders), ["client_id", ORDER_KEY], "left")
                                 .withColumnRenamed("channel", "order_channel"))


def fact_transactions(stg_transactions: DataFrame, stg_orders: DataFrame | None, clients: DataFrame,
                      customers: DataFrame | None = None, dates: DataFrame | None = None,
                      payment_types: DataFrame | None = None) -> DataFrame:
    """Transaction-grain fact: one row per rolled-up header of a listed client.

    A dimension left out is not joined, and its key and flag are missing; so
    are order status and channel without orders.
    """
    headers = _attach_client(rollup_lines(stg_transactions, stg_orders), clients)
    if customers is not None:
        headers = lookup_key(headers, customers, ["client_key", "customer_id"], "customer_key",
                             flag="unmatched_customer")
    if dates is not None:
        headers = _attach_date(headers, dates, "_mf_order_date")
    if payment_types is not None:
        headers = _attach_payment_type(headers, payment_types)
    absent = {c for part, names in ((stg_orders, ("order_status", "order_channel")),
                                    (customers, ("customer_key", "unmatched_customer")),
                                    (dates, ("date_key", "unmatched_date")),
                                    (payment_types, ("payment_type_key",))) if part is None for c in names}
    unset = {c: F.lit(None).cast("string") for c in absent if c not in headers.columns}
    return headers.withColumns(unset).select(
        "transaction_id", "order_id", "client_key", "customer_key", "date_key", "payment_type_key",
        F.coalesce("order_status", F.lit("Unknown")).alias("order_status"),
        F.coalesce("order_channel", F.lit("Unknown")).alias("order_channel"),
        "order_count", "item_count", "total_quantity", "total_line_amount", "payment_amount",
        "unmatched_customer", "unmatched_date", "source_file", "loaded_at").drop(*absent)


def fact_payments(stg_payments: DataFrame, stg_orders: DataFrame, clients: DataFrame, customers: DataFrame,
                  dates: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Payment-grain fact: one row per staged payment, with the customer and date of its order.

    Amounts keep their sign.  Payments without a staged order stay, with the
    fallback keys and ``unmatched_order`` set.
    """
    # Payments without an order ID spread over the join by their own ID.
    missing = F.col("order_id").isNull()
    key = F.struct(missing.alias("missing"), F.coalesce("order_id", "payment_id").alias("id"))
    orders = stg_orders.filter(F.col("order_id").isNotNull()).select(
        "client_id", F.struct(F.lit(False).alias("missing"), F.col("order_id").alias("id")).alias("_mf_order"),
        "customer_id", F.col("order_date").alias("_mf_order_date"), F.lit(True).alias("_mf_found"))
    paid = _attach_client(stg_payments.withColumn("_mf_order", key), clients)
    paid = paid.join(orders, ["client_id", "_mf_order"], "left")
    paid = lookup_key(paid, customers, ["client_key", "customer_id"], "customer_key")
    paid = _attach_payment_type(_attach_date(paid, dates, "_mf_order_date"), payment_types)
    return paid.select("payment_id", "order_id", "client_key", "customer_key", "date_key", "payment_type_key",
                       "amount", "currency", "status", "has_negative_amt",
                       F.col("_mf_found").isNull().alias("unmatched_order"))


# --- Documented facts: signed values, kept duplicates, nullable keys, notes. ---

def payment_per_order(stg_payments: DataFrame) -> DataFrame:
    """One payment per client order: the latest-delivered payment's status and amount."""
    latest = first_per_group(stg_payments.filter(F.col("order_id").isNotNull()), ["client_id", "order_id"],
                             [F.col("_loaded_at").desc(), F.col("payment_id").desc()])
    return latest.select("client_id", order_key_of_orders().alias(ORDER_KEY), F.col("status").alias("payment_status"),
                         F.col("amount").alias("paid_amount"))


def _negative_unless_refunded(*amounts: str) -> Column:
    """True when an amount is below zero and the payment isn't a refund."""
    negative = F.least(*[F.coalesce(F.col(a), F.lit(0)) for a in amounts], F.lit(0)) < 0
    return negative & ~F.coalesce(F.upper("payment_status") == "REFUNDED", F.lit(False))


def fact_lines_flagged(lines: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame,
                       clients: DataFrame, customers: DataFrame, products: DataFrame,
                       dates: DataFrame, payment_types: DataFrame) -> DataFrame:
    """The documented line fact over every delivered line, duplicates and signs kept.

    Keys are NULL (not -1) when unmatched, also for a payment method that is
    not reported on.  The payment amount is that of the order's latest payment,
    or the document's where no payment was delivered.  Flags:

    - ``is_duplicate``: a later copy of a line; the first copy is not flagged
    - ``has_negative_qty``: the delivered quantity is below zero
    - ``has_negative_amt``: price or payment is below zero and the payment is not REFUNDED
    - ``has_missing_date``: there is no staged order to give a valid date
    - ``has_invalid_ref``: customer or SKU is not in its dimension
    - ``has_missing_sku``: the SKU is NULL or blank

    ``anomaly_notes`` lists the flags that are true.
    """
    keyed = lines.filter(F.col("transaction_id").isNotNull() & (F.trim("transaction_id") != ""))
    keyed = keyed.withColumn("quantity", F.col("signed_quantity")).drop("signed_quantity")
    keyed = flag_duplicates(keyed, LINE_KEY, LINE_ORDER)
    keyed = _attach_client(keyed, clients)
    keyed = _keyed_lines(keyed).join(_order_context(stg_orders), ["client_id", ORDER_KEY], "left")
    keyed = keyed.join(payment_per_order(stg_payments), ["client_id", ORDER_KEY], "left")
    cust = customers.filter(F.col("customer_key") != -1).select("client_key", "customer_id", "customer_key")
    prod = products.filter(F.col("product_key") != -1).select("client_key", "sku", "product_key")
    keyed = keyed.join(cust, ["client_key", "customer_id"], "left").join(prod, ["client_key", "sku"], "left")
    keyed = _attach_payment_type(_attach_date(keyed, dates, "_mf_order_date"), payment_types).withColumns({
        "date_key": F.nullif("date_key", F.lit(-1)),
        "payment_type_key": F.nullif("payment_type_key", F.lit(UNKNOWN_PAYMENT_TYPE_KEY).cast("bigint")),
        "payment_amount": F.coalesce("paid_amount", "payment_amount"),
    })
    flags = {
        "is_duplicate": F.col("is_duplicate"),
        "has_negative_qty": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "has_negative_amt": _negative_unless_refunded("unit_price", "payment_amount"),
        "has_missing_date": C.parse_iso_date("_mf_order_date").isNull(),
        "has_invalid_ref": F.col("customer_key").isNull() | F.col("product_key").isNull(),
        "has_missing_sku": C.is_blank("sku"),
    }
    return keyed.select(
        "transaction_id", "order_id", "client_key", "customer_key", "product_key", "date_key",
        "payment_type_key", "sku", "quantity", "unit_price",
        C.signed_line_total("quantity", "unit_price").alias("line_amount"), "payment_amount",
        "payment_method", "payment_status", "order_status", F.col("channel").alias("order_channel"),
        "record_pos", "item_pos", "copy_no",
        *[flag.alias(name) for name, flag in flags.items()],
        C.anomaly_notes(flags).alias("anomaly_notes"), "_source_file", "_loaded_at")


def fact_order_summary(flagged_lines: DataFrame) -> DataFrame:
    """The documented order-grain fact over non-duplicate flagged lines, per client order.

    Flags:

    - ``is_duplicate``: more than one transaction bills the order
    - ``has_negative_amt``: the order's total is below zero and its payment is not REFUNDED
    - ``has_missing_date``: there is no staged order to give a valid date
    - ``has_invalid_ref``: the customer is not in the customer dimension
    """
    lines = flagged_lines.filter(~F.col("is_duplicate") & ~C.is_blank("order_id"))
    per_order = lines.groupBy("client_key", "order_id").agg(
        F.sum("line_amount").alias("order_total"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
        *[F.max(c).alias(c) for c in ("payment_amount", "order_status", "payment_status", "order_channel",
                                      "customer_key", "date_key", "payment_type_key", "has_missing_date")])
    flags = {
        "is_duplicate": F.col("transaction_count") > 1,
        "has_negative_amt": _negative_unless_refunded("order_total"),
        "has_missing_date": F.col("has_missing_date"),
        "has_invalid_ref": F.col("customer_key").isNull(),
    }
    return per_order.select(
        "client_key", "order_id", "customer_key", "date_key", "payment_type_key", "order_total", "item_count",
        "transaction_count", "payment_amount", "order_status", "payment_status", "order_channel",
        *[flag.alias(name) for name, flag in flags.items()], C.anomaly_notes(flags).alias("anomaly_notes"))
