"""Reports over the marts and the staged feeds.

Every report aggregates before it joins wherever the grain allows, so the
joins see one row per group rather than one per line, and every aggregate
is a built-in that Spark combines map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.functions.columns import safe_add, safe_divide, safe_subtract, width_bucket
from martforge.operators.dedup import CSV_FILE_ORDER, first_per_group, number_occurrences
from martforge.operators.keys import number_rows
from martforge.operators.reshape import pivot, sorted_output, union_all
from martforge.sources.tables import FEEDS

REPORTED_METHODS = ("BankTransfer", "CreditCard", "PayPal")


def _priced(lines: DataFrame) -> DataFrame:
    """Fact lines whose delivered (signed) price is not below zero."""
    return lines.filter(~F.coalesce(F.col("signed_unit_price") < 0, F.lit(False)))


def _dates(dim_date: DataFrame) -> DataFrame:
    return F.broadcast(dim_date.filter(F.col("date_key") != -1)
                               .select("date_key", "full_date", "year", "month", "month_name"))


def revenue_by_month(fact_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Line revenue per calendar month, without undated lines or negative prices."""
    per_day = (_priced(fact_lines).filter(F.col("date_key") != -1)
               .groupBy("date_key").agg(F.sum("line_total").alias("revenue"),
                                        F.count(F.lit(1)).alias("line_count")))
    return (per_day.join(_dates(dim_date), "date_key")
                   .groupBy("year", "month", "month_name")
                   .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                        F.sum("line_count").cast("bigint").alias("line_count")))


def revenue_by_client(fact_lines: DataFrame, dim_product: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Line revenue per client over known products with a valid price."""
    valid = dim_product.filter(F.col("is_price_valid") & (F.col("product_key") != -1)).select("product_key")
    lines = _priced(fact_lines).filter(F.col("product_key") != -1).join(valid, "product_key", "left_semi")
    per_client = lines.groupBy("client_key").agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_key").alias("product_count"))
    return (per_client.join(F.broadcast(dim_client.select("client_key", "client_id", "client_name")),
                            "client_key")
                      .select("client_id", "client_name", "revenue", "line_count", "product_count"))


def top_customers(fact_lines: DataFrame, dim_customer: DataFrame, dim_client: DataFrame,
                  k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders, grouped by full name and client name (namesakes merge)."""
    per_customer = (_priced(fact_lines).filter(F.col("customer_key") != -1)
                    .groupBy("customer_key", "order_id").agg(F.sum("line_total").alias("revenue")))
    named = (per_customer.join(dim_customer.select("customer_key", "full_name",
                                                   F.col("client_key").alias("_mf_ck")), "customer_key")
                         .join(F.broadcast(dim_client.select(F.col("client_key").alias("_mf_ck"),
                                                             "client_name")), "_mf_ck"))
    grouped = named.groupBy("full_name", "client_name").agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("order_count"))
    order = [F.col("revenue").desc(), F.col("full_name").asc_nulls_last(), F.col("client_name").asc()]
    return number_rows(grouped, order, "rank_no", limit=k).select(
        "rank_no", "full_name", "client_name", "revenue", "order_count")


def average_order_value(fact_transactions: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Count, revenue and rounded mean of clean COMPLETED transactions per client."""
    clean = fact_transactions.filter((F.col("order_status") == "COMPLETED") & ~F.col("unmatched_customer")
                                     & ~F.col("unmatched_date"))
    per_client = clean.groupBy("client_key").agg(F.count(F.lit(1)).alias("order_count"),
                                                 F.sum("total_line_amount").alias("revenue"))
    avg = F.round(F.col("revenue") / F.col("order_count").cast("decimal(20,0)"), 2).cast("decimal(38,2)")
    return (per_client.join(F.broadcast(dim_client.select("client_key", "client_name")), "client_key")
                      .select("client_name", "order_count", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                              avg.alias("avg_order_value")))


def monthly_volume(fact_transactions: DataFrame, fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct transactions and orders (header fact) and line revenue (line fact) per month."""
    dates = _dates(dim_date).select("date_key", "year", "month")
    headers = (fact_transactions.filter(F.col("date_key") != -1).join(dates, "date_key")
               .groupBy("year", "month")
               .agg(F.count_distinct("client_key", "transaction_id").alias("transaction_count"),
                    F.count_distinct("client_key", "order_id").alias("order_count")))
    revenue = (fact_orders.filter(F.col("date_key") != -1)
               .groupBy("date_key").agg(F.sum("line_total").alias("revenue"))
               .join(dates, "date_key").groupBy("year", "month")
               .agg(F.sum("revenue").alias("revenue")))
    return (headers.join(revenue, ["year", "month"], "full")
                   .select("year", "month",
                           F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
                           F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                           F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def anomaly_audit(flagged_lines: DataFrame, order_summary: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Flagged rows of the documented line and order facts in one list, sorted by client,
    order, grain and transaction."""
    lines = flagged_lines.filter(F.col("anomaly_notes").isNotNull()).select(
        F.lit("line").alias("grain"), "client_key", "order_id", "transaction_id", "sku",
        F.col("line_amount").alias("amount"), "payment_status", "anomaly_notes", "record_pos", "item_pos")
    orders = order_summary.filter(F.col("anomaly_notes").isNotNull()).select(
        F.lit("order").alias("grain"), "client_key", "order_id",
        F.col("order_total").alias("amount"), "payment_status", "anomaly_notes")
    audit = lines.unionByName(orders, allowMissingColumns=True)
    audit = audit.join(F.broadcast(dim_client.select("client_key", "client_name")), "client_key", "left")
    audit = audit.select("client_name", "grain", "order_id", "transaction_id", "sku", "amount",
                         "payment_status", "anomaly_notes", "client_key", "record_pos", "item_pos")
    return sorted_output(audit, ["client_key", "order_id", "grain", "transaction_id", "record_pos", "item_pos"])


def orders_without_transactions(stg_orders: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Staged orders with no staged line of the same client and order ID."""
    lines = stg_transactions.select("client_id", "order_id")
    return (stg_orders.join(lines, ["client_id", "order_id"], "left_anti")
                      .select("client_id", "order_id", "customer_id", "order_date", "order_status"))


def reconcile_grains(fact_transactions: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Transactions whose header total differs from the sum of their line totals."""
    headers = fact_transactions.groupBy("client_key", "transaction_id").agg(
        F.sum("total_line_amount").alias("header_total"), F.lit(True).alias("_mf_h"))
    lines = fact_orders.groupBy("client_key", "transaction_id").agg(
        F.sum("line_total").alias("line_sum"), F.lit(True).alias("_mf_l"))
    joined = headers.join(lines, ["client_key", "transaction_id"], "full")
    one_sided = F.col("_mf_h").isNull() | F.col("_mf_l").isNull()
    return (joined.select("client_key", "transaction_id",
                          F.coalesce("header_total", F.lit(0)).cast("decimal(38,2)").alias("header_total"),
                          F.coalesce("line_sum", F.lit(0)).cast("decimal(38,2)").alias("line_sum"),
                          one_sided.alias("_mf_one_sided"))
                  .filter((F.col("header_total") != F.col("line_sum")) | F.col("_mf_one_sided"))
                  .withColumn("difference", (F.col("line_sum") - F.col("header_total")).cast("decimal(38,2)"))
                  .drop("_mf_one_sided"))


def unmatched_summary(fact_orders: DataFrame) -> DataFrame:
    """Per client, lines that fell back to an Unknown customer, product or date."""
    flags = ("unmatched_customer", "unmatched_product", "unmatched_date")
    return fact_orders.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.count_if(F.col(f)).alias(f) for f in flags],
        F.count_if(~(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]))).alias("fully_matched"))


def product_coverage(fact_orders: DataFrame) -> DataFrame:
    """Lines that found their product, as a percentage rounded to one decimal."""
    agg = fact_orders.agg(F.count(F.lit(1)).alias("total_items"),
                          F.count_if(~F.col("unmatched_product")).alias("matched_products"),
                          F.count_if(F.col("unmatched_product")).alias("missing_products"))
    pct = F.try_divide(F.col("matched_products").cast("decimal(20,0)") * 100,
                       F.col("total_items").cast("decimal(20,0)"))
    return agg.withColumn("match_pct", F.round(pct, 1).cast("decimal(5,1)"))


def _raw_feed(raw: DataFrame, table: str) -> DataFrame:
    return C.clean_feed(raw, FEEDS[table].columns)


def anomaly_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed, each record with an anomaly: duplicate, bad_date, orphan, negative,
    bad_email or new_method.  Each (feed, record, anomaly) appears once."""
    parts = []
    feeds = {t: _raw_feed(raw[t], t) for t in FEEDS}
    for table, df in feeds.items():
        key = FEEDS[table].columns[0]
        dup = (df.groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("_mf_n"))
                 .filter(F.col("_mf_n") > 1).select(F.lit(table).alias("feed"), "record_id",
                                                   F.lit("duplicate").alias("anomaly")))
        parts.append(dup)

    def tagged(df: DataFrame, table: str, cond, anomaly: str) -> DataFrame:
        key = FEEDS[table].columns[0]
        return df.filter(cond).select(F.lit(table).alias("feed"), F.col(key).alias("record_id"),
                                      F.lit(anomaly).alias("anomaly"))

    for orders, customers in (("a_orders", "a_customers"), ("c_orders", "c_customers")):
        o = feeds[orders]
        parts.append(tagged(o, orders, C.parse_iso_date("order_date").isNull(), "bad_date"))
        known = feeds[customers].select(F.col("customer_id").alias("_mf_cid")).filter(
            F.col("_mf_cid").isNotNull()).distinct()
        orphans = o.join(known, o["customer_id"] == known["_mf_cid"], "left_anti")
        parts.append(tagged(orphans, orders, F.lit(True), "orphan"))
    pay = feeds["c_payments"]
    known_orders = feeds["c_orders"].select(F.col("order_id").alias("_mf_oid")).filter(
        F.col("_mf_oid").isNotNull()).distinct()
    parts.append(tagged(pay.join(known_orders, pay["order_id"] == known_orders["_mf_oid"], "left_anti"),
                        "c_payments", F.lit(True), "orphan"))
    for products in ("a_products", "c_products"):
        parts.append(tagged(feeds[products], products,
                            F.coalesce(C.parse_decimal("unit_price", 12, 2) < 0, F.lit(False)), "negative"))
    parts.append(tagged(pay, "c_payments",
                        C.flag_negative_payment(C.parse_decimal("amount", 14, 2), F.col("status")), "negative"))
    for customers in ("a_customers", "c_customers"):
        parts.append(tagged(feeds[customers], customers, ~C.is_valid_email("email"), "bad_email"))
    parts.append(tagged(pay, "c_payments",
                        ~F.coalesce(F.col("payment_method").isin(*REPORTED_METHODS), F.lit(False)), "new_method"))
    return union_all(parts).distinct()


def net_payment_by_order(stg_payments: DataFrame) -> DataFrame:
    """Settled payments netted against refunds per order; a missing side counts as 0."""
    status = F.upper("status")
    agg = stg_payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(status == "SETTLED", F.col("amount"))).cast("decimal(38,2)").alias("settled_amount"),
        F.sum(F.when(status == "REFUNDED", F.abs("amount"))).cast("decimal(38,2)").alias("refunded_amount"))
    sides = ["settled_amount", "refunded_amount"]
    return agg.select("order_id", "settled_amount", "refunded_amount",
                      safe_add(sides).cast("decimal(38,2)").alias("gross_amount"),
                      safe_subtract(sides).cast("decimal(38,2)").alias("net_amount"))


def average_unit_price(fact_orders: DataFrame) -> DataFrame:
    """Average realised unit price per product; NULL where the quantity sums to 0."""
    agg = fact_orders.filter(F.col("product_key") != -1).groupBy("client_key", "product_key").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.sum("line_total").alias("revenue"))
    return agg.withColumn("avg_price", safe_divide(F.col("revenue").cast("double"), F.col("total_quantity").cast("double")))


def order_value_histogram(fact_transactions: DataFrame, min_value: float = 0, max_value: float = 1000,
                          num_buckets: int = 10) -> DataFrame:
    """Headers per equal-width bucket of their total, with under- and overflow buckets."""
    return (fact_transactions.filter(F.col("total_line_amount").isNotNull())
            .select(width_bucket("total_line_amount", min_value, max_value, num_buckets).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_headers")))


def daily_client_revenue(fact_orders: DataFrame, dim_client: DataFrame, start_date: _dt.date,
                         end_date: _dt.date) -> DataFrame:
    """Line revenue per active client and calendar day, with zero rows for quiet days.

    Each active client row expands into the calendar's days (bounded by the
    calendar), then the pre-aggregated revenue is joined on.
    """
    days = F.sequence(F.lit(start_date), F.lit(end_date))
    grid = (dim_client.filter(F.col("is_active"))
            .select("client_key", F.explode(days).alias("full_date"))
            .withColumn("date_key", F.date_format("full_date", "yyyyMMdd").cast("int")))
    per_day = (fact_orders.filter(F.col("date_key") != -1).groupBy("client_key", "date_key")
               .agg(F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("line_count")))
    return (grid.join(per_day, ["client_key", "date_key"], "left")
                .select("client_key", "full_date",
                        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def customer_lifetime_summary(dim_customer: DataFrame, fact_transactions: DataFrame,
                              fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per known customer: transactions, first and last order day and line revenue."""
    days = _dates(dim_date).select("date_key", "full_date")
    headers = (fact_transactions.groupBy("customer_key").agg(
        F.count_distinct("transaction_id").alias("transaction_count")))
    dated = (fact_transactions.filter(F.col("date_key") != -1).select("customer_key", "date_key").distinct()
             .join(days, "date_key").groupBy("customer_key")
             .agg(F.min("full_date").alias("first_order_date"), F.max("full_date").alias("last_order_date")))
    revenue = fact_orders.groupBy("customer_key").agg(F.sum("line_total").alias("revenue"))
    return (dim_customer.filter(F.col("customer_key") != -1).select("customer_key", "client_key", "customer_id")
            .join(headers, "customer_key", "left").join(dated, "customer_key", "left")
            .join(revenue, "customer_key", "left")
            .select("customer_key", "client_key", "customer_id",
                    F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
                    "first_order_date", "last_order_date",
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def late_arrival_profile(stg_orders: DataFrame) -> DataFrame:
    """Days from order date to load day, counted per client."""
    lag = F.datediff(F.to_date("_loaded_at"), C.parse_iso_date("order_date")).cast("int")
    return (stg_orders.select("client_id", lag.alias("lag_days"))
                      .groupBy("client_id", "lag_days").agg(F.count(F.lit(1)).alias("n_orders")))


def payment_reconciliation(stg_payments: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Client C orders whose payments differ from the signed value of their lines."""
    paid = (stg_payments.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid")))
    billed = (stg_transactions.filter((F.col("client_id") == "C") & F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.sum(C.signed_line_total("quantity", "unit_price")).alias("billed")))
    joined = paid.join(billed, "order_id", "full").select(
        "order_id", F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
        F.coalesce("billed", F.lit(0)).cast("decimal(38,2)").alias("billed"))
    return (joined.filter(F.col("paid") != F.col("billed"))
                  .withColumn("difference", (F.col("paid") - F.col("billed")).cast("decimal(38,2)")))


def duplicate_transaction_report(xml_records: DataFrame, json_records: DataFrame) -> DataFrame:
    """Transaction IDs delivered in two or more records: copies, files and item-count variants."""
    xml = xml_records.select(F.lit("A").alias("client_id"), "_source_file",
                             F.col("rec.TransactionID").alias("transaction_id"),
                             F.coalesce(F.size("rec.Items.Item"), F.lit(0)).alias("item_count"))
    js = json_records.select(F.lit("C").alias("client_id"), "_source_file",
                             F.col("rec.id").alias("transaction_id"),
                             F.coalesce(F.size("rec.items"), F.lit(0)).alias("item_count"))
    records = xml.unionByName(js).filter(F.col("transaction_id").isNotNull()
                                         & (F.trim("transaction_id") != ""))
    return (records.groupBy("client_id", "transaction_id")
                   .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_source_file").alias("files"),
                        F.count_distinct("item_count").alias("item_variants"))
                   .filter(F.col("copies") >= 2))


def flag_duplicate_orders(a_orders: DataFrame, c_orders: DataFrame) -> DataFrame:
    """Every delivered order row, numbered per client and order ID; later copies flagged.

    The numbering is distributed, so one order ID (or the group of rows
    without one) holding a large share of the rows does not run in one task.
    """
    rows = union_all([
        a_orders.select(F.lit("A").alias("client_id"), C.clean_text("order_id").alias("order_id"),
                        *CSV_FILE_ORDER),
        c_orders.select(F.lit("C").alias("client_id"), C.clean_text("order_id").alias("order_id"),
                        *CSV_FILE_ORDER)])
    numbered = number_occurrences(rows, ["client_id", "order_id"], CSV_FILE_ORDER, "copy_no")
    return numbered.select("client_id", "order_id", "_source_file", "_file_row", "_loaded_at", "copy_no",
                           (F.col("copy_no") > 1).alias("is_duplicate"))


def latest_product_version(a_products: DataFrame, c_products: DataFrame) -> DataFrame:
    """The most recently delivered raw row per client and SKU (trimmed SKU, other fields raw)."""
    rows = union_all([
        a_products.select(F.lit("A").alias("client_id"), C.clean_text("sku").alias("sku"),
                          *[c for c in a_products.columns if c != "sku"]),
        c_products.select(F.lit("C").alias("client_id"), C.clean_text("sku").alias("sku"),
                          *[c for c in c_products.columns if c != "sku"])])
    latest = first_per_group(rows, ["client_id", "sku"], [F.col(c).desc() for c in CSV_FILE_ORDER])
    return latest.select("client_id", "sku", "product_name", "category", "unit_price", "currency",
                         "is_active", "_source_file", "_file_row", "_loaded_at")


PRODUCT_STATE = ("product_name", "category", "unit_price", "currency", "is_active")


def delivered_products(raw) -> DataFrame:
    """Every distinct catalogue row of both clients, first and later deliveries, with cleaned text fields."""
    frames = [raw[table].select(F.lit(client).alias("client_id"), *[C.clean_text(c).alias(c) for c in ("sku", *PRODUCT_STATE)],
                                *CSV_FILE_ORDER)
              for client, table in (("A", "a_products"), ("A", "a_product_updates"), ("C", "c_products"), ("C", "c_product_updates"))]
    return union_all(frames).filter(F.col("sku").isNotNull()).distinct()


def product_version_ranges(products: DataFrame) -> DataFrame:
    """Validity ranges of product versions per client and SKU.

    Neighbouring deliveries in the same state are one version; a return to an
    earlier state starts a new one.  A version holds until the next begins.
    """
    delivered = Window.partitionBy("client_id", "sku").orderBy(*CSV_FILE_ORDER)
    state = F.struct(*PRODUCT_STATE)
    started = (products.withColumn("_mf_changed", ~F.lag(state).over(delivered).eqNullSafe(state))
                       .filter("_mf_changed"))
    return started.select(
        "client_id", "sku", F.row_number().over(delivered).cast("bigint").alias("version_no"), *PRODUCT_STATE,
        F.col("_loaded_at").alias("valid_from"), F.lead("_loaded_at").over(delivered).alias("valid_to"),
        F.lead("_file_row").over(delivered).isNull().alias("is_current"))


def product_state_spans(products: DataFrame) -> DataFrame:
    """From the first to the last delivery of each state of a product; a state that came back spans the one between."""
    return products.groupBy("client_id", "sku", *PRODUCT_STATE).agg(
        F.min("_loaded_at").alias("valid_from"), F.max("_loaded_at").alias("valid_to"))


def pivot_revenue_by_method(fact_orders: DataFrame, dim_payment_type: DataFrame,
                            methods=("BankTransfer", "CreditCard", "PayPal", "Unknown")) -> DataFrame:
    """Line revenue per client in one column per payment method; absent pairs are 0."""
    lines = fact_orders.join(F.broadcast(dim_payment_type.select("payment_type_key", "payment_method")
                                         .withColumnRenamed("payment_method", "_mf_method")),
                             "payment_type_key")
    pivoted = pivot(lines, ["client_key"], "_mf_method", methods, "line_total")
    return pivoted.select("client_key", *[F.col(m).cast("decimal(38,2)").alias(m) for m in methods])


def raw_feed_profile(raw: dict[str, DataFrame], approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Rows, NULLs, blanks and distinct trimmed values per business column of every CSV feed.

    Each table is unpivoted to (column, value) in one pass; counts per column
    are then partial aggregates.  ``approximate`` estimates the distinct count
    with HyperLogLog (``rsd`` relative error) instead of an exact count.
    """
    parts = []
    for table, feed in FEEDS.items():
        cols = list(feed.columns)
        long = (raw[table].select(*cols)
                .unpivot([], cols, "column_name", "value")
                .select(F.lit(table).alias("table_name"), "column_name", "value"))
        trimmed = C.trim_blanks("value")
        blank = F.col("value").isNotNull() & trimmed.isin(*C.NULL_TOKENS)
        counted = F.when(F.col("value").isNotNull() & ~trimmed.isin(*C.NULL_TOKENS), trimmed)
        distinct = (F.approx_count_distinct(counted, rsd).cast("double").alias("distinct_estimate")
                    if approximate else F.count_distinct(counted).alias("distinct_count"))
        parts.append(long.groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_if(blank).alias("blank_count"), distinct))
    return union_all(parts)


def daily_customer_summary(fact_transactions: DataFrame) -> DataFrame:
    """Spend, orders and items per client, customer and day, Unknown members included."""
    return fact_transactions.groupBy("client_key", "customer_key", "date_key").agg(
        F.sum("total_line_amount").cast("decimal(38,2)").alias("total_spend"),
        F.count_distinct("order_id").alias("order_count"), F.sum("item_count").alias("item_count"))


def _known_purchases(fact_transactions: DataFrame) -> DataFrame:
    """Header rows of known customers on known days."""
    return fact_transactions.filter(~F.col("unmatched_customer") & ~F.col("unmatched_date"))


def cohort_retention(fact_transactions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many customers of each weekly cohort bought again so many weeks later, per client.

    A customer's cohort is the week (from Monday) of the first purchase.  The
    weeks a customer bought in are at most those of the calendar, so they fit
    in one row.
    """
    weeks = F.collect_set(F.trunc("full_date", "week"))
    customers = (_known_purchases(fact_transactions).join(_dates(dim_date), "date_key")
                 .groupBy("client_key", "customer_key").agg(weeks.alias("weeks"))
                 .select("client_key", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (customers.groupBy("client_key", "cohort_week", since.alias("weeks_since"))
                       .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer of a cohort bought in its first week.
    first = F.when(F.col("weeks_since") == 0, F.col("active_customers"))
    size = F.max(first).over(Window.partitionBy("client_key", "cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "client_key", "cohort_week", "weeks_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def buyers_by_tier(fact_transactions: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct buying customers per client and month, one column per loyalty tier."""
    buyers = (_known_purchases(fact_transactions).join(_dates(dim_date), "date_key")
              .select("client_key", "year", "month", "customer_key").distinct()
              .join(dim_customer.select("customer_key", "loyalty_tier"), "customer_key"))
    return buyers.groupBy("client_key", "year", "month").agg(
        *[F.count_if(F.col("loyalty_tier") == tier).alias(tier.lower()) for tier in (*C.CANONICAL_TIERS, "UNKNOWN")])


def shopping_baskets(stg_transactions: DataFrame) -> DataFrame:
    """``client_id, skus, n``: each distinct set of products bought in one transaction, and how often."""
    return (stg_transactions.filter(~C.is_blank("sku")).groupBy("client_id", "transaction_id")
                            .agg(F.sort_array(F.collect_set("sku")).alias("skus"))
                            .groupBy("client_id", "skus").agg(F.count(F.lit(1)).alias("n")))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with counts and lift; reads ``shopping_baskets`` three times.

    Lift compares how often both sell together with what independent sales
    would give.  Equal baskets are expanded once, whatever their number.
    """
    per_client = baskets.groupBy("client_id").agg(F.sum("n").alias("baskets"))
    single = (baskets.select("client_id", F.explode("skus").alias("sku"), "n")
                     .groupBy("client_id", "sku").agg(F.sum("n").alias("held")))
    pairs = (baskets.select("client_id", "n", "skus", F.posexplode("skus").alias("at", "sku_a"))
                    .select("client_id", "n", "sku_a",
                            F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
                    .groupBy("client_id", "sku_a", "sku_b").agg(F.sum("n").alias("baskets_both")))
    for side in ("a", "b"):
        held = single.select("client_id", F.col("sku").alias(f"sku_{side}"), F.col("held").alias(f"baskets_{side}"))
        pairs = pairs.join(held, ["client_id", f"sku_{side}"])
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.join(per_client, "client_id").select(
        "client_id", "sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both").cast("double") * F.col("baskets") / expected).alias("lift"))


def approx_distinct_customers(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per client and month (HyperLogLog), exact order counts."""
    d = C.parse_iso_date("order_date")
    return (stg_orders.select("client_id", F.year(d).alias("year"), F.month(d).alias("month"), "customer_id")
            .groupBy("client_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))


def approx_order_value_quantiles(fact_transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of header totals per client, rank error about 1/accuracy."""
    v = F.col("total_line_amount").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    agg = (fact_transactions.filter(F.col("total_line_amount").isNotNull()).groupBy("client_key")
           .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_mf_q")))
    return agg.select("client_key", "n_values", F.col("_mf_q")[0].alias("p50"),
                      F.col("_mf_q")[1].alias("p90"), F.col("_mf_q")[2].alias("p99"))


def identity_pairs(stg_customer: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """(client, customer, normalised email) pairs from master data and transactions."""
    def pairs(df: DataFrame) -> DataFrame:
        email = C.trim_blanks("email")
        return (df.filter(F.col("customer_id").isNotNull() & (F.trim("customer_id") != "")
                          & C.is_valid_email(email))
                  .select("client_id", "customer_id", F.lower(email).alias("email_key")))
    return pairs(stg_customer).unionByName(pairs(stg_transactions)).distinct()
