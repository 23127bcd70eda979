"""Runnable jobs: one function per published query, each taking ``(spark, raw_root)``.

``raw_root`` is the folder holding the raw landing tables as
``<name>.parquet``.  Every job builds what it needs from those tables on
Spark and returns a lazy DataFrame (jobs that publish tables write them
first and return a summary).  Parameters a user may want to change are
keyword arguments with the documented defaults.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.functions import columns as cols
from martforge.operators import generate, graph, nested, reshape
from martforge.plans import analytics as A
from martforge.plans import checks as Q
from martforge.plans import catalogue, classifier, corrections, marts, staging
from martforge.plans.warehouse import Warehouse, build_warehouse as _build_warehouse
from martforge.session import scratch_folder, stored
from martforge.sources.sinks import publish_view
from martforge.sources.tables import RawTables

CANONICAL_TIERS = (*C.CANONICAL_TIERS, "UNKNOWN")


def warehouse(spark: SparkSession, raw_root: str | Warehouse, **kwargs) -> Warehouse:
    """A lazily built warehouse over the raw tables under ``raw_root``; one that is built already is used as it is."""
    return raw_root if isinstance(raw_root, Warehouse) else Warehouse.from_root(spark, raw_root, **kwargs)


def _raw(spark: SparkSession, raw_root: str | Warehouse) -> RawTables:
    return raw_root.raw if isinstance(raw_root, Warehouse) else RawTables(spark, raw_root)


def _table(df: DataFrame, name: str) -> DataFrame:
    """Store a relation in full and publish the stored rows under ``name``, in place of earlier ones."""
    return publish_view(stored(df, name), name)


# --- staging ---

def stage_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Both clients' customers cleaned and unified, one row per client and customer ID (first delivered copy)."""
    return publish_view(warehouse(spark, raw_root).stg_customer, "stage_customers")


def stage_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Both clients' order headers, first delivered copy per order, kept only with a valid date and a customer."""
    return publish_view(warehouse(spark, raw_root).stg_orders, "stage_orders")


def stage_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Both clients' catalogues with typed prices; bad prices kept but flagged; one row per client and SKU."""
    return publish_view(warehouse(spark, raw_root).stg_products, "stage_products")


def stage_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Client C payments with signed amounts and a refund-aware flag for suspicious amounts."""
    return publish_view(warehouse(spark, raw_root).stg_payments, "stage_payments")


def stage_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction lines of both clients, blank transaction IDs dropped, repeated deliveries merged."""
    return _table(warehouse(spark, raw_root).stg_transactions, "stage_transactions")


def parse_xml_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Client A XML documents flattened to one row per item, with header fields and positions."""
    raw = _raw(spark, raw_root)
    return staging.parse_xml_transactions(raw.a_transaction_docs).select(
        *staging.PARSED_LINE_COLUMNS[:13], "description", "quantity", "unit_price")


def parse_json_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Client C JSON batches flattened to one row per item, with header fields and positions."""
    raw = _raw(spark, raw_root)
    return staging.parse_json_transactions(raw.c_transaction_docs).select(*staging.PARSED_LINE_COLUMNS)


# --- dimensions and facts ---

def build_dim_client(spark: SparkSession, raw_root: str) -> DataFrame:
    """The static client dimension, dense keys in client ID order, with each client's delivery folder."""
    return _table(warehouse(spark, raw_root).dim_client, "build_dim_client")


def build_dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension: dense keys per client and customer, full names, canonical tiers, Unknown member."""
    return _table(warehouse(spark, raw_root).dim_customer, "build_dim_customer")


def build_dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product dimension: dense keys per client and SKU, staging price flag, Unknown member."""
    return _table(warehouse(spark, raw_root).dim_product, "build_dim_product")


def build_dim_date(spark: SparkSession, raw_root: str, start_date=marts.CALENDAR_START,
                   end_date=marts.CALENDAR_END) -> DataFrame:
    """Day calendar between two dates (both included) with calendar attributes and an Unknown day."""
    return _table(warehouse(spark, raw_root, start_date=start_date, end_date=end_date).dim_date, "build_dim_date")


def build_dim_payment_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """The reported payment methods keyed in name order, with the Unknown fallback member."""
    return _table(warehouse(spark, raw_root).dim_payment_type, "build_dim_payment_type")


def build_fact_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line-grain fact: one row per staged line with five keys, absolute measures and unmatched flags."""
    return _table(warehouse(spark, raw_root).fact_orders, "build_fact_orders")


def build_fact_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction-grain fact: staged lines rolled up per header with order context, keys and totals."""
    return _table(warehouse(spark, raw_root).fact_transactions, "build_fact_transactions")


def build_dim_product_master(spark: SparkSession, raw_root: str, min_similarity: float = catalogue.MIN_SIMILARITY) -> DataFrame:
    """Every product with its master product across clients, so that each is counted once."""
    return _table(catalogue.product_master(warehouse(spark, raw_root).stg_products, min_similarity), "build_dim_product_master")


def build_fact_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Payment-grain fact: one row per staged payment, orphans included, with its order's customer and date."""
    wh = warehouse(spark, raw_root)
    return _table(marts.fact_payments(wh.stg_payments, wh.stg_orders, wh.dim_client, wh.dim_customer, wh.dim_date,
                                      wh.dim_payment_type), "build_fact_payments")


def build_daily_customer_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Daily snapshot fact: spend, orders and items per client, customer and day with purchases."""
    return _table(A.daily_customer_summary(warehouse(spark, raw_root).headers("customer", "date")),
                  "build_daily_customer_summary")


def build_fact_lines_flagged(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line fact that keeps duplicates and signs, with nullable keys, payment status, six flags and notes."""
    return warehouse(spark, raw_root).fact_lines_flagged


def build_fact_order_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order-grain fact over the flagged lines: totals, counts, statuses, four flags and notes."""
    return warehouse(spark, raw_root).fact_order_summary


def build_warehouse(spark: SparkSession, raw_root: str, out_root: str | None = None,
                    run_time: _dt.datetime | str | None = None, start_date=marts.CALENDAR_START,
                    end_date=marts.CALENDAR_END) -> DataFrame:
    """Publish every model under ``out_root`` (default: a new folder under the checkpoint root)."""
    out_root = out_root or scratch_folder(spark, "warehouse")
    return _build_warehouse(spark, _raw(spark, raw_root), out_root, run_time, start_date, end_date)


# --- reports ---

def revenue_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line revenue per calendar month, leaving out undated lines and negative delivered prices."""
    wh = warehouse(spark, raw_root)
    return A.revenue_by_month(wh.order_lines("date"), wh.dim_date)


def revenue_by_client(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line revenue per client over known products with a valid price."""
    wh = warehouse(spark, raw_root)
    return A.revenue_by_client(wh.order_lines("product"), wh.dim_product, wh.dim_client)


def top_customers(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    """The k biggest spenders by line revenue, grouped by full name and client name."""
    wh = warehouse(spark, raw_root)
    return A.top_customers(wh.order_lines("customer"), wh.dim_customer, wh.dim_client, k)


def average_order_value(spark: SparkSession, raw_root: str) -> DataFrame:
    """Count, revenue and average value of clean completed transactions per client."""
    wh = warehouse(spark, raw_root)
    return A.average_order_value(wh.fact_transactions, wh.dim_client)


def monthly_volume(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct transactions and orders (header fact) and line revenue (line fact) per month."""
    wh = warehouse(spark, raw_root)
    wh.share_lines()
    return A.monthly_volume(wh.headers("date"), wh.order_lines("date"), wh.dim_date)


def anomaly_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Flagged rows of the documented line and order facts in one sorted audit list."""
    wh = warehouse(spark, raw_root)
    wh.share_flagged_lines()
    return A.anomaly_audit(wh.fact_lines_flagged, wh.fact_order_summary, wh.dim_client)


def orders_without_transactions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged orders for which no staged transaction line of the same client exists."""
    wh = warehouse(spark, raw_root)
    return A.orders_without_transactions(wh.stg_orders, wh.stg_transactions)


def reconcile_grains(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transactions whose header total differs from the sum of their line totals."""
    wh = warehouse(spark, raw_root)
    wh.share_lines()
    return A.reconcile_grains(wh.headers(), wh.order_lines())


def unmatched_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per client, fact lines that fell back to an Unknown customer, product or date."""
    return A.unmatched_summary(warehouse(spark, raw_root).order_lines("customer", "product", "date"))


def product_coverage(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of fact lines whose product was found in the catalogue."""
    return A.product_coverage(warehouse(spark, raw_root).order_lines("product"))


def anomaly_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per raw feed, records with a duplicate key, bad date, orphan reference, negative amount,
    bad e-mail or unlisted payment method."""
    return A.anomaly_report(_raw(spark, raw_root))


def net_payment_by_order(spark: SparkSession, raw_root: str) -> DataFrame:
    """Settled payments netted against refunds per client C order."""
    return A.net_payment_by_order(warehouse(spark, raw_root).stg_payments)


def average_unit_price(spark: SparkSession, raw_root: str) -> DataFrame:
    """Average realised unit price per product, NULL where the quantity sums to zero."""
    return A.average_unit_price(warehouse(spark, raw_root).order_lines("product"))


def order_value_histogram(spark: SparkSession, raw_root: str, min_value: float = 0,
                          max_value: float = 1000, num_buckets: int = 10) -> DataFrame:
    """Transaction headers counted per equal-width bucket of their total, with under- and overflow buckets."""
    return A.order_value_histogram(warehouse(spark, raw_root).headers(), min_value, max_value,
                                   num_buckets)


def daily_client_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line revenue per active client and calendar day, zero on days without sales."""
    wh = warehouse(spark, raw_root)
    return A.daily_client_revenue(wh.order_lines("date"), wh.dim_client, wh.start_date, wh.end_date)


def customer_lifetime_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per known customer: transactions, first and last order day and line revenue."""
    wh = warehouse(spark, raw_root)
    wh.share_lines()
    return A.customer_lifetime_summary(wh.dim_customer, wh.headers("customer", "date"),
                                       wh.order_lines("customer"), wh.dim_date)


def customer_cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per client and weekly cohort of new customers, how many bought again in each later week."""
    wh = warehouse(spark, raw_root)
    return A.cohort_retention(wh.headers("customer", "date"), wh.dim_date)


def buyers_by_loyalty_tier(spark: SparkSession, raw_root: str) -> DataFrame:
    """Different customers who bought per client and month, one column per loyalty tier."""
    wh = warehouse(spark, raw_root)
    return A.buyers_by_tier(wh.headers("customer", "date"), wh.dim_customer, wh.dim_date)


def products_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every pair of products that share a transaction, with basket counts and lift, per client."""
    return A.products_bought_together(stored(A.shopping_baskets(warehouse(spark, raw_root).stg_transactions), "baskets"))


def match_products_across_clients(spark: SparkSession, raw_root: str,
                                  min_similarity: float = catalogue.MIN_SIMILARITY) -> DataFrame:
    """Pairs of a client A and a client C product whose names share enough words."""
    return catalogue.match_products(warehouse(spark, raw_root).stg_products, min_similarity)


def price_deviation_at_order_time(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per product, what was billed against the catalogue price in force on each order's day."""
    wh = warehouse(spark, raw_root)
    return catalogue.price_deviation(wh.stg_transactions_keyed, wh.stg_orders_keyed, product_version_ranges(spark, wh))


def month_close_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue per client and month at the month's close and now, and the difference that late deliveries made."""
    wh = warehouse(spark, raw_root)
    return corrections.month_close_restatement(wh.stg_transactions_keyed, wh.stg_orders_keyed, wh.dim_client,
                                               wh.start_date, wh.end_date)


def recover_rejected_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders dropped for a bad date or missing customer, with what later copies or transactions tell."""
    raw = _raw(spark, raw_root)
    return corrections.recover_rejected_orders(raw.a_orders, raw.c_orders, warehouse(spark, raw_root).stg_transactions)


def late_arrival_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """How many days after the order date staged orders were loaded, per client."""
    return A.late_arrival_profile(warehouse(spark, raw_root).stg_orders)


def payment_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Client C orders whose payments differ from the signed value of their lines."""
    wh = warehouse(spark, raw_root)
    return A.payment_reconciliation(wh.stg_payments, wh.stg_transactions)


def duplicate_transaction_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction IDs delivered in two or more records, with copies, files and item-count variants."""
    raw = _raw(spark, raw_root)
    return A.duplicate_transaction_report(nested.xml_records(raw.a_transaction_docs),
                                          nested.json_records(raw.c_transaction_docs))


def flag_duplicate_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every delivered order row, numbered per client and order ID, later copies flagged."""
    raw = _raw(spark, raw_root)
    return A.flag_duplicate_orders(raw.a_orders, raw.c_orders)


def latest_product_version(spark: SparkSession, raw_root: str) -> DataFrame:
    """The most recently delivered raw catalogue row per client and SKU."""
    raw = _raw(spark, raw_root)
    return A.latest_product_version(raw.a_products, raw.c_products)


def pivot_revenue_by_method(spark: SparkSession, raw_root: str) -> DataFrame:
    """Line revenue per client with one column per payment method, zero where absent."""
    wh = warehouse(spark, raw_root)
    return A.pivot_revenue_by_method(wh.order_lines("payment_type"), wh.dim_payment_type)


def raw_feed_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct trimmed values of every business column of the CSV feeds."""
    return A.raw_feed_profile(_raw(spark, raw_root))


def approx_raw_feed_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw feed profile with a HyperLogLog estimate instead of an exact distinct count."""
    return A.raw_feed_profile(_raw(spark, raw_root), approximate=True)


def approx_distinct_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct ordering customers per client and month, with exact order counts."""
    return A.approx_distinct_customers(warehouse(spark, raw_root).stg_orders)


def approx_order_value_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median, 90th and 99th percentile of transaction totals per client, with bounded rank error."""
    return A.approx_order_value_quantiles(warehouse(spark, raw_root).headers())


def email_identity_groups(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer IDs of one client linked, directly or through chains, by shared e-mail addresses."""
    wh = warehouse(spark, raw_root)
    pairs = A.identity_pairs(wh.stg_customer, wh.stg_transactions)
    labels = graph.connected_components(pairs, ["client_id"], "customer_id", "email_key")
    return graph.component_groups(labels, ["client_id"], "customer_id")


def product_category_classifier(spark: SparkSession, raw_root: str) -> DataFrame:
    """Predicted category for staged products without one, learnt from product names."""
    return classifier.predict_missing_categories(warehouse(spark, raw_root).stg_products)


def product_category_holdout(spark: SparkSession, raw_root: str) -> DataFrame:
    """Held-out agreement of the category model, trained without a fixed fifth of the SKUs."""
    return classifier.held_out_agreement(warehouse(spark, raw_root).stg_products)


# --- table operators on the marts ---

def column_top_values(spark: SparkSession, raw_root: str, max_records: int | None = None,
                      where=None) -> DataFrame:
    """Payment methods clients actually send, most frequent first, optionally filtered and capped."""
    return reshape.column_values(warehouse(spark, raw_root).stg_payments, "payment_method", max_records, where)


def unpivot_customer_attributes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension attributes as rows of field name and text value, keyed by customer."""
    dim = warehouse(spark, raw_root).dim_customer
    return reshape.unpivot(dim, exclude=["customer_key"], remove=["loaded_at"])


def star_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension columns without load time and e-mail, prefixed for clash-free joins."""
    dim = warehouse(spark, raw_root).dim_customer
    return cols.star(dim, except_=["LOADED_AT", "Email"], prefix="cust_")


def customer_surrogate_keys(spark: SparkSession, raw_root: str,
                            null_token: str = cols.SURROGATE_NULL_TOKEN) -> DataFrame:
    """A stable hashed key per staged customer from client and customer ID."""
    stg = warehouse(spark, raw_root).stg_customer
    return stg.select("client_id", "customer_id",
                      cols.surrogate_key(["client_id", "customer_id"], null_token).alias("customer_sk"))


def preview_model(spark: SparkSession, raw_root: str, n: int = 10) -> DataFrame:
    """The first n staged customers in client and customer order."""
    stg = warehouse(spark, raw_root).stg_customer
    return reshape.preview(stg, [F.col("client_id").asc(), F.col("customer_id").asc_nulls_last()], n)


def nullcheck_raw_feed(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw client A customer feed with empty strings turned into NULLs."""
    return cols.nullcheck_table(_raw(spark, raw_root).a_customers)


def union_client_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Both customer feeds over the superset of their columns, tagged with their table."""
    raw = _raw(spark, raw_root)
    return reshape.union_relations([raw.a_customers, raw.c_customers], ["a_customers", "c_customers"])


def union_tables_by_pattern(spark: SparkSession, raw_root: str, pattern: str = "%_orders",
                            exclude: str | None = None) -> DataFrame:
    """Registers the raw tables as global temporary views, then unions every one whose name matches.

    The raw tables live in their own namespace, so models published in the
    session under similar names (``stage_orders``) are not picked up.
    """
    _raw(spark, raw_root).register(shared=True)
    found = reshape.union_by_pattern(spark, pattern, exclude, database="global_temp")
    if found is None:
        return spark.createDataFrame([], "_source_relation string")
    return found


def date_spine(spark: SparkSession, raw_root: str, datepart: str = "day",
               start_date: str = "2025-10-01", end_date: str = "2026-01-15") -> DataFrame:
    """One row per period between two dates, the end excluded."""
    return generate.date_spine(spark, datepart, start_date, end_date)


def number_series(spark: SparkSession, raw_root: str, upper_bound: int = 1000) -> DataFrame:
    """The integers 1 to an upper bound."""
    return generate.generate_series(spark, upper_bound)


def url_host(spark: SparkSession, raw_root: str) -> DataFrame:
    """Host of each page URL, with or without a scheme."""
    pages = _raw(spark, raw_root)["pages"]
    return pages.select("page_id", cols.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, raw_root: str) -> DataFrame:
    """Path of each page URL without the leading slash and the query string."""
    pages = _raw(spark, raw_root)["pages"]
    return pages.select("page_id", cols.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, raw_root: str, name: str = "utm_source") -> DataFrame:
    """Raw value of one query-string parameter of each page URL."""
    pages = _raw(spark, raw_root)["pages"]
    return pages.select("page_id", cols.url_parameter("url", name).alias("url_parameter"))


# --- data-quality checks ---

def mart_checks(wh: Warehouse) -> list[Q.ColumnCheck]:
    """The 37 declared tests on the marts, named ``kind:model.column``."""
    models = {"client": wh.dim_client, "customer": wh.dim_customer, "product": wh.dim_product,
              "date": wh.dim_date, "payment_type": wh.dim_payment_type,
              "transactions": wh.fact_transactions, "orders": wh.fact_orders}
    unique = ("client.client_key", "client.client_id", "customer.customer_key", "product.product_key", "date.date_key",
              "date.full_date", "payment_type.payment_type_key", "payment_type.payment_method", "transactions.transaction_id")
    not_null = ("client.client_key", "client.client_id", "customer.customer_key", "customer.customer_id",
                "customer.client_key", "product.product_key", "product.sku", "product.client_key", "date.date_key",
                "payment_type.payment_type_key", "payment_type.payment_method", "transactions.transaction_id",
                "transactions.client_key", "orders.transaction_id", "orders.client_key")
    parents = {"customer.client_key": "client.client_key", "product.client_key": "client.client_key",
               "transactions.client_key": "client.client_key", "orders.client_key": "client.client_key",
               "transactions.customer_key": "customer.customer_key", "orders.customer_key": "customer.customer_key",
               "orders.product_key": "product.product_key", "transactions.date_key": "date.date_key",
               "orders.date_key": "date.date_key", "transactions.payment_type_key": "payment_type.payment_type_key",
               "orders.payment_type_key": "payment_type.payment_type_key", "transactions.order_id": "orders.order_id"}

    def place(name: str) -> tuple[DataFrame, str]:
        model, column = name.split(".")
        return models[model], column

    customers = models["customer"]
    return [*[Q.repeated_values(f"unique:{name}", *place(name)) for name in unique],
            *[Q.failing_rows(f"not_null:{name}", place(name)[0], F.col(place(name)[1]).isNull()) for name in not_null],
            *[Q.orphans(f"relationships:{child}", *place(child), *place(parent)) for child, parent in parents.items()],
            Q.found_values("accepted_values:customer.loyalty_tier", customers, "loyalty_tier",
                           ~F.col("loyalty_tier").isin(*CANONICAL_TIERS))]


def mart_test_suite(spark: SparkSession, raw_root: str, out_path: str | None = None) -> DataFrame:
    """Run the declared mart tests and store the results as a table; returns the stored table."""
    wh = warehouse(spark, raw_root)
    wh.materialize_marts()
    results = Q.check_suite(mart_checks(wh))
    out_path = out_path or scratch_folder(spark, "mart-tests")
    results.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def check_unique(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction IDs that occur on more than one header row."""
    return Q.unique(warehouse(spark, raw_root).headers(), "transaction_id")


def check_not_null(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction headers without an order ID."""
    return Q.not_null(warehouse(spark, raw_root).headers("customer"), "order_id").select(
        "client_key", "transaction_id", "customer_key")


def check_accepted_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged loyalty tiers outside the canonical list, with counts."""
    return Q.accepted_values(warehouse(spark, raw_root).stg_customer, "loyalty_tier", CANONICAL_TIERS)


def check_relationships(spark: SparkSession, raw_root: str) -> DataFrame:
    """Staged payments whose order ID is not among client C's staged orders."""
    wh = warehouse(spark, raw_root)
    return Q.relationships(wh.stg_payments, "order_id", wh.stg_orders, "order_id",
                           to_condition=F.col("client_id") == "C").select("payment_id", "order_id")


def check_accepted_range(spark: SparkSession, raw_root: str, min_value=0, max_value=1000,
                         inclusive: bool = True) -> DataFrame:
    """Staged products priced outside an allowed range."""
    return Q.accepted_range(warehouse(spark, raw_root).stg_products, "unit_price", min_value, max_value,
                            inclusive).select("client_id", "sku", "unit_price")


def check_at_least_one(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clients whose staged orders never carry a channel."""
    return Q.at_least_one(warehouse(spark, raw_root).stg_orders, "channel", ["client_id"])


def check_cardinality_equality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order ID counts found among client C payments or staged orders but not both."""
    wh = warehouse(spark, raw_root)
    return Q.cardinality_equality(wh.stg_payments, "order_id", wh.stg_orders.filter(F.col("client_id") == "C"),
                                  "order_id")


def check_equal_rowcount(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clients whose staged order count differs from their transaction header count."""
    wh = warehouse(spark, raw_root)
    headers = wh.headers().join(F.broadcast(wh.dim_client.select("client_key", "client_id")),
                                        "client_key")
    return Q.equal_rowcount(wh.stg_orders, headers, ["client_id"])


def check_equality(spark: SparkSession, raw_root: str, precision: int | None = None) -> DataFrame:
    """Catalogue rows that differ between the first-delivered and the last-delivered versions."""
    wh = warehouse(spark, raw_root)
    raw = _raw(spark, raw_root)
    latest = A.latest_product_version(raw.a_products, raw.c_products)
    b = latest.select("client_id", "sku", C.clean_text("product_name").alias("product_name"),
                      C.parse_decimal(C.clean_text("unit_price"), 12, 2).alias("unit_price"))
    columns = ["client_id", "sku", "product_name", "unit_price"]
    return Q.equality(wh.stg_products.select(*columns), b, columns, precision=precision)


def check_expression_is_true(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction headers whose payment amount differs from their line total."""
    return Q.expression_is_true(warehouse(spark, raw_root).headers(),
                                "payment_amount = total_line_amount").select(
        "client_key", "transaction_id", "payment_amount", "total_line_amount")


def check_fewer_rows_than(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clients whose customer dimension is not strictly smaller than their transaction fact."""
    wh = warehouse(spark, raw_root)
    return Q.fewer_rows_than(wh.dim_customer, wh.headers(), ["client_key"])


def check_line_price_matches_catalogue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fact lines priced differently from their catalogue entry."""
    wh = warehouse(spark, raw_root)
    prices = wh.dim_product.filter(F.col("product_key") != -1).select(
        "product_key", F.col("unit_price").alias("catalogue_price"))
    lines = wh.order_lines("product").filter(F.col("product_key") != -1).join(prices, "product_key")
    return Q.assert_equal(lines, "unit_price", "catalogue_price").select(
        "client_key", "transaction_id", "sku", "unit_price", "catalogue_price")


def check_mutually_exclusive_ranges(spark: SparkSession, raw_root: str, gaps: str = "allowed",
                                    zero_length_range_allowed: bool = False) -> DataFrame:
    """Products whose earlier state was delivered again after another one: the spans of their states overlap."""
    ranges = A.product_state_spans(A.delivered_products(_raw(spark, raw_root)))
    return Q.mutually_exclusive_ranges(ranges, "valid_from", "valid_to", ["client_id", "sku"], gaps,
                                       zero_length_range_allowed)


def product_version_ranges(spark: SparkSession, raw_root: str) -> DataFrame:
    """The history of each catalogue product: every state it was delivered in and how long that held."""
    return A.product_version_ranges(A.delivered_products(_raw(spark, raw_root)))


def check_not_accepted_values(spark: SparkSession, raw_root: str) -> DataFrame:
    """Forbidden payment statuses that occur among staged payments."""
    return Q.not_accepted_values(warehouse(spark, raw_root).stg_payments, "status", ["FAILED", "CANCELLED"])


def check_not_constant(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clients whose lines all use one payment type, a sign of a stuck feed."""
    return Q.not_constant(warehouse(spark, raw_root).order_lines("payment_type"), "payment_type_key", ["client_key"])


def check_not_empty_string(spark: SparkSession, raw_root: str, trim_whitespace: bool = True) -> DataFrame:
    """Staged lines whose payment method is empty or blank."""
    return Q.not_empty_string(warehouse(spark, raw_root).stg_transactions, "payment_method",
                              trim_whitespace).select("client_id", "transaction_id", "order_id", "sku",
                                                      "payment_method")


def check_not_null_proportion(spark: SparkSession, raw_root: str, at_least: float = 0.95,
                              at_most: float = 1.0) -> DataFrame:
    """Clients whose share of staged orders with a channel is out of bounds."""
    return Q.not_null_proportion(warehouse(spark, raw_root).stg_orders, "channel", at_least, at_most,
                                 ["client_id"])


def check_recency(spark: SparkSession, raw_root: str, as_of: _dt.datetime | str | None = None,
                  datepart: str = "day", interval: int = 1,
                  ignore_time_component: bool = False) -> DataFrame:
    """Clients whose newest staged line was loaded more than the interval before ``as_of``
    (default: now, UTC)."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return Q.recency(warehouse(spark, raw_root).stg_transactions, "_loaded_at", as_of, datepart, interval,
                     ["client_id"], ignore_time_component)


def check_relationships_where(spark: SparkSession, raw_root: str) -> DataFrame:
    """Client A lines whose non-blank order ID has no client A staged order."""
    wh = warehouse(spark, raw_root)
    child = (F.col("client_id") == "A") & (F.trim(F.col("order_id")) != "")
    return Q.relationships(wh.stg_transactions, "order_id", wh.stg_orders, "order_id",
                           from_condition=child, to_condition=F.col("client_id") == "A").select(
        "transaction_id", "order_id", "sku")


def check_sequential_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order days whose previous order day in the same client is not one day earlier."""
    days = (warehouse(spark, raw_root).stg_orders
            .select("client_id", C.parse_iso_date("order_date").alias("order_date")).distinct())
    return Q.sequential_values(days, "order_date", 1, "day", ["client_id"]).select(
        "client_id", "order_date", F.col("previous_order_date").alias("previous_date"))


def check_unique_combination(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw payment rows whose payment and order ID pair is delivered more than once."""
    return Q.unique_combination_of_columns(_raw(spark, raw_root).c_payments, ["payment_id", "order_id"])


# Every check of the warehouse, with the column to add up where rows are not what counts.
ALL_CHECKS = {
    check_accepted_range: None, check_accepted_values: None, check_at_least_one: None,
    check_cardinality_equality: None, check_equal_rowcount: "difference", check_equality: None,
    check_expression_is_true: None, check_fewer_rows_than: "excess", check_line_price_matches_catalogue: None,
    check_mutually_exclusive_ranges: None, check_not_accepted_values: None, check_not_constant: None,
    check_not_empty_string: None, check_not_null: None, check_not_null_proportion: None, check_recency: None,
    check_relationships: None, check_relationships_where: None, check_sequential_days: None, check_unique: None,
    check_unique_combination: None,
}


def shared_checks(wh: Warehouse) -> list[Q.ColumnCheck]:
    """The checks among :data:`ALL_CHECKS` that look at one row or value at a time, so that they share scans."""
    headers, lines = wh.headers(), wh.stg_transactions
    client_a, client_c = F.col("client_id") == "A", F.col("client_id") == "C"
    price = F.col("unit_price")
    return [
        Q.failing_rows("check_accepted_range", wh.stg_products, (price < 0) | (price > 1000)),
        Q.found_values("check_accepted_values", wh.stg_customer, "loyalty_tier", ~F.col("loyalty_tier").isin(*CANONICAL_TIERS)),
        Q.failing_rows("check_expression_is_true", headers, "payment_amount <> total_line_amount"),
        Q.found_values("check_not_accepted_values", wh.stg_payments, "status", F.col("status").isin("FAILED", "CANCELLED")),
        Q.failing_rows("check_not_empty_string", lines, F.trim("payment_method") == ""),
        Q.failing_rows("check_not_null", headers, F.col("order_id").isNull()),
        Q.orphans("check_relationships", wh.stg_payments, "order_id", wh.stg_orders, "order_id", to_condition=client_c),
        Q.orphans("check_relationships_where", lines, "order_id", wh.stg_orders, "order_id",
                  client_a & (F.trim("order_id") != ""), client_a),
        Q.repeated_values("check_unique", headers, "transaction_id"),
    ]


def run_all_checks(spark: SparkSession, raw_root: str, out_path: str | None = None,
                   stop_on_failure: bool = False) -> DataFrame:
    """Run every check, store each one's failure count as a table and return it: the gate before a release.

    A failing check doesn't keep the others from running; with
    ``stop_on_failure`` the job ends with an error once all results are stored.
    """
    wh = warehouse(spark, raw_root)
    wh.materialize_marts()
    suite: list[Q.Check | Q.ColumnCheck] = [*shared_checks(wh)]
    shared = {check.name for check in suite}
    for check, column in ALL_CHECKS.items():
        if check.__name__ in shared:
            continue
        if check is check_equality:
            suite.append(Q.Check(check.__name__, lambda: Q.equality_failures(check_equality(spark, wh)), "failures"))
        else:
            suite.append(Q.Check(check.__name__, functools.partial(check, spark, wh), column))
    out_path = out_path or scratch_folder(spark, "all-checks")
    Q.check_suite(suite).withColumnRenamed("test_name", "check_name").write.mode("errorifexists").parquet(out_path)
    results = spark.read.parquet(out_path)
    if stop_on_failure:
        failed = [r.check_name for r in results.filter(F.col("status") == "fail").orderBy("check_name").collect()]
        if failed:
            raise RuntimeError(f"Failed checks: {', '.join(failed)}; see {out_path}")
    return results
