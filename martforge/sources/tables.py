"""The raw landing tables and their declared layouts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martforge.functions.cleanse import SEGMENT_TIERS

# Lineage columns carried by every CSV-landed raw table.
LINEAGE_COLUMNS = ("_source_file", "_file_row", "_loaded_at")


@dataclass(frozen=True)
class Feed:
    """A delivered CSV feed: raw table name, client, business columns by position, the
    folder (relative to the landing root) its files arrive in, and the loyalty tier that each
    code of a ``segment`` column (in upper case) stands for."""

    table: str
    client_id: str
    columns: tuple[str, ...]
    folder: str
    tiers: Mapping[str, str] | None = None


# The seven CSV feeds of the two delivering clients (client C's files sit in a
# folder named client_b).
FEEDS = {
    "a_customers": Feed("a_customers", "A", ("customer_id", "first_name", "last_name", "email",
                                             "loyalty_tier", "signup_source", "is_active"),
                        "client_a/customers"),
    "a_orders": Feed("a_orders", "A", ("order_id", "customer_id", "order_date", "order_status", "channel"),
                     "client_a/orders"),
    "a_products": Feed("a_products", "A", ("sku", "product_name", "category", "unit_price",
                                           "currency", "is_active"), "client_a/products"),
    "c_customers": Feed("c_customers", "C", ("customer_id", "customer_name", "email", "segment", "is_active"),
                        "client_b/customers", SEGMENT_TIERS),
    "c_orders": Feed("c_orders", "C", ("order_id", "customer_id", "order_date", "order_status"),
                     "client_b/orders"),
    "c_products": Feed("c_products", "C", ("sku", "product_name", "category", "unit_price",
                                           "currency", "is_active"), "client_b/products"),
    "c_payments": Feed("c_payments", "C", ("payment_id", "order_id", "payment_method", "amount",
                                           "currency", "status"), "client_b/payments"),
}

DOCUMENT_TABLES = ("a_transaction_docs", "c_transaction_docs")

# Document tables: the column holding each file's text, and the folder its files arrive in.
DOCUMENT_FEEDS = {"a_transaction_docs": ("_raw_xml", "client_a/transactions"),
                  "c_transaction_docs": ("_raw_json", "client_b/transactions")}

RAW_TABLES = (*FEEDS, *DOCUMENT_TABLES)


@dataclass(frozen=True)
class Client:
    """A delivering client: its feeds and its table of transaction documents, XML (``_raw_xml``) or JSON (``_raw_json``).

    This declaration is all it takes to bring a client into the warehouse.
    Staging follows from the columns: names come whole (``customer_name``) or
    in parts, tiers as words (``loyalty_tier``) or codes (``segment``), and
    what a feed lacks is NULL.
    """

    client_id: str
    name: str
    customers: Feed
    orders: Feed
    products: Feed
    documents: str
    payments: Feed | None = None


CLIENTS = (
    Client("A", "Client A", FEEDS["a_customers"], FEEDS["a_orders"], FEEDS["a_products"], "a_transaction_docs"),
    Client("C", "Client C", FEEDS["c_customers"], FEEDS["c_orders"], FEEDS["c_products"], "c_transaction_docs",
           FEEDS["c_payments"]),
)

# Clients that are listed although they deliver nothing yet.
ANNOUNCED_CLIENTS = {"B": "Client B"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the raw landing tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def register(self, names=RAW_TABLES, shared: bool = False) -> None:
        """Register the tables as temporary views under their names.

        ``shared`` registers them as global temporary views, in the
        ``global_temp`` namespace, apart from the session's published models.
        """
        for n in names:
            if shared:
                self[n].createOrReplaceGlobalTempView(n)
            else:
                self[n].createOrReplaceTempView(n)
