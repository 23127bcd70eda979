"""The warehouse build: raw feeds -> staging -> dimensions -> facts.

:class:`Warehouse` builds each model lazily, once per instance, so reports
that need several models share one plan for each.  :func:`build_warehouse`
publishes everything: staging relations as views (staged lines are written
once, since both facts read them), dimensions before facts, every table
replaced in full.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import marts, staging
from martforge.session import time_ordered_id
from martforge.sources.sinks import publish_view, write_new
from martforge.sources.tables import CLIENTS, Client, Feed, RawTables


def latest_build(spark: SparkSession, out_root: str, relation: str) -> DataFrame:
    """A dimension or fact table of the newest complete build under ``out_root``.

    Builds that stopped early have no entry among the completed ones, so all
    relations always come from one build.
    """
    root = out_root.rstrip("/")
    newest = spark.read.schema("build string").parquet(f"{root}/completed").agg(F.max("build")).first()[0]
    return spark.read.parquet(f"{root}/build={newest}/{relation}")


STAGING_RELATIONS = ("stage_customers", "stage_orders", "stage_products", "stage_payments",
                     "stage_transactions")
DIMENSION_RELATIONS = ("build_dim_client", "build_dim_customer", "build_dim_product", "build_dim_date",
                       "build_dim_payment_type")
FACT_RELATIONS = ("build_fact_orders", "build_fact_transactions")


class Warehouse:
    """Lazily built models over one set of raw tables.

    ``raw`` maps raw table names to DataFrames (a :class:`RawTables` works).
    ``run_time`` stamps every dimension row; calendar bounds default to the
    reporting period.  ``clients`` declares whose feeds are read.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame] | RawTables,
                 run_time: _dt.datetime | str | None = None,
                 start_date=marts.CALENDAR_START, end_date=marts.CALENDAR_END, clients: Sequence[Client] = CLIENTS):
        self.spark = spark
        self.raw = raw
        self.clients = clients
        if run_time is None:
            run_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.run_time = run_time
        self.start_date = start_date
        self.end_date = end_date
        self._lines: DataFrame | None = None

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> Warehouse:
        return cls(spark, RawTables(spark, root), **kwargs)

    # --- staging ---
    def _feeds(self, subject: str) -> list[tuple[Feed, DataFrame]]:
        """Each client's feed on a subject with its raw rows."""
        feeds = [getattr(c, subject) for c in self.clients]
        return [(feed, self.raw[feed.table]) for feed in feeds if feed]

    @functools.cached_property
    def stg_customer(self) -> DataFrame:
        return staging.unify_customers(self._feeds("customers"))

    @functools.cached_property
    def stg_orders_keyed(self) -> DataFrame:
        """Staged orders with the internal order key the line lookups join on."""
        return staging.unify_orders(self._feeds("orders"))

    @functools.cached_property
    def stg_orders(self) -> DataFrame:
        return self.stg_orders_keyed.select(*staging.STAGE_ORDER_COLUMNS)

    @functools.cached_property
    def stg_products(self) -> DataFrame:
        return staging.unify_products(self._feeds("products"))

    @functools.cached_property
    def stg_payments(self) -> DataFrame:
        return staging.unify_payments(self._feeds("payments"))

    @functools.cached_property
    def transaction_lines(self) -> DataFrame:
        """Parsed lines of all clients before deduplication."""
        return staging.unify_lines([(c.client_id, self.raw[c.documents]) for c in self.clients])

    @property
    def stg_transactions_keyed(self) -> DataFrame:
        """Staged lines with the internal order key, partitioned for the order lookup."""
        if self._lines is None:
            self._lines = staging.stage_transactions_keyed(self.transaction_lines)
        return self._lines

    @property
    def stg_transactions(self) -> DataFrame:
        lines = self.stg_transactions_keyed
        return lines.select(*staging.STAGE_TRANSACTION_COLUMNS) if staging.ORDER_KEY in lines.columns else lines

    def share_lines(self) -> DataFrame:
        """Materialise the staged lines once (reliable checkpoint) for several consumers."""
        self._lines = self.stg_transactions_keyed.checkpoint(eager=True)
        return self._lines

    def materialize_marts(self) -> None:
        """Compute the staged lines, dimensions and facts once (reliable checkpoints).

        For jobs that read the marts many times, such as a suite of checks:
        every later read scans the stored rows instead of re-deriving them.
        """
        self.share_lines()
        for name in ("dim_client", "dim_customer", "dim_product", "dim_date", "dim_payment_type"):
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        self.__dict__["fact_order_lines"] = self.fact_order_lines.checkpoint(eager=True)
        self.__dict__.pop("fact_orders", None)
        self.__dict__["fact_transactions"] = self.fact_transactions.checkpoint(eager=True)

    def share_flagged_lines(self) -> DataFrame:
        """Compute the documented line fact once for several consumers."""
        self.__dict__["fact_lines_flagged"] = self.fact_lines_flagged.checkpoint(eager=True)
        self.__dict__.pop("fact_order_summary", None)
        return self.fact_lines_flagged

    def use_lines(self, lines: DataFrame) -> None:
        """Use already published staged lines instead of re-deriving them."""
        self._lines = lines

    # --- dimensions ---
    @functools.cached_property
    def dim_client(self) -> DataFrame:
        return marts.dim_client(self.spark, self.clients, self.raw, self.run_time)

    @functools.cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customer, self.dim_client, self.run_time)

    @functools.cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products, self.dim_client, self.run_time)

    @functools.cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.start_date, self.end_date, self.run_time)

    @functools.cached_property
    def dim_payment_type(self) -> DataFrame:
        return marts.dim_payment_type(self.spark, self.run_time)

    # --- facts ---
    @functools.cached_property
    def fact_order_lines(self) -> DataFrame:
        """The line fact with the signed staged price kept for revenue filters."""
        return marts.fact_order_lines(self.stg_transactions_keyed, self.stg_orders_keyed, self.dim_client,
                                      self.dim_customer, self.dim_product, self.dim_date,
                                      self.dim_payment_type)

    def order_lines(self, *keys: str) -> DataFrame:
        """The line fact with the named keys only: ``customer``, ``product``, ``date``, ``payment_type``.

        Reports name what they read, so no other dimension is built or joined.
        """
        if "fact_order_lines" in self.__dict__:
            return self.fact_order_lines
        return marts.fact_order_lines(
            self.stg_transactions_keyed, self.stg_orders_keyed if "date" in keys else None, self.dim_client,
            self.dim_customer if "customer" in keys else None, self.dim_product if "product" in keys else None,
            self.dim_date if "date" in keys else None, self.dim_payment_type if "payment_type" in keys else None)

    def headers(self, *keys: str) -> DataFrame:
        """The transaction fact with the named keys only: ``customer``, ``date``, ``payment_type``."""
        if "fact_transactions" in self.__dict__:
            return self.fact_transactions
        return marts.fact_transactions(
            self.stg_transactions_keyed, self.stg_orders_keyed if "date" in keys else None, self.dim_client,
            self.dim_customer if "customer" in keys else None, self.dim_date if "date" in keys else None,
            self.dim_payment_type if "payment_type" in keys else None)

    @functools.cached_property
    def fact_orders(self) -> DataFrame:
        return self.fact_order_lines.select(*marts.FACT_ORDER_COLUMNS)

    @functools.cached_property
    def fact_transactions(self) -> DataFrame:
        return marts.fact_transactions(self.stg_transactions_keyed, self.stg_orders_keyed, self.dim_client,
                                       self.dim_customer, self.dim_date, self.dim_payment_type)

    @functools.cached_property
    def fact_lines_flagged(self) -> DataFrame:
        return marts.fact_lines_flagged(self.transaction_lines, self.stg_orders_keyed, self.stg_payments,
                                        self.dim_client, self.dim_customer, self.dim_product,
                                        self.dim_date, self.dim_payment_type)

    @functools.cached_property
    def fact_order_summary(self) -> DataFrame:
        return marts.fact_order_summary(self.fact_lines_flagged)

    def relation(self, name: str) -> DataFrame:
        """A model by its published name."""
        return {
            "stage_customers": lambda: self.stg_customer, "stage_orders": lambda: self.stg_orders,
            "stage_products": lambda: self.stg_products, "stage_payments": lambda: self.stg_payments,
            "stage_transactions": lambda: self.stg_transactions,
            "build_dim_client": lambda: self.dim_client, "build_dim_customer": lambda: self.dim_customer,
            "build_dim_product": lambda: self.dim_product, "build_dim_date": lambda: self.dim_date,
            "build_dim_payment_type": lambda: self.dim_payment_type,
            "build_fact_orders": lambda: self.fact_orders,
            "build_fact_transactions": lambda: self.fact_transactions,
        }[name]()


def build_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame] | RawTables, out_root: str,
                    run_time: _dt.datetime | str | None = None, start_date=marts.CALENDAR_START,
                    end_date=marts.CALENDAR_END, clients: Sequence[Client] = CLIENTS) -> DataFrame:
    """Build and publish every model; return one row per relation with its row count.

    Staging relations are published as views; staged lines are written once
    because both facts read them.  Each build writes a complete new version
    of every dimension and fact table under ``out_root/build=<id>`` and reads
    it back, so facts join the stored dimensions; a rerun replaces the
    published tables with a new version instead of appending, and never
    deletes what is already there (:func:`latest_build` finds the newest).
    A rerun on the same input gives the same rows and counts.
    """
    wh = Warehouse(spark, raw, run_time, start_date, end_date, clients)
    build = time_ordered_id()
    root = f"{out_root.rstrip('/')}/build={build}"
    published: dict[str, DataFrame] = {}
    for name in STAGING_RELATIONS[:-1]:
        published[name] = publish_view(wh.relation(name), name)
    lines = write_new(wh.stg_transactions, f"{root}/stage_transactions")
    wh.use_lines(lines)
    published["stage_transactions"] = publish_view(lines, "stage_transactions")
    stored = {}
    for name in DIMENSION_RELATIONS:
        stored[name] = write_new(wh.relation(name), f"{root}/{name}")
        publish_view(stored[name], name)
    # Facts join the stored dimensions.
    wh.__dict__.update({"dim_client": stored["build_dim_client"],
                        "dim_customer": stored["build_dim_customer"],
                        "dim_product": stored["build_dim_product"],
                        "dim_date": stored["build_dim_date"],
                        "dim_payment_type": stored["build_dim_payment_type"]})
    for name in FACT_RELATIONS:
        stored[name] = write_new(wh.relation(name), f"{root}/{name}")
        publish_view(stored[name], name)
    published.update(stored)
    # Readers see the build from here on.
    spark.createDataFrame([(build,)], "build string").coalesce(1).write.mode("append").parquet(
        f"{out_root.rstrip('/')}/completed")
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
              for name, df in published.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def rows_by_client(spark: SparkSession, clients: Sequence[Client] = CLIENTS) -> DataFrame:
    """``client_id, relation, row_count`` of the relations that :func:`build_warehouse` published in this session.

    Every client has a row for every relation that holds client data, with 0 where it has no rows;
    Unknown members belong to no client.  It shows whether a new client's data arrived in full.
    """
    keys = spark.table("build_dim_client").select("client_id", "client_key")
    counts = []
    for name in (*STAGING_RELATIONS, "build_dim_customer", "build_dim_product", *FACT_RELATIONS):
        rows = spark.table(name)
        if "client_id" not in rows.columns:
            if name in DIMENSION_RELATIONS:
                rows = rows.filter(F.col(f"{name.removeprefix('build_dim_')}_key") != -1)
            rows = rows.select("client_key").join(F.broadcast(keys), "client_key")
        found = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("row_count"))
        listed = spark.createDataFrame([(c.client_id, name) for c in clients], "client_id string, relation string")
        counts.append(listed.join(found, "client_id", "left").fillna(0, ["row_count"]))
    return functools.reduce(DataFrame.unionByName, counts)
