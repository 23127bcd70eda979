"""Continuous loading of transaction documents with Structured Streaming.

Document files are a file-source stream (one row per whole file, oldest
modification time first), so progress is the stream's checkpoint: a run
that is stopped and restarted, or run again with nothing new, never loads a
file twice.

* :func:`incremental_xml_records` appends one row per XML ``Transaction`` to
  a Parquet file sink, whose commit log makes the output exactly-once.
* :func:`stream_stage_lines` stages lines micro-batch by micro-batch with the
  same parsing as the warehouse build.  An aggregate in the stream's state store keeps
  the first copy of every line, so a batch costs as much as its own lines, however
  many were staged before.  A line is new if it was first seen at the time of
  the batch.  New lines are written to ``batch_id=<n>/attempt=<id>``.  A batch replayed
  after a failure writes a new attempt with the same rows; readers keep the last attempt per
  batch, so nothing is deleted and nothing counts twice.  Per-day revenue of the new lines
  is written the same way, so the daily totals are the sum of the per-batch deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions import cleanse as C
from martforge.operators import nested
from martforge.plans import staging
from martforge.session import listing_in_few_tasks, session_settings, time_ordered_id
from martforge.sources.files import XML_PATTERN, file_time_ntz, relative_path
from martforge.sources.sinks import write_new


#: Keeps state on the executors' disks instead of in their memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A micro-batch stores what it changed in the state, not every file of it again.
STORE_CHANGES = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def document_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                    names: str | None = None) -> DataFrame:
    """A stream of whole files under ``root``: ``_source_file``, ``_text``, ``_loaded_at``.

    ``names`` limits it to files whose name matches a glob, so that no other file is opened.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
                   .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if names:
        reader = reader.option("pathGlobFilter", names)
    with session_settings(spark, listing_in_few_tasks(spark)):
        files = reader.load(root)
    return files.select(relative_path(F.col("_metadata.file_path"), root).alias("_source_file"),
                        F.col("value").alias("_text"),
                        file_time_ntz(spark, F.col("_metadata.file_modification_time")).alias("_loaded_at"))


def incremental_xml_records(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                            pattern: str = XML_PATTERN, max_files_per_trigger: int | None = None,
                            wait: bool = True) -> StreamingQuery:
    """Append the ``Transaction`` records of newly arrived XML files to ``table_path``.

    Runs until every file present at the start is processed (``availableNow``).
    """
    docs = (document_stream(spark, root, max_files_per_trigger)
            .filter(F.col("_source_file").rlike(pattern))
            .withColumnRenamed("_text", "_raw_xml"))
    records = nested.xml_records(docs).select(
        "_source_file", "record_pos", F.col("rec.TransactionID").alias("transaction_id"), "_loaded_at")
    with session_settings(spark, listing_in_few_tasks(spark)):
        query = (records.writeStream.format("parquet").option("path", table_path)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        if wait:
            query.awaitTermination()
    return query


def one_attempt_per_batch(df: DataFrame) -> DataFrame:
    """Rows of the last attempt (in time order) of every micro-batch, the one that was committed.

    An earlier attempt may have stopped before all of its rows were written.
    """
    last = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(last, ["batch_id", "attempt"], "left_semi")


def first_copies(lines: DataFrame) -> DataFrame:
    """The first copy of every line of a stream of parsed lines, given out in the micro-batch that brings it.

    For the ``update`` output mode, which gives a key again whenever a batch holds a copy of it.  Such
    a key is left out, as it was first seen at an earlier batch's time.
    """
    payload = [c for c in (*staging.LINE_ORDER, *staging.STAGE_TRANSACTION_COLUMNS) if c not in staging.LINE_KEY]
    named = lines.filter(F.col("transaction_id").isNotNull() & (F.trim("transaction_id") != ""))
    return (named.withColumn("seen", F.current_timestamp())  # one value per micro-batch, kept for replays
                 .groupBy(*staging.LINE_KEY)
                 .agg(F.min(F.struct(*dict.fromkeys(payload))).alias("line"), F.min("seen").alias("first"), F.max("seen").alias("last"))
                 .filter(F.col("first") == F.col("last"))
                 .select(*staging.LINE_KEY, "line.*").select(*staging.STAGE_TRANSACTION_COLUMNS))


class LineStager:
    """``foreachBatch`` handler that stores the new lines of each micro-batch and their revenue per day."""

    def __init__(self, out_root: str):
        self.lines_path = f"{out_root.rstrip('/')}/lines"
        self.revenue_path = f"{out_root.rstrip('/')}/daily_revenue_deltas"

    def __call__(self, fresh: DataFrame, batch_id: int) -> None:
        attempt = f"batch_id={batch_id}/attempt={time_ordered_id()}"
        lines = write_new(fresh, f"{self.lines_path}/{attempt}")
        day = C.parse_iso_date("order_date")
        delta = (lines.filter(day.isNotNull())
                      .groupBy("client_id", day.alias("order_date"))
                      .agg(F.sum(C.absolute_line_total("quantity", "unit_price")).alias("revenue"),
                           F.count(F.lit(1)).alias("line_count")))
        delta.write.mode("errorifexists").parquet(f"{self.revenue_path}/{attempt}")


def _state_partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, but two per core at most: every one costs each micro-batch a commit."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)


def stream_stage_lines(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, wait: bool = True,
                       state_store: str = DISK_STATE, state_partitions: int | None = None) -> StreamingQuery:
    """Stage transaction documents arriving under ``landing_root`` into ``out_root``.

    The state in ``checkpoint`` keeps the number of partitions of the first run: ``state_partitions``, or a
    number that suits the cores of the cluster.  Set it where the cluster is to grow much later.
    """
    xml, js = (document_stream(spark, landing_root, max_files_per_trigger, names).withColumnRenamed("_text", text)
               for names, text in (("*.xml", "_raw_xml"), ("*.json", "_raw_json")))
    fresh = first_copies(staging.transaction_lines(xml, js))
    # A query takes the session's settings when it starts; its batches list their files by those of the moment.
    settings = {"spark.sql.streaming.stateStore.providerClass": state_store, **STORE_CHANGES, **listing_in_few_tasks(spark),
                "spark.sql.shuffle.partitions": str(state_partitions or _state_partitions(spark))}
    with session_settings(spark, settings):
        query = (fresh.writeStream.outputMode("update").foreachBatch(LineStager(out_root))
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        if wait:
            query.awaitTermination()
    return query


def staged_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The lines kept so far by :func:`stream_stage_lines`."""
    lines = spark.read.parquet(f"{out_root.rstrip('/')}/lines")
    return one_attempt_per_batch(lines).drop("batch_id", "attempt")


def daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """Line revenue per client and order day over everything staged so far."""
    deltas = one_attempt_per_batch(spark.read.parquet(f"{out_root.rstrip('/')}/daily_revenue_deltas"))
    return (deltas.groupBy("client_id", "order_date")
                  .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                       F.sum("line_count").cast("bigint").alias("line_count")))
