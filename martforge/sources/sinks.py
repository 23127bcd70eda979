"""Publishing relations: views for staging, tables that can be replaced and appended to.

Nothing that is stored already is ever removed or overwritten.  A published
table is a folder with one ``loads/load=<id>`` folder per write and a ``log``.
A write counts once its entry is in the log, so a load that stops halfway
changes nothing, and every session sees the same rows: those of the
newest load that replaced the table and of all later ones.  The log also names
the delivered files that each load read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import time_ordered_id

LOG_SCHEMA = "load string, replaces boolean, file string, file_time timestamp_ntz, sound boolean"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write a table in full to the new folder ``path`` and return a frame that reads it back.

    Writing to an existing folder is an error.  Reading back gives later
    steps exact file-size statistics (so small tables are broadcast by the
    planner without hints) and cuts the lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or ``None`` where its folder does not exist."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Log entries of the loads that make up the current rows of a published table."""
    log = if_present(lambda: spark.read.schema(LOG_SCHEMA).parquet(f"{path.rstrip('/')}/log"))
    if log is None:
        return None
    start = log.filter("replaces").agg(F.max("load")).first()[0]
    return log.filter(F.col("load") >= F.lit(start)) if start else log


def write_load(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> tuple[str, DataFrame]:
    """Store rows for a published table; they count only after :func:`commit_load`.  Returns the load's id and rows."""
    load = time_ordered_id()
    folder = _load_folder(path, load)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return load, df.sparkSession.read.schema(df.schema).parquet(folder)


def commit_load(files: DataFrame, path: str, load: str, replaces: bool) -> None:
    """Make a stored load part of the table, alone (``replaces``) or beside the rows that are there.

    ``files`` names what was read: ``file, file_time, sound``.
    """
    entries = files.select(F.lit(load).alias("load"), F.lit(replaces).alias("replaces"), "file",
                           F.col("file_time").cast("timestamp_ntz").alias("file_time"), "sound")
    # One file, so that the whole entry appears at once.
    entries.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/log")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the published table at ``path`` by these rows, for all sessions; returns the stored rows."""
    load, rows = write_load(df, path)
    files = df.sparkSession.createDataFrame([(None, None, True)], "file string, file_time timestamp_ntz, sound boolean")
    if "_source_file" in df.columns:
        files = rows.select(F.col("_source_file").alias("file")).distinct().withColumns(
            {"file_time": F.lit(None), "sound": F.lit(True)}).unionByName(files)
    commit_load(files, path, load, replaces=True)
    return rows


def current_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The rows of a published table, or ``None`` if nothing was published at ``path``."""
    log = table_log(spark, path)
    if log is None:
        return None
    loads = [r.load for r in log.select("load").distinct().orderBy("load").collect()]
    reader = spark.read.option("basePath", f"{path.rstrip('/')}/loads")
    return (reader.schema(schema) if schema else reader).parquet(*[_load_folder(path, load) for load in loads]).drop("load")


def _load_folder(path: str, load: str) -> str:
    return f"{path.rstrip('/')}/loads/load={load}"
