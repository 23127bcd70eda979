"""Session-level helpers: shared scratch locations and the run clock."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Materialised intermediates (dense key assignment, iterative graph
    labels, streaming state) live under it so that they survive the loss of
    an executor.  The folder must be set by whoever configures the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/martforge-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def listing_in_few_tasks(spark: SparkSession) -> dict[str, str]:
    """Settings for reads that name many files: each core looks up a share of them, instead of one task per file."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism * 2)}


def time_ordered_id() -> str:
    """A folder name that sorts by time and never repeats."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_timestamp(run_time: _dt.datetime | str | None = None) -> Column:
    """The run's load time as one ``timestamp_ntz`` literal shared by all rows.

    A missing run time is taken once from the driver clock (UTC), so every
    row written by one run carries the same value.
    """
    if run_time is None:
        run_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(run_time, _dt.datetime):
        run_time = run_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(run_time).cast("timestamp_ntz")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage, keeps the rows when executors are lost, and lets
    Spark split a hot key of a later join, as stored rows carry no
    partitioning of their own.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
