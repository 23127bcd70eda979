"""Loading delivered files: CSV lines with lineage, rejects, documents and incremental loads."""

import calendar
import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from martforge.sources.sinks import current_table, publish_table
from martforge.streaming.documents import incremental_xml_records

ORDERS = ["order_id", "customer_id", "order_date", "order_status", "channel"]


def put(root, rel, text, when=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    if when is not None:
        secs = calendar.timegm(when.timetuple())
        os.utime(path, (secs, secs))


XML = """<?xml version="1.0"?>
<SalesData client="ClientA"><!-- c --><Transaction><TransactionID>{a}</TransactionID></Transaction>
<Transaction><TransactionID></TransactionID></Transaction><Transaction/></SalesData>"""


def test_incremental_load_never_loads_a_file_twice(spark, scratch):
    root = os.path.join(scratch, "in")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    put(root, "client_a/transactions/2025-11-01/a.xml", XML.format(a="T1"), dt.datetime(2025, 11, 1))
    incremental_xml_records(spark, root, table, checkpoint)
    put(root, "client_a/transactions/2025-11-02/b.xml", XML.format(a="T2"), dt.datetime(2025, 11, 2))
    incremental_xml_records(spark, root, table, checkpoint)
    incremental_xml_records(spark, root, table, checkpoint)
    got = spark.read.parquet(table)
    assert got.count() == 6
    assert got.select("_source_file", "record_pos").distinct().count() == 6


def test_publishing_replaces_a_table_for_every_session(spark, scratch):
    path = f"{scratch}/table"
    assert current_table(spark, path) is None
    publish_table(spark.range(3).withColumn("a", F.lit("x")), path)
    publish_table(spark.range(5, 7).withColumn("a", F.lit("y")), path)
    assert sorted(r.id for r in current_table(spark.newSession(), path).collect()) == [5, 6]
    publish_table(spark.range(0).withColumn("a", F.lit("z")), path)
    assert current_table(spark, path).count() == 0
