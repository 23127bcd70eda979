"""Continuous staging of transaction documents: copies within and across micro-batches, restarts, daily revenue."""

import datetime as dt
import os

import pytest

from martforge.plans import staging
from martforge.session import session_settings
from martforge.streaming import documents
from tests.test_landing import put

DAY = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def order(number, sku="S-1", price="2.50", email="a@x.io"):
    """A made-up transaction of one line."""
    return f"""<Transaction><TransactionID>T{number}</TransactionID><Order><OrderID>O{number}</OrderID><OrderDate>2025-11-0{number}</OrderDate>
<Customer><CustomerID>C1</CustomerID><Email>{email}</Email></Customer></Order><Items><Item><SKU>{sku}</SKU><Quantity>-2</Quantity>
<UnitPrice currency="USD">{price}</UnitPrice></Item></Items><Payment><Method>PayPal</Method></Payment></Transaction>"""


def deliver(root, name, hour, *orders):
    put(root, f"client_a/transactions/{name}.xml", f"<SalesData>{''.join(orders)}</SalesData>", DAY + dt.timedelta(hours=hour))


def test_a_replayed_batch_counts_once(spark, scratch, monkeypatch):
    root, out, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    deliver(root, "a", 1, order(1), order(2))
    store = documents.LineStager.__call__

    def stop_after_writing(self, fresh, batch_id):
        store(self, fresh, batch_id)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as stopped:
        stopped.setattr(documents.LineStager, "__call__", stop_after_writing)
        with pytest.raises(Exception, match="stopped before"):
            documents.stream_stage_lines(spark, root, out, checkpoint)
    documents.stream_stage_lines(spark, root, out, checkpoint)
    assert spark.read.parquet(f"{out}/lines").count() == 4
    assert documents.staged_lines(spark, out).count() == 2
    assert sum(r.line_count for r in documents.daily_revenue(spark, out).collect()) == 2


@pytest.mark.parametrize("asked", [None, 3])
def test_state_has_few_partitions_per_core_or_as_many_as_asked(spark, scratch, asked):
    most = spark.sparkContext.defaultParallelism * 2
    deliver(f"{scratch}/in", "a", 1, order(1))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(most + 1)}):
        documents.stream_stage_lines(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", state_partitions=asked)
    state = f"{scratch}/checkpoint/state/0".removeprefix("file:")
    assert sum(name.isdigit() for name in os.listdir(state)) == (asked or most)
    assert documents.staged_lines(spark, f"{scratch}/out").count() == 1
