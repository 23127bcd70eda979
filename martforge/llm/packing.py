"""Concatenate and cut: pack tokenised documents into sequences of fixed length.

All documents form one stream of token ids, each followed by a separator id.
A first pass writes every document's ids with its offset inside its partition
and sums the tokens of each partition; the running sum of those totals (one
row per partition) gives each document's place in the stream.  A second pass
cuts the stream every ``length`` tokens.  A document that crosses a cut gives
a piece, its boundary record, on either side of it.  Only the very last
sequence of a corpus can be short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common
from martforge.llm.tokens import byte_bpe
from martforge.session import stored

PIECE_COLUMNS = [
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
]


def tokenised(docs: DataFrame, vocabulary: str, separator: int = 0) -> DataFrame:
    """First pass: ``doc_id, ids, n_ids, part, before``, stored; ``before`` counts the partition's earlier ids."""
    schema = T.StructType([
        docs.select("doc_id").schema.fields[0], T.StructField("ids", T.BinaryType()),
        T.StructField("n_ids", T.LongType()), T.StructField("part", T.IntegerType()),
        T.StructField("before", T.LongType())])
    end = separator.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, total = byte_bpe(vocabulary).encode, TaskContext.get().partitionId(), 0
        for batch in common.groups(batches):
            ids = [encode(t or "") + end for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(sizes),
                 pa.array(np.full(len(ids), part, np.int32)), pa.array(before)], names=schema.names)

    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "tokens")


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = 1024, separator: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences of ``length`` tokens; one row per piece.

    A row says which ids of which document (``start``, ``length``, ``doc_tokens`` in all, separator
    included) lie at which ``offset`` of which sequence.  ``ids`` holds them as little-endian 32-bit
    integers, ``ids_crc32`` their checksum; ``with_ids=False`` leaves ``ids`` out.  A null text is
    empty and takes one separator.  Repeated rows are packed as often as they occur.  An empty table
    gives no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    common.require(docs, "doc_id", "text")
    first = tokenised(docs, vocabulary, separator)
    totals = first.groupBy("part").agg(F.max(F.col("before") + F.col("n_ids")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = (first.join(F.broadcast(offsets), "part")
                   .select("doc_id", "ids", (F.col("base") + F.col("before")).alias("place")))
    fields = [f for f in PIECE_COLUMNS if with_ids or f.name != "ids"]
    schema = T.StructType([placed.schema["doc_id"], *fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.groups(batches, "ids"):
            rows = []
            for row, (ids, place) in enumerate(zip(batch["ids"].to_pylist(), batch["place"].to_pylist(), strict=True)):
                n, start = len(ids) // 4, 0
                while start < n:
                    sequence, offset = divmod(place + start, length)
                    taken = min(length - offset, n - start)
                    piece = ids[4 * start:4 * (start + taken)]
                    rows.append((row, start, taken, piece, zlib.crc32(piece), n, sequence, offset))
                    start += taken
            at, *columns = zip(*rows, strict=True)
            kept = [pa.array(c, pa.binary() if f.name == "ids" else pa.int64())
                    for f, c in zip(PIECE_COLUMNS, columns, strict=True) if f in fields]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), *kept], names=schema.names)

    return placed.mapInArrow(cut, schema)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all ``documents`` packed into sequences of at most 1024 tokens, with checksums of their ids.

    ``vocabulary`` defaults to ``default_vocabulary()``.
    """
    vocabulary = vocabulary or default_vocabulary()
    return pack_sequences(spark.read.parquet(f"{root}/documents.parquet"), vocabulary, with_ids=False)
