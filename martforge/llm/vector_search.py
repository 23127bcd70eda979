"""Exact nearest neighbours by inner product with a vector-approximation file.

Components are integers; a cell of eight bits stands for each one and lies in a
table of its own, a fraction of the size of the vectors.  All components of a
cell table have the same width, so the distance between a vector's score and
that of its cells' centres is bounded by one number per query.  A scan of the
cells finds how good the k-th result must at least be and which vectors can
still be among the first k.  Exact vectors are read for the k most promising
ones; of the others only those are read whose bound reaches the k-th score found.

Queries are taken in blocks of bounded size, so what is broadcast does not grow
with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm import common
from martforge.session import stored

#: Queries broadcast and scanned for at once.
QUERY_BLOCK = 4096
#: Rows scored at once against a block of queries.
SCAN_ROWS = 2048


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector, most``: floor(scale * x) of each component as 64-bit integers, and the largest magnitude.

    Rows without id, without vector, or with a null or non-finite component are left out.  Of rows
    that share an id, the one whose vector sorts first counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, most = [], [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    found.append(values.astype(np.int64).tobytes())
                    most.append(int(np.abs(values).max(initial=0)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary()),
                                              pa.array(most, pa.int64())], names=["vec_id", "vector", "most"])

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, "vec_id long, vector binary, most long")
    return rows.groupBy("vec_id").agg(F.min_by("most", "vector").alias("most"), F.min("vector").alias("vector"))


def _matrix(vectors: list[bytes], kind: type = np.int64) -> np.ndarray:
    """Rows of equal length; missing components count as 0."""
    rows = [np.frombuffer(v, kind) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for at, row in zip(out, rows, strict=True):
        at[:len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; through floating point only where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _scan(cells: DataFrame, queries, shift: int, k: int, floor=None) -> DataFrame:
    """Scores of cell centres, doubled: each task's ``k`` best per query, or all from a query's ``floor`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = queries.value
        best: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, batch.num_rows, SCAN_ROWS):
                part = batch.slice(start, SCAN_ROWS)
                own = part["vec_id"].to_numpy()
                centres = (_matrix(part["cells"].to_pylist(), np.int8) << (shift + 1)) + (1 << shift) - 1
                scores = _products(vectors, centres)
                other = ids[:, None] != own[None]
                if floor is None:
                    scores = np.where(other, scores, np.iinfo(np.int64).min)
                    best = [np.sort(np.concatenate([*best, scores], axis=1), axis=1)[:, -k:]]
                else:
                    query, row = np.nonzero((scores >= floor.value[:, None]) & other)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(own[row]), pa.array(scores[query, row])],
                                                     names=["query_id", "vec_id", "centre"])
        if best:
            query, column = np.nonzero(best[0] > np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.nulls(len(query), pa.int64()),
                                              pa.array(best[0][query, column])], names=["query_id", "vec_id", "centre"])

    return cells.mapInArrow(run, "query_id long, vec_id long, centre long")


def _exact(pairs: DataFrame, vectors: DataFrame, queries) -> DataFrame:
    """``query_id, vec_id, score`` of candidate pairs, from the exact vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = queries.value
        place = {int(q): at for at, q in enumerate(ids)}
        for batch in batches:
            if batch.num_rows:
                left = known[[place[q] for q in batch["query_id"].to_pylist()]]
                right = _matrix(batch["vector"].to_pylist())
                width = min(left.shape[1], right.shape[1])
                scores = (left[:, :width] * right[:, :width]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch["query_id"], batch["vec_id"], pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

    return (pairs.join(vectors.select("vec_id", "vector"), "vec_id").select("query_id", "vec_id", "vector")
                 .mapInArrow(run, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, wanted, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest inner product for each query.

    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``; the rows for which the condition
    ``wanted`` holds are the queries, every row but the query's own is a candidate, and ties go to the
    smaller id.  See ``integer_vectors`` for rows left out; the components of shorter vectors count as
    0 beyond their end.  An empty table gives no rows.
    """
    common.require(vectors, "vec_id", "embedding")
    spark = vectors.sparkSession
    exact = stored(integer_vectors(vectors, scale), "vectors")
    size = exact.agg(F.max("most")).first()[0] or 0
    shift = max(0, int(size).bit_length() - 7)
    # Of equal vectors only the k + 1 smallest ids can be results, one of them being the query's own.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    chosen = exact.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [(np.frombuffer(v, np.int64) >> shift).astype(np.int8).tobytes() for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cells, pa.binary())], names=["vec_id", "cells"])

    cells = stored(chosen.select("vec_id", "vector").mapInArrow(cut, "vec_id long, cells binary"), "cells")
    queries = exact.filter(wanted)
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = [_block(exact, cells, queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at), shift, k)
             for at in range(blocks)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = found[0]
    for block in found[1:]:
        out = out.unionByName(block)
    return out


def _block(exact: DataFrame, cells: DataFrame, queries: DataFrame, shift: int, k: int) -> DataFrame:
    """The ``k`` best for one block of queries."""
    context = exact.sparkSession.sparkContext
    rows = queries.select("vec_id", "vector").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows], np.int64), _matrix([r.vector for r in rows])
    shared = context.broadcast((ids, vectors))
    # A component lies at most half a cell from its centre; doubled, as the centres are.
    slack = np.abs(vectors).sum(axis=1) * ((1 << shift) - 1)

    by_score = Window.partitionBy("query_id")
    kth = (_scan(cells, shared, shift, k)
           .withColumn("place", F.row_number().over(by_score.orderBy(F.desc("centre"))))
           .filter(F.col("place") == k).select("query_id", "centre").collect())
    floor = np.full(len(ids), np.iinfo(np.int64).min)
    for row in kth:
        at = np.searchsorted(ids, row.query_id)
        floor[at] = row.centre - 2 * slack[at]
    near = stored(_scan(cells, shared, shift, k, context.broadcast(floor)), "candidates")
    # Both rankings keep k rows of each task before they shuffle, however many candidates a query has.
    promising = (near.withColumn("place", F.row_number().over(by_score.orderBy(F.desc("centre"), "vec_id")))
                     .filter(F.col("place") <= k))
    # Whatever can't reach the k-th of the scores read first needs no reading.
    reached = _exact(promising, exact, shared).groupBy("query_id").agg(F.min("score").alias("least"))
    slacks = exact.sparkSession.createDataFrame([(int(q), int(s)) for q, s in zip(ids, slack, strict=True)],
                                                "query_id long, slack long")
    bounds = stored(reached.join(F.broadcast(slacks), "query_id"), "bounds")
    rest = (near.join(F.broadcast(bounds), "query_id")
                .filter(F.col("centre") + F.col("slack") >= 2 * F.col("least")).select("query_id", "vec_id"))
    ranked = _exact(rest, exact, shared).withColumn(
        "rank", F.row_number().over(by_score.orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth one."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
