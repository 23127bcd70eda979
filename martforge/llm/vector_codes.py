"""Vector code compression: each vector becomes one codebook index per part.

Vectors of whole numbers are cut into equal parts, and each part position has a
codebook that a few rounds of k-means move towards the data.  The nearest entry
is found with the help of fixed pivots: the distances of every part to a few
points are computed once and stored; each round adds the distances between pivots and
entries.  By the triangle inequality their difference can't exceed the distance
between part and entry, so entries are tried in order of that bound and
the search of a part ends when the next bound exceeds the best exact distance.

Codebooks have a fixed size and are broadcast.  Tasks send sums per entry only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import common
from martforge.session import stored

#: Equal consecutive parts of a vector.
PARTS = 16
#: Codebook entries per part, at most 256.
ENTRIES = 64
#: Times that the codebooks are moved.
ROUNDS = 2
#: Fixed points per part whose distances bound all others.
PIVOTS = 3
#: Vectors compared at once.
BLOCK = 4096
#: Largest magnitude of a component after scaling; beyond it values are set to this, so that sums of squares fit 64 bits.
LARGEST = 1 << 26
#: Rounding of stored distances, relative to their size.
ROUNDING = 1e-6


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = 256) -> tuple[DataFrame, int]:
    """``vec_id, label, vector`` with floor(scale * x) as 32-bit integers, and the common number of components.

    Rows without vector, or with a null or non-finite component, are left out.  Shorter vectors are
    filled up with 0 to the longest length, rounded up to whole parts.
    """
    known = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").filter(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    longest = known.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts) * parts

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector in batch["embedding"]:
                out = np.zeros(width, "<i4")
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                out[:len(values)] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
                found.append(out.tobytes())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(found, pa.binary())],
                                             names=["vec_id", "label", "vector"])

    kind = known.schema["label"].dataType.simpleString()
    return known.mapInArrow(floors, f"vec_id long, label {kind}, vector binary"), width


def first_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Parts of the vectors with the smallest ids, as an array of (part, entry, component).

    Of rows that share an id, the vector that sorts first counts; rows without id give no entry.
    """
    ids = [r[0] for r in vectors.select("vec_id").filter("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    rows = vectors.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    if not rows:
        return np.zeros((parts, 0, width // parts), np.int64)
    return _matrix([r.vector for r in rows], parts).transpose(1, 0, 2).copy()


def _matrix(vectors: list[bytes], parts: int) -> np.ndarray:
    """(vector, part, component) of stored vectors."""
    return np.frombuffer(b"".join(vectors), "<i4").reshape(len(vectors), parts, len(vectors[0]) // (4 * parts)).astype(np.int64)


def choose_pivots(codebooks: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other, per part: each next one is the farthest from those taken."""
    chosen = [codebooks[:, :1]]
    while len(chosen) < min(pivots, codebooks.shape[1]):
        gap = np.min([((codebooks - c) ** 2).sum(axis=2) for c in chosen], axis=0)
        chosen.append(np.take_along_axis(codebooks, gap.argmax(axis=1)[:, None, None], axis=1))
    return np.concatenate(chosen, axis=1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every other one."""
    return np.sqrt(((points[:, None] - others[None]) ** 2).sum(axis=2, dtype=np.float64))


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of each point (ties: the lower index), its squared distance, and how many were computed exactly."""
    from_pivots = distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for at in range(len(pivots)):
        mine, theirs = to_pivots[:, at, None].astype(np.float64), from_pivots[None, :, at]
        np.maximum(bound, np.abs(mine - theirs) - ROUNDING * (mine + theirs), out=bound)
    bound *= bound
    order = np.argsort(bound, axis=1, kind="stable")
    best, error = np.full(len(points), len(entries)), np.full(len(points), np.iinfo(np.int64).max)
    active, computed = np.arange(len(points)), 0
    for turn in range(len(entries)):
        entry = order[active, turn]
        open_ = bound[active, entry] <= error[active] * (1 + ROUNDING)
        active, entry = active[open_], entry[open_]
        if not len(active):
            break
        computed += len(active)
        found = ((points[active] - entries[entry]) ** 2).sum(axis=1)
        better = (found < error[active]) | ((found == error[active]) & (entry < best[active]))
        best[active[better]], error[active[better]] = entry[better], found[better]
    return best, error, computed


def _assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray):
    """For each block of rows: the rows, their parts, the nearest entries and the squared distances."""
    parts = len(codebooks)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            points = _matrix(rows["vector"].to_pylist(), parts)
            far = np.frombuffer(b"".join(rows["far"].to_pylist()), "<f4").reshape(len(points), parts, -1)
            found = [nearest(points[:, p], far[:, p], codebooks[p], pivots[p]) for p in range(parts)]
            yield rows, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def move_codebooks(table: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of the parts nearest to it, rounded down; unused entries stay."""
    shared = table.sparkSession.sparkContext.broadcast((codebooks, pivots))
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for _, points, best, _ in _assign(batches, *shared.value):
            for p in range(parts):
                np.add.at(sums[p], best[:, p], points[:, p])
                used[p] += np.bincount(best[:, p], minlength=entries)
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, width), pa.int32()), pa.array(np.repeat(entry, width), pa.int32()),
             pa.array(np.tile(np.arange(width), len(part)), pa.int32()), pa.array(sums[part, entry].ravel()),
             pa.array(np.repeat(used[part, entry], width))], names=["part", "entry", "place", "total", "n"])

    moved = codebooks.copy()
    for row in (table.mapInArrow(add, "part int, entry int, place int, total long, n long")
                .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()):
        moved[row.part, row.entry, row.place] = row.total // row.n
    return moved


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of each usable vector, and the codebooks (part, entry, component).

    ``code`` holds one byte per part, the index of the nearest entry; ``error`` is the squared distance to the
    entries, summed over parts.  ``vectors`` has ``vec_id, embedding, label``; rows that repeat each other are
    coded each, and a missing id or label stays missing.  See ``whole_vectors`` for rows left out.
    Without any component in a row that has an id there are no codebooks and no result rows.
    """
    common.require(vectors, "vec_id", "embedding", "label")
    whole, width = whole_vectors(vectors, parts, scale)
    codebooks = first_codebooks(whole, width, parts, entries)
    kind = whole.schema["label"].dataType.simpleString()
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], f"vec_id long, label {kind}, code binary, error long"), codebooks
    pivots = choose_pivots(codebooks)
    fixed = vectors.sparkSession.sparkContext.broadcast(pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                points = _matrix(rows["vector"].to_pylist(), parts)
                far = np.stack([distances(points[:, p], fixed.value[p]) for p in range(parts)], axis=1).astype("<f4")
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([f.tobytes() for f in far], pa.binary())],
                                                 names=["vec_id", "label", "vector", "far"])

    table = stored(whole.mapInArrow(measure, f"vec_id long, label {kind}, vector binary, far binary"), "vector-parts")
    for _ in range(rounds):
        codebooks = move_codebooks(table, codebooks, pivots)
    final = vectors.sparkSession.sparkContext.broadcast((codebooks, pivots))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, best, error in _assign(batches, *final.value):
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], pa.array([b.tobytes() for b in best.astype(np.uint8)], pa.binary()),
                 pa.array(error.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    return table.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of all rows with its label, and a digest of the codebooks."""
    coded, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
