"""Vector codes against plain loops over all entries."""

import hashlib
import math
import random

import numpy as np

from martforge.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def vectors(seed=5, n=150):
    draw = random.Random(seed)
    rows = [(i * 3, [draw.gauss(0, 0.1) for _ in range(32)], draw.choice([0, 1, 2, None]), "old", "old") for i in range(n)]
    rows[7] = (rows[7][0], rows[6][1], 1, "old", "old")  # equal vectors: equal entries at the start
    odd = [(1, None, 1, "", ""), (2, [0.1] * 31 + [None], 1, "", ""), (4, [0.1] * 31 + [math.inf], 2, "", ""), (5, [math.nan] * 32, None, "", "")]
    return rows, odd


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    floats = {i: [float(np.float32(x)) for x in v] for i, v, *_ in rows}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in floats.items()}
    width = 32 // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(closest(v[p], books[p])[1], []).append(v[p])
            for at, found in members.items():
                books[p][at] = [sum(column) // len(found) for column in zip(*found, strict=True)]
    best = {i: [closest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(at for _, at in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def test_codes_equal_those_of_all_comparisons(spark):
    rows, odd = vectors()
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(6)
    for parts, entries, rounds in ((16, 64, 2), (4, 8, 3), (8, 200, 1)):
        coded, books = vector_codes.compress(df, parts, entries, rounds)
        expected, expected_books = brute_force(rows, parts, entries, rounds)
        assert books.tolist() == expected_books
        assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected


def test_bounds_spare_comparisons():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-900, 900, (500, 4)), draw.integers(-900, 900, (64, 4))
    pivots = vector_codes.choose_pivots(entries[None])[0]
    far = vector_codes.distances(points, pivots).astype("<f4")
    best, error, computed = vector_codes.nearest(points, far, entries, pivots)
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (best == squares.argmin(axis=1)).all() and (error == squares.min(axis=1)).all()
    assert computed < 0.5 * squares.size


def test_repeated_missing_and_few_rows(spark):
    rows = [(3, [0.5, 0.25], 1, "", ""), (3, [0.5, 0.25], 1, "", ""), (None, [9.0], None, "", ""), (8, [1e30, -1e30], 2, "", "")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    found = coded.collect()
    assert sorted((r.vec_id or 0) for r in found) == [0, 3, 3, 8] and books.shape == (2, 2, 1)
    for nothing in (spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, 1, "", ""), (2, [], 1, "", "")], SCHEMA)):
        assert vector_codes.compress(nothing)[0].count() == 0


def test_codes_of_the_sample_table(spark, small_dir):
    found = vector_codes.embedding_codes(spark, small_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    coded, books = vector_codes.compress(spark.read.parquet(f"{small_dir}/embeddings.parquet"))
    plain = {r.vec_id: r for r in coded.collect()}
    totals = {}
    for r in plain.values():
        totals[r.label] = totals.get(r.label, 0) + r.error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    rows = found.collect()
    assert len(rows) == len(plain)
    assert all((r.code, r.error, r.label_error, r.codebooks_sha256)
               == (plain[r.vec_id].code.hex(), plain[r.vec_id].error, totals[plain[r.vec_id].label], digest) for r in rows)
