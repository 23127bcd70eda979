"""Dense keys and connected components against brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from martforge.operators.graph import component_groups, connected_components
from martforge.operators.keys import assign_dense_key, number_rows


@pytest.mark.parametrize("partitions", [1, 4, 50])
def test_dense_keys_match_sorted_order_for_any_partitioning(spark, partitions):
    rnd = random.Random(7)
    ids = [f"K-{rnd.randrange(10**6):07d}" for _ in range(300)]
    ids = sorted(set(ids))
    data = [(c, i) for c in ("A", "C") for i in ids] + [("A", None), ("C", None)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "client string, id string").repartition(7)
    keyed = assign_dense_key(df, [F.col("client").asc(), F.col("id").asc_nulls_last()], "k", partitions)
    got = [(r.client, r.id) for r in keyed.orderBy("k").collect()]
    expected = sorted(data, key=lambda t: (t[0], t[1] is None, t[1] or ""))
    assert got == expected
    assert [r.k for r in keyed.orderBy("k").collect()] == list(range(1, len(data) + 1))


def test_number_rows_with_limit(spark):
    df = spark.createDataFrame([(i % 5, f"v{i}") for i in range(40)], "g int, v string")
    top = number_rows(df, [F.col("g").desc(), F.col("v").asc()], "rank_no", limit=3).collect()
    assert [(r.rank_no, r.v) for r in top] == [(1, "v14"), (2, "v19"), (3, "v24")]


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for scope, node, attr in pairs:
        find((scope, node))
        by_attr.setdefault((scope, attr), []).append((scope, node))
    for members in by_attr.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            label = min(m[1] for m in members)
            for scope, node in members:
                out[(scope, node)] = (label, len(members))
    return out


def test_components_follow_chains_within_a_client(spark):
    # A chain c1-c2-c3-c4 through shared e-mails, a star around e9, singletons,
    # and the same e-mail under another client that must not link.
    pairs = [("A", "c1", "e1"), ("A", "c2", "e1"), ("A", "c2", "e2"), ("A", "c3", "e2"), ("A", "c3", "e3"),
             ("A", "c4", "e3"), ("A", "c5", "e9"), ("A", "c6", "e9"), ("A", "c7", "e9"), ("A", "c8", "e8"),
             ("C", "c1", "e1"), ("C", "x", "e5")]
    rnd = random.Random(3)
    pairs += [("C", f"n{i}", f"m{rnd.randrange(30)}") for i in range(60)]
    df = spark.createDataFrame(pairs, "client_id string, customer_id string, email_key string")
    labels = connected_components(df, ["client_id"], "customer_id", "email_key")
    got = {(r.client_id, r.customer_id): (r.group_id, r.group_size)
           for r in component_groups(labels, ["client_id"], "customer_id").collect()}
    assert got == brute_components(pairs)
    assert got[("A", "c4")] == ("c1", 4)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_previous_values_match_a_global_lag(spark, partitions):
    from martforge.operators.keys import previous_values
    rnd = random.Random(11)
    data = [(rnd.randrange(500), f"r{i}") for i in range(400)]
    df = spark.createDataFrame(data, "v int, tag string")
    got = previous_values(df, "v", ["v"], partitions).select("v", "previous_v").collect()
    values = sorted(v for v, _ in data)
    expected = sorted(zip(values, [None] + values[:-1]), key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert sorted(((r.v, r.previous_v) for r in got), key=lambda t: (t[0], -1 if t[1] is None else t[1])) == expected


@pytest.mark.parametrize("partitions", [1, 5, 60])
def test_numbering_within_groups_matches_row_number(spark, partitions):
    from martforge.operators.keys import number_within_groups
    rnd = random.Random(5)
    # One hot key holds a third of the rows; NULL keys form their own group.
    data = [("hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randrange(40)}"), rnd.randrange(10**6), i)
            for i in range(900)]
    df = spark.createDataFrame(data, "k string, t int, i int")
    got = {r.i: r.n for r in number_within_groups(df, ["k"], ["t", "i"], "n", partitions).collect()}
    expected = {}
    groups = {}
    for k, t, i in data:
        groups.setdefault(k, []).append((t, i))
    for k, members in groups.items():
        for n, (_, i) in enumerate(sorted(members), start=1):
            expected[i] = n
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_grouped_previous_values_match_lag(spark, partitions):
    from martforge.operators.keys import previous_values
    rnd = random.Random(9)
    data = [("hot" if i % 2 else (None if i % 11 == 0 else f"g{i % 5}"), rnd.randrange(300), i) for i in range(600)]
    df = spark.createDataFrame(data, "g string, v int, i int")
    got = sorted((r.g or "", r.v, r.previous_v if r.previous_v is not None else -1)
                 for r in previous_values(df, "v", ["v"], partitions, keys=["g"]).collect())
    expected = []
    groups = {}
    for g, v, _ in data:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        expected += [(g or "", v, p) for v, p in zip(vs, [-1] + vs[:-1])]
    assert got == sorted(expected)
