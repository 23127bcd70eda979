"""Filter effects against a plain walk through every order, on made-up texts."""

import itertools
import re

import pytest

from martforge.llm import filter_audit

GOOD = " ".join(f"w{i}" for i in range(60))
TEXTS = [GOOD, GOOD, "few words", GOOD + " " + GOOD, GOOD + " $", "LOUD " * 60, "few words", "", None, " \n\t", "É" * 30 + " A", "few #tags",
         GOOD + " " + GOOD, " ".join(f"V{i}" for i in range(49)), " ".join(f"V{i}" for i in range(50)), "x" * 200_000 + " A" * 3]


def corpus():
    rows = [(i, t, ["a", "b", None, ""][i % 4], "clash") for i, t in enumerate(TEXTS * 3)]
    return [*rows, rows[4], rows[4], (None, GOOD, "a", "clash"), (None, "new text", "b", "clash")]


LABELS = [(0, 1, 0, "x"), (1, 1, 1, "x"), (2, 0, 1, "x"), (2, 1, None, "x"), (5, None, None, "x"), (None, 1, 1, "x"), (20, 1, 1, "x")]


def walk(rows):
    """Results of running the filters one after another, for every part and order."""
    good = {i for i, q, _, _ in LABELS if q == 1 and i is not None}
    toxic = {i for i, _, t, _ in LABELS if t == 1 and i is not None}
    first = {}
    for i, text, _, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, part, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and first[text] < i}
        parts.setdefault(part or "", []).append((i, {name for name, failed in fails.items() if failed}))
    out = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                redundant = sum(name in d[1] for d in gone)
                left, gone = [d for d in left if name not in d[1]], gone + removed
                shapley[name] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, sum(d[1] == {name} for d in docs),
                                          sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed)]
        for (at, order, step), values in out.items():
            if at == part:
                values.append(shapley[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def test_effects_equal_a_run_of_every_order(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string, part string").repartition(5)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int, text string")
    found = filter_audit.order_effects(filter_audit.count_failures(docs, labels))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = found.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == walk(corpus())
    assert len(rows) == 3 * 120 * 5  # sources a, b and none


def test_tables_without_rows(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_effects(filter_audit.count_failures(docs.limit(0), labels)).count() == 0
    assert {r.good_lost for r in filter_audit.order_effects(filter_audit.count_failures(docs, labels)).collect()} == {0}


@pytest.mark.parametrize("filters", [1, 2, 3, 4])
def test_shares_are_mean_effects_over_all_orders(filters):
    weights = filter_audit.share_weights(filters)
    removed = [0, *(7 * s * s % 101 for s in range(1, 1 << filters))]  # any numbers will do
    for own in range(filters):
        total = 0
        for order in itertools.permutations(range(filters)):
            before = sum(1 << f for f in order[:order.index(own)])
            total += removed[before | 1 << own] - removed[before]
        assert total == sum(int(w) * r for w, r in zip(weights[own], removed, strict=True))


def test_registered_report_covers_every_source(spark, small_dir):
    rows = filter_audit.source_filter_effects(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    assert len(rows) == 600 * len(sizes)
    first = [r for r in rows if r.step == 1]
    assert all(r.kept + r.removed == sizes[r.part] and r.redundant == 0 for r in first)
