"""Matching product names, master products, prices at order time, restated months, recovered orders."""

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import pytest

from martforge.operators.similarity import matching_word_sets, words_of
from martforge.plans import catalogue
from martforge.plans.staging import ORDER_KEY, order_key_of_lines, order_key_of_orders
from tests.conftest import rows


def word_set(name):
    return frozenset(w.lower() for w in re.findall(r"[^\W_]+", name or ""))


@pytest.fixture(scope="module")
def products(spark):
    rng = random.Random(5)
    words = ["Steel", "steel", "Tea", "Pot", "Größe", "XL", "2", "red", "Blue", "set", "of", "mini", "max", "pro"]
    data = [(rng.choice("AC"), f"S{i}", "-".join(rng.choices(words, k=rng.randint(1, 7))), rng.choice([None, "Home", "Toys"])) for i in range(240)]
    odd = [("A", "N1", None, "Home"), ("C", "N2", None, None), ("A", "N3", "--", None), ("C", "N4", "", None), ("A", None, "Tea Pot", None)]
    return spark.createDataFrame([*data, *odd], "client_id string, sku string, product_name string, category string")


def brute_force_pairs(products, least):
    known = [(r.client_id, r.sku, word_set(r.product_name)) for r in products.collect() if r.sku]
    pairs = {}
    for (ca, a, x), (cc, c, y) in itertools.product(known, known):
        if (ca, cc) == ("A", "C") and x and y and len(x & y) / len(x | y) >= least:
            pairs[a, c] = len(x & y) / len(x | y)
    return pairs


@pytest.mark.parametrize("least", [0.3, 0.7, 1.0])
def test_matches_equal_all_pairs_compared(products, least):
    found = {(r.sku_a, r.sku_c): r.similarity for r in catalogue.match_products(products, least).collect()}
    assert found == brute_force_pairs(products, least) and found


def test_no_pair_without_words_or_rows(spark, products):
    empty = products.select(words_of("product_name").alias("words")).limit(0)
    assert matching_word_sets(empty, empty, 0.7).count() == 0
    with pytest.raises(ValueError):
        matching_word_sets(empty, empty, 0)


def test_masters_are_the_components_of_matches(products):
    known = {(r.client_id, r.sku): r for r in products.collect() if r.sku}
    master = {p: p for p in known}

    def top(p):
        while master[p] != p:
            p = master[p]
        return p

    for a, c in brute_force_pairs(products, 0.7):
        first, second = sorted([top(("A", a)), top(("C", c))])
        master[second] = first
    members = {}
    for p in sorted(known):
        members.setdefault(top(p), []).append(known[p])
    expected = {}
    for first, group in members.items():
        name = next((r.product_name for r in group if r.product_name is not None), None)
        category = next((r.category for r in group if r.category is not None), None)
        expected |= {(r.client_id, r.sku): (*first, name, category, len(group)) for r in group}
    found = catalogue.product_master(products)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected and found.count() == len(known)


def staged(spark, lines, orders):
    lines = spark.createDataFrame([(c, t, o, s, q, p and Decimal(p), dt.datetime(2025, *at)) for c, t, o, s, q, p, at in lines],
                                  "client_id string, transaction_id string, order_id string, sku string, quantity bigint, "
                                  "unit_price decimal(12,2), _loaded_at timestamp_ntz")
    orders = spark.createDataFrame([(c, o, day, dt.datetime(2025, *at)) for c, o, day, at in orders],
                                   "client_id string, order_id string, order_date string, _loaded_at timestamp_ntz")
    return lines.withColumn(ORDER_KEY, order_key_of_lines()), orders.withColumn(ORDER_KEY, order_key_of_orders())


def test_the_price_of_the_order_day_applies(spark):
    versions = spark.createDataFrame(
        [("A", "S", n, price, start, end) for n, price, start, end in (
            (1, "5.00", dt.datetime(2025, 11, 2, 9), dt.datetime(2025, 11, 5, 8)),
            (2, "6.00", dt.datetime(2025, 11, 5, 8), dt.datetime(2025, 11, 5, 20)),
            (3, "7.00", dt.datetime(2025, 11, 5, 20), dt.datetime(2025, 11, 8)), (4, "free", dt.datetime(2025, 11, 8), None))],
        "client_id string, sku string, version_no bigint, unit_price string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    at = (11, 9)
    lines, orders = staged(spark, [
        ("A", "T1", "O1", "S", 2, "5.50", at), ("A", "T2", "O2", "S", 1, "-7.00", at), ("A", "T3", "O2", "S", None, "7.00", at),
        ("A", "T4", "O3", "S", 1, "9.00", at), ("A", "T5", "O4", "S", 1, "9.00", at), ("A", "T6", "none", "S", 1, "9.00", at),
        ("A", "T7", None, "S", 1, "9.00", at), ("A", "T8", "O1", " ", 1, "9.00", at), ("C", "T9", "O1", "S", 1, "9.00", at)],
        [("A", "O1", "2025-11-02", at), ("A", "O2", "2025-11-05", at), ("A", "O3", "2025-11-01", at), ("A", "O4", "2025-11-09", at),
         ("C", "O1", "2025-11-05", at)])
    assert rows(catalogue.price_deviation(lines, orders, versions)) == [
        ("A", "S", 2, 3, Decimal("18.00"), Decimal("17.00"), Decimal("1.00")),
        ("C", "S", 0, 1, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))]
