"""Personal data: patterns against plain regular expressions, and what the trained tagger adds.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import pytest

from martforge.llm import personal_data as pd

WORDS = "please write or call me at the office before noon the server with card was seen".split()
PATTERNS = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn_number(draw):
    digits = [draw.randrange(10) for _ in range(15)]
    total = sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits))
    return "".join(map(str, digits)) + str(-total % 10)


def person(draw, kind):
    return [lambda: f"{draw.choice(WORDS)}.{draw.randrange(99)}@mail{draw.randrange(9)}.example.com",
            lambda: ".".join(str(draw.randrange(256)) for _ in range(4)), lambda: luhn_number(draw),
            lambda: f"+1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)}"][kind]()


def sentence(draw, *parts):
    return " ".join([*draw.choices(WORDS, k=6), *parts, *draw.choices(WORDS, k=6)])


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_plain_regular_expressions():
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choices(["a", "@", ".", "b-", "7", "12", "+1", " ", "(", ")", "0000", "é", "@x.yz", "4539148803436467"], k=draw.randrange(12)))
        assert pd.pattern_spans(text) == expected(text), text


@pytest.fixture(scope="module")
def tagger(spark):
    draw = random.Random(1)
    rows = [(sentence(draw, person(draw, i % 4)),) for i in range(500)]
    return pd.train_tagger(spark.createDataFrame([*rows, (None,), ("",)], "text string"))


def test_other_ways_of_writing_are_found_in_new_texts(tagger):
    draw, found, wanted = random.Random(2), 0, 0
    for i in range(400):
        new = draw.choice(pd.other_forms(i % 4, person(draw, i % 4)))
        text = sentence(draw, new)
        at = text.index(new)
        spans = pd.added_spans([text], [pd.pattern_spans(text)], tagger)[0] + pd.pattern_spans(text)
        wanted += 1
        found += (i % 4, at, at + len(new)) in spans
    assert found / wanted > 0.75


def test_numbers_that_run_together_are_told_apart(tagger):
    draw, found = random.Random(3), 0
    for _ in range(50):
        phone, card = person(draw, 3), person(draw, 2)
        text = sentence(draw, phone, card)
        assert not pd.pattern_spans(text)
        found += {text[a:b] for _, a, b in pd.added_spans([text], [[]], tagger)[0]} == {phone, card}
    assert found > 35


def test_dates_and_amounts_are_left_alone(tagger):
    draw = random.Random(6)
    texts = [sentence(draw, draw.choice(pd.decoys(person(draw, 3)))) for _ in range(300)]
    assert sum(map(bool, pd.added_spans(texts, [pd.pattern_spans(t) for t in texts], tagger))) < 15


def test_spans_and_masks_on_a_table(spark, tagger):
    text = "You can write to me at the office a.b@example.com before noon."
    df = spark.createDataFrame([(1, text, "clash"), (1, text, "clash"), (2, None, None), (3, "", "")], "doc_id int, text string, SPANS string")
    found = pd.find_personal_data(df, tagger)
    at = text.index("a.b@")
    assert [[tuple(s) for s in r.base_spans] for r in found.orderBy("doc_id").collect()] == [[("email", at, at + 15)]] * 2 + [[], []]
    assert pd.mask_personal_data(df, tagger).filter("doc_id = 1").first().text == text.replace("a.b@example.com", "[EMAIL]")
    assert pd.find_personal_data(df.limit(0), tagger).count() == 0
    assert pd.train_tagger(df.limit(0)).p.keys() == tagger.p.keys()


def test_time_grows_with_the_length_of_a_text():
    start = time.perf_counter()
    assert pd.pattern_spans("a" * 2000 + "x @" * 700_000) == []
    assert time.perf_counter() - start < 20
