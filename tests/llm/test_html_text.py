"""Article text of pages that say little about their parts."""

import pytest

from martforge.llm.html_text import extract_text, main_text

LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8)) + "</ul>"


@pytest.mark.parametrize("length", [1, 5, 20, 39, 40, 41, 78, 79, 80, 81, 82, 200, 5000])
def test_a_paragraph_beside_links_stays_whatever_its_length(length):
    text = ("word " * length)[:length - 1].strip() + "x."
    assert main_text(f"<html><body><p>{text}</p>{LINKS}</body></html>") == text
    assert main_text(f"<html><body>{LINKS}<p>{text}</p></body></html>") == text


def test_formulas_stay_without_their_source():
    formula = '<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding="application/x-tex">a=2</annotation></semantics></math>'
    assert main_text(f"<article><p>Let {formula} hold.</p></article>") == "Let a=2 hold."


def test_short_notices_still_go():
    page = '<body><div class="cookie-notice">We use cookies.</div><article><p>Yes.</p></article><div class="ad">Buy now.</div><footer>All rights reserved.</footer></body>'
    assert main_text(page) == "Yes."


def test_a_very_long_page_is_kept_whole():
    parts = [f"Sentence number {i} of this page." for i in range(40_000)]
    assert main_text(f"<nav>{LINKS}</nav><article>" + "".join(f"<p>{p}</p>" for p in parts) + "</article>") == "\n\n".join(parts)


def test_pages_without_rows_text_or_content(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<nav><a href='/'>Home</a></nav>", "x"), (3, "<p>Hi.</p>", None)],
                                  "page_id int, html string, TEXT string")
    found = extract_text(pages)
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, ""), (2, ""), (3, ""), (3, "Hi.")]
    assert extract_text(pages.limit(0)).count() == 0
