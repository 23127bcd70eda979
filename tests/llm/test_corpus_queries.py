"""The queries on whole tables: columns, digests and held-out flags on small odd tables, and on empty ones.

Texts, addresses and numbers are made up for the tests.
"""

import hashlib
import zlib

import pytest

import corpus_pipeline
from martforge.llm import (decontamination, filter_audit, html_text, language_id, license_scan, near_duplicates, packing, personal_data,
                           quality, substring_dedup, token_counts, vector_codes, vector_search)

TEST_ITEM = "Which river runs through the old town of the northern province today"
TEXTS = [*(f"the sun and the sea number {i} are there for all who wait by the shore" for i in range(8)),
         f"We read: {TEST_ITEM.lower()}! And more.", "Write to a.b@example.com or 10.0.0.7 now", None, "", " \n ", "word " * 3000,
         "the sun and the sea number 1 are there for all who wait by the shore"]
SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
           "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string",
           "embeddings": "vec_id long, embedding array<float>, label int"}
QUERIES = {
    quality.document_quality: "doc_id held_out score predicted", license_scan.document_licenses: "doc_id n_blocks license_names licenses",
    html_text.page_texts: "page_id url text n_chars", token_counts.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    substring_dedup.documents_without_repeats: "doc_id n_words n_removed kept_sha256",
    decontamination.document_leaks: "doc_id n_words n_hit n_items items_sha256 contaminated",
    packing.packed_documents: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    personal_data.document_personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    vector_search.nearest_vectors: "query_id rank vec_id score", near_duplicates.document_components: "doc_id n_shingles component_id",
    language_id.document_languages: "doc_id held_out lang_pred score",
    filter_audit.source_filter_effects: "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley",
    vector_codes.embedding_codes: "vec_id code error label_error codebooks_sha256"}


def write(spark, root, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("odd"), {
        "documents": [(i, t, "en" if i % 3 else None, "web" if i % 2 else None, len(t or "")) for i, t in enumerate(TEXTS)],
        "labels": [(i, i % 2, None) for i in range(8)] + [(2, None, 1)], "benchmark": [(7, TEST_ITEM), (8, None), (9, "")],
        "pages": [(1, "u", "<p>Yes.</p>"), (2, None, None)],
        "embeddings": [(i, [i % 7 / 8] * 16, None) for i in range(120)] + [(500, None, 1), (501, [float("nan")] * 16, 1)]})


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_columns_and_rows(spark, root, empty, query):
    found = query(spark, root)
    assert found.columns[:len(QUERIES[query].split())] == QUERIES[query].split()
    rows = found.collect()
    if found.columns[0] == "doc_id":
        assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    if "held_out" in found.columns:
        folds, rest = (5, 0) if query is quality.document_quality else (3, 1)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == rest) and 0 <= r.score <= 1 for r in rows)
    assert query(spark, empty).count() == 0


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark, root):
    leaks = {r.doc_id: r for r in decontamination.document_leaks(spark, root).collect()}
    assert (leaks[8].n_hit, leaks[8].n_items, leaks[8].items_sha256) == (12, 1, sha256("7")) and leaks[0].items_sha256 == sha256("")
    private = {r.doc_id: r for r in personal_data.document_personal_data(spark, root).collect()}
    assert (private[9].spans, private[9].base_sha256) == ("email:9:24,ip:28:36", sha256("email:9:24,ip:28:36"))
    assert private[10].spans == "" and private[10].base_sha256 == sha256("")
    kept = {r.doc_id: r for r in substring_dedup.documents_without_repeats(spark, root).collect()}
    assert (kept[14].n_removed, kept[14].kept_sha256) == (16, sha256("")) and kept[1].n_removed == 0


def test_the_pipeline_packs_what_its_stages_keep(spark, root, empty):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    assert packed and 8 not in packed and not {1, 14} <= packed
    assert corpus_pipeline.run(spark, empty).count() == 0
