"""Language identification: held-out accuracy on the sample tables, probabilities against plain sums, odd rows."""

import math
import random
import zlib

import numpy as np

from martforge.llm import language_id

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"


def sentences(seed=3):
    """Made-up texts in three invented languages that differ by their letters' order."""
    draw = random.Random(seed)
    parts = {"aa": ["ba", "bu", "lo"], "bb": ["ab", "ub", "ol"], "cc": ["ща", "жу", "lo"]}
    rows = []
    for i in range(120):
        lang = "aabbcc"[i % 3 * 2:][:2]
        words = ["".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(3, 60))]
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else " ".join(words), lang, "old", "old"))
    return rows


ODD = [(900, None, "aa", "", ""), (901, "", None, "", ""), (902, "12 -- 34 !", "aa", "", ""), (None, "ba bu lo", None, "", ""), (904, "жу", None, "", "")]


def test_languages_of_unseen_texts(spark):
    rows = sentences()
    model = language_id.train(spark.createDataFrame(rows[:60] + ODD, SCHEMA).repartition(4))
    assert model.languages == ["aa", "bb", "cc"]
    df = spark.createDataFrame(rows[60:] + [rows[60]] + ODD, SCHEMA)
    found = language_id.identify(df, model)
    assert sorted(found.columns) == sorted(df.columns)
    found = found.collect()
    assert len(found) == 66
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.doc_id is not None and r.doc_id < 900)
    odd = {r.doc_id: r for r in found if r.doc_id is None or r.doc_id >= 900}
    assert [(odd[i].lang_pred, odd[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert (odd[None].lang_pred, odd[904].lang_pred) == ("aa", "cc")


def test_probabilities_are_those_of_the_counts(spark, monkeypatch):
    rows = sentences()[:9]
    monkeypatch.setattr(language_id, "PIECE", 7)  # texts longer than a piece count the same
    model = language_id.train(spark.createDataFrame(rows, SCHEMA))
    size = 1 << language_id.BUCKET_BITS

    def grams(text):
        points = [ord(c) for c in f" {text.lower()} "]
        for n in range(1, language_id.LONGEST + 1):
            for at in range(len(points) - n + 1):
                yield int(next(b for k, b in enumerate(language_id.buckets(np.array(points[at:at + n], np.uint32))) if k == n - 1)[0])

    counts = {lang: [language_id.SMOOTHING] * size for lang in model.languages}
    for _, text, lang, _, _ in rows:
        for bucket in grams(text):
            counts[lang][bucket] += 1
    text = "lo ba  ub"
    logs = [math.log(1 / 3) + sum(math.log(counts[lang][b] / sum(counts[lang])) for b in grams("lo ba ub")) for lang in model.languages]
    shares = np.exp(np.array(logs) - max(logs))
    names, scores = model.predict([text, None])
    assert names == [model.languages[int(np.argmax(logs))], "und"]
    assert math.isclose(scores[0], shares.max() / shares.sum(), rel_tol=1e-4)


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    model = language_id.train(nothing)
    assert {r.lang_pred for r in language_id.identify(spark.createDataFrame(sentences(), SCHEMA), model).collect()} == {"und"}
    assert language_id.identify(nothing, model).count() == 0


def test_very_long_text():
    model = language_id.LanguageModel(["aa", "bb"], np.log([0.5, 0.5]), np.zeros((2, 1 << language_id.BUCKET_BITS), np.float32))
    model.log_probability[1] -= 1e-3
    assert model.predict(["ab " * 700_000])[0] == ["aa"]


def test_documents_of_the_held_out_third(spark, medium_dir):
    found = language_id.document_languages(spark, medium_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").collect()}
    rows = found.collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    unseen = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert sum(unseen) >= 0.97 * len(unseen) > 0
