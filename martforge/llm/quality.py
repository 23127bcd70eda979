"""Quality classifier: logistic regression over hashed word n-grams.

Texts are cut into words and punctuation marks.  Features are single words and
pairs, and pairs and triples of word shapes (letter case, digits, marks, a word
repeated), hashed to a fixed number of weights and taken as shares of the text,
so long and short texts compare.  The model is fitted on a bounded sample of
labelled rows by follow-the-regularised-leader updates, which leave most
weights at zero; a score is one sparse dot product per text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common

#: log2 of the number of weights.
WEIGHT_BITS = 20
#: Labelled rows the model is fitted on at most, those of smallest id hash.
TRAINING_ROWS = 4000
#: Score from which a text counts as good.
THRESHOLD = 0.3

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint64(0x51ED270B9F652295)
_SALTS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def _shape(token: str) -> str:
    """A word's class: number, mark, capitals, capitalised, lower case or mixed; marks stand for themselves."""
    if token.isdigit():
        return "9"
    if not (token[0].isalnum() or token[0] == "_"):
        return token[:3]
    if token.isupper():
        return "AA" if len(token) > 1 else "A"
    return "Aa" if token[0].isupper() and token[1:].islower() else "a" if token.islower() else "aA"


class _Tokens(common.Memo):
    """Token -> 32 bits of its lower-cased hash above 32 bits of its shape's."""

    def __missing__(self, token: str) -> int:
        if len(self) >= common.WORD_MEMO:
            self.clear()
        self[token] = value = xxhash.xxh32_intdigest(token.lower()) << 32 | xxhash.xxh32_intdigest(_shape(token))
        return value


_tokens = _Tokens()


def feature_indexes(text: str) -> np.ndarray:
    """Weight numbers of all n-grams of a text, with repeats."""
    found = _TOKEN.findall(text)
    codes = np.fromiter(map(_tokens.use().__getitem__, found), np.uint64, len(found))
    words, shapes = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    for back in (1, 2):
        shapes[back:][words[back:] == words[:-back]] = _REPEAT
    one, two, three, four = map(np.uint64, _SALTS)
    grams = [words * one, (words[:-1] * one + words[1:]) * two, (shapes[:-1] * two + shapes[1:]) * three,
             ((shapes[:-2] * two + shapes[1:-1]) * three + shapes[2:]) * four]
    mixed = np.concatenate(grams)
    mixed ^= mixed >> np.uint64(31)
    mixed *= two
    return (mixed >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability, 0 to 1, that a text is good."""
        features = feature_indexes(text)
        total = self.bias + (SCALE * float(self.weights[features].mean()) if len(features) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


#: Feature values are shares of a text times this.
SCALE = 30.0


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> QualityModel:
    """Follow-the-regularised-leader over (feature numbers, values, label) in the given order.

    The bias is a feature of its own without penalty.
    """
    size = 1 << WEIGHT_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def current(at: np.ndarray) -> np.ndarray:
        weights = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        weights[np.abs(z[at]) <= l1] = 0
        return weights

    def bias() -> float:
        return -z[size] / ((beta + np.sqrt(n[size])) / alpha)

    for _ in range(epochs):
        for at, values, label in examples:
            weights, offset = current(at), bias()
            error = 1 / (1 + np.exp(-np.clip(offset + values @ weights, -30, 30))) - label
            for where, slope, old in ((at, error * values, weights), (np.array([size]), np.array([error]), offset)):
                step = (np.sqrt(n[where] + slope * slope) - np.sqrt(n[where])) / alpha
                z[where] += slope - step * old
                n[where] += slope * slope
    return QualityModel(current(np.arange(size)).astype(np.float32), float(bias()))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` rows of ``labels`` (``doc_id, quality``) with a text in ``docs`` (``doc_id, text``).

    Rows without id or label teach nothing; of several labels for one document the mean decides, and of
    several texts with one id the one of smallest hash is taken.
    Without any usable row every text scores 0.5.
    """
    common.require(docs, "doc_id", "text")
    common.require(labels, "doc_id", "quality")
    sample = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
                    .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def compute(batches):
        first = {}  # by id: the row of smallest text hash, so a task gives one row an id at most
        for batch in common.groups(batches):
            for doc_id, label, text in zip(batch["doc_id"].cast(pa.string()).to_pylist(), batch["quality"].to_pylist(),
                                           batch["text"].to_pylist(), strict=True):
                digest = xxhash.xxh3_128_digest(text or "")
                if doc_id in first and first[doc_id]["digest"] <= digest:
                    continue
                features = feature_indexes(text or "")
                distinct, count = np.unique(features, return_counts=True)
                first[doc_id] = {"doc_id": doc_id, "digest": digest, "quality": label, "at": distinct.astype(np.int32).tobytes(),
                                 "counts": np.minimum(count, 65535).astype(np.uint16).tobytes(), "total": len(features)}
        kind = pa.schema([("doc_id", pa.string()), ("digest", pa.binary()), ("quality", pa.int32()), ("at", pa.binary()),
                          ("counts", pa.binary()), ("total", pa.int64())])
        rows = [*first.values()]
        for start in range(0, len(rows), 500):
            yield pa.RecordBatch.from_pylist(rows[start:start + 500], kind)

    columns = "doc_id string, digest binary, quality int, at binary, counts binary, total long"
    row = F.min_by(F.struct("quality", "at", "counts", "total"), "digest").alias("row")
    found = chosen.mapInArrow(compute, columns).groupBy("doc_id").agg(row).select("doc_id", "row.*").collect()
    found.sort(key=lambda r: (xxhash.xxh64_intdigest(r.doc_id), r.at))
    return fit([(np.frombuffer(r.at, np.int32), np.frombuffer(r.counts, np.uint16) * (SCALE / max(r.total, 1)), r.quality)
                for r in found])


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add ``column`` (0 to 1, higher: better) from each row's whole ``text``.

    Null and empty texts get the model's prior.  A column already so named is replaced; all other
    columns and repeated rows stay.
    """
    common.require(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.score(t or "") for t in batch["text"].to_pylist()], pa.float64())]

    return common.add_columns(docs, compute, [T.StructField(column, T.DoubleType())])


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, from which no label is learnt; a missing id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model that saw no label of the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
