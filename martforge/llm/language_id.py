"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of other characters than letters and their
marks becomes one blank, so the model sees words and their edges.  Sequences of
one to four characters are hashed to a fixed number of buckets.  Counts per
language and bucket are taken on the executors; the matrix of log-probabilities
is small and broadcast, and a text's score for a language is the sum of one
matrix row over the text's buckets.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common

#: log2 of the number of n-gram buckets.
BUCKET_BITS = 16
#: Longest character sequence counted.
LONGEST = 4
#: About how many rows of each language are learnt from; ids are chosen by their hash.
ROWS_PER_LANGUAGE = 2000
#: Languages told apart at most, the most frequent ones; each takes 256 kB of the model.
LANGUAGES = 256
#: Added to every count, so that an n-gram new to a language costs a finite amount.
SMOOTHING = 0.5
#: Characters hashed at once; a longer text is worked through in pieces that overlap.
PIECE = 1 << 18
#: Answer for texts without letters.
UNDETERMINED = "und"

_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER, _MARK = 1, 2


@functools.cache
def _character_kinds() -> np.ndarray:
    """For each code point: a letter, a mark that belongs to a letter, or neither."""
    kinds = {"L": _LETTER, "M": _MARK}
    return np.fromiter((kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)),
                       np.uint8, sys.maxunicode + 1)


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased words of a text with one blank around each; empty if there is no letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    kinds = _character_kinds()[points]
    if not (kinds == _LETTER).any():
        return np.empty(0, np.uint32)
    inside = kinds > 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # the first character after a word stands for the whole gap
    keep[0] = True
    return np.where(inside, points, np.uint32(32))[keep]


def buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, in arrays of bounded size."""
    for start in range(0, len(points), PIECE):
        piece = points[start:start + PIECE + LONGEST - 1]
        own = min(PIECE, len(piece))
        codes = np.zeros(own, np.uint32)
        for length in range(1, LONGEST + 1):
            count = max(0, min(own, len(piece) - length + 1))
            codes = (codes[:count] + piece[length - 1:length - 1 + count]) * _MULTIPLIER
            codes ^= codes >> np.uint32(15)
            yield (codes * _MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    #: One row per language, one column per bucket.
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability under the model."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = np.tile(self.prior, (len(texts), 1))
        known = np.zeros(len(texts), bool)
        waiting, ends, owners = [], [0], []

        def add() -> None:
            at = np.concatenate(waiting)
            for column, row in enumerate(self.log_probability):
                np.add.at(scores[:, column], owners, np.add.reduceat(row[at], ends[:-1], dtype=np.float64))

        for number, text in enumerate(texts):
            points = letters(text or "")
            known[number] = len(points) > 0
            for part in buckets(points):
                if len(part):
                    waiting.append(part)
                    owners.append(number)
                    ends.append(ends[-1] + len(part))
                if ends[-1] >= PIECE:
                    add()
                    waiting, ends, owners = [], [0], []
        if waiting:
            add()
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(known, share, 0.0)


def train(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE, languages: int = LANGUAGES) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs`` (``doc_id, text, lang``).

    Rows without text or language teach nothing.  Of a language with more than ``rows`` rows, about
    that many are read, chosen by a hash of their id; ids that repeat are chosen together.  A language
    whose texts hold no letter is known by its frequency alone.
    """
    common.require(docs, "doc_id", "text", "lang")
    usable = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).filter("text is not null and lang is not null")
    known = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    names = sorted(r["lang"] for r in known)
    size = {r["lang"]: r["count"] for r in known}
    place = {name: at for at, name in enumerate(names)}
    if not names:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << BUCKET_BITS), np.float32))
    shares = docs.sparkSession.createDataFrame([(n, rows / size[n]) for n in names], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = usable.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), place[name]), pa.int32()),
                                                  pa.array(at, pa.int32()), pa.array(total[at])],
                                                 names=["language", "bucket", "n"])
            totals.clear()

        for batch in common.groups(batches):
            for name, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if name not in totals and len(totals) >= 64:
                    yield from flush()
                total = totals.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                for part in buckets(letters(text)):
                    total += np.bincount(part, minlength=1 << BUCKET_BITS)
        yield from flush()

    found = (chosen.mapInArrow(count, "language int, bucket int, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((len(names), 1 << BUCKET_BITS), SMOOTHING)
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    frequency = np.array([size[n] for n in names], np.float64)
    return LanguageModel(names, np.log(frequency / frequency.sum()),
                         np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each row's whole ``text``.

    Texts that are null or hold no letter get ``und`` and 0.  Columns already so named are replaced;
    all other columns and repeated rows stay.
    """
    common.require(docs, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores = shared.value.predict(batch["text"].to_pylist())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return common.add_columns(docs, compute, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def held_out(doc_id: Column) -> Column:
    """A third of all ids, from which nothing is learnt; a missing id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that saw nothing of the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
