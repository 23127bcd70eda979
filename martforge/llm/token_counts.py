"""Token counts with a digest cache.

Texts are normalised (runs of white space become one blank, which the
vocabularies counted here drop anyway) and digested together with the
vocabulary's version.  A table of digests and counts, kept between runs, is
joined first; only digests it lacks are encoded, each once, and appended.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm import common
from martforge.llm.tokens import token_counter, vocabulary_version
from martforge.session import scratch_folder, stored

CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """Digest of a text whose runs of ASCII white space count as one blank; null counts as empty."""
    even = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "))
    return F.unhex(F.substring(F.sha2(even, 256), 1, 32))


def _encoded(texts: DataFrame, vocabulary: str) -> DataFrame:
    """``digest, n_tokens`` of each row's ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in common.groups(batches):
            counts = np.fromiter(map(counter.count, common.text_bytes(batch["text"])), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts)], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` stored for one vocabulary version; runs that overlapped may have stored a digest twice."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("version") == version)
                 .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    ``vocabulary`` is a ``tokenizers`` file whose tokens never hold white space; ``cache`` a folder,
    new or filled by earlier runs with any vocabulary, to which counts of texts not yet known are
    appended.  A null text is empty and has 0 tokens.  Repeated rows each get their row, null ids
    included; an empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    common.require(docs, "doc_id", "text")
    spark = docs.sparkSession
    version = vocabulary_version(vocabulary)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    keyed = stored(docs.select(
        "doc_id", content_digest(F.col("text")).alias("digest"), F.xxhash64("doc_id", "text").alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "digests")
    # One row stands for each digest that the cache lacks, so that texts travel once and a text
    # with very many copies is a single row by the time its bytes are needed.
    missing = (keyed.groupBy("digest").agg(F.min("row").alias("row"))
                    .join(read_cache(spark, cache, version), "digest", "left_anti"))
    texts = (docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
                 .join(missing, "row").dropDuplicates(["row"]))
    (_encoded(texts, vocabulary).select(F.lit(version).alias("version"), "digest", "n_tokens")
        .write.mode("append").parquet(cache))
    known = stored(read_cache(spark, cache, version), "counts")
    return (keyed.join(known, "digest")
                 .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, marking those that exceed a context of 2048 tokens.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that the environment variable
    TOKENIZER_DIR names, ``cache`` to a new folder.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return count_tokens(docs, vocabulary, cache or scratch_folder(spark, "token-cache"))
