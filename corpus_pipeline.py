"""From raw documents to packed training sequences, in five stages.

Every stage works on what the one before it kept; the result of each is
written before the next one starts.  Input and output of all stages but the last
have the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import decontamination, near_duplicates, packing, personal_data, quality
from martforge.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the rows of ``labels``, scores below its threshold."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, "_score").filter(F.col("_score") >= quality.THRESHOLD).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return near_duplicates.drop_near_duplicates(docs, width=5, percent=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` text.

    Shorter texts, such as "yes" or "42", occur anywhere and drop nothing.
    """
    benchmark = decontamination.full_width(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.decontaminate(docs, benchmark)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the text and bring ``n_chars`` up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return packing.pack_sequences(docs, packing.default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
