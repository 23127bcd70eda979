"""Predict a product's missing category from its name.

A Spark ML pipeline is trained on catalogue rows that carry a category:
lower-cased letter-only tokens of the whole name, hashed term counts weighted by inverse document
frequency, and a multinomial logistic regression.  Words shared by every
category (adjectives such as Eco or Pro) get little weight, so the product
type word decides.  Training and prediction run on executors; names never
seen in training still get the most likely category.  A fixed hash rule on
the SKU holds out a fifth of the labelled rows to measure agreement.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 12
HELD_OUT_BUCKETS = 5


def held_out(sku: str | Column) -> Column:
    """True for the fifth of SKUs chosen by a fixed hash rule."""
    c = F.col(sku) if isinstance(sku, str) else sku
    return F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(HELD_OUT_BUCKETS)) == 0


def _name(col: str = "product_name") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def _labelled(products: DataFrame) -> DataFrame:
    return (products.select("client_id", "sku", _name().alias("name"), F.trim("category").alias("category"))
                    .filter(F.col("category").isNotNull() & (F.col("category") != "")))


def fit_category_model(labelled: DataFrame) -> PipelineModel:
    """Fit the name-to-category pipeline on rows with ``name`` and ``category``."""
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="name", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=0.01, maxIter=50)
    model = Pipeline(stages=[indexer, tokens, tf, idf, lr]).fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction",
                                                              outputCol="predicted_category",
                                                              labels=labels)])


def predict_missing_categories(stg_products: DataFrame) -> DataFrame:
    """One row per staged product without a category, with ``predicted_category``."""
    model = fit_category_model(_labelled(stg_products))
    missing = (stg_products.filter(F.col("category").isNull() | (F.trim("category") == ""))
                           .select("client_id", "sku", _name().alias("name"), F.lit("").alias("category")))
    return model.transform(missing).select("client_id", "sku", "predicted_category")


def held_out_agreement(stg_products: DataFrame) -> DataFrame:
    """Train on four fifths of the labelled rows and report agreement on the rest.

    Columns: ``n_train``, ``n_held_out``, ``n_agree`` and ``agreement``.
    """
    labelled = _labelled(stg_products)
    train = labelled.filter(~held_out("sku"))
    test = labelled.filter(held_out("sku"))
    model = fit_category_model(train)
    scored = model.transform(test)
    return (scored.agg(F.count(F.lit(1)).alias("n_held_out"),
                       F.count_if(F.col("predicted_category") == F.col("category")).alias("n_agree"))
                  .withColumn("n_train", F.lit(train.count()))
                  .withColumn("agreement", F.try_divide(F.col("n_agree").cast("double"),
                                                        F.col("n_held_out").cast("double")))
                  .select("n_train", "n_held_out", "n_agree", "agreement"))
