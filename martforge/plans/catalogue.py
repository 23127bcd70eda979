"""Products across clients and over time: matching names, master products, prices at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.functions.columns import safe_subtract
from martforge.operators.graph import connected_components
from martforge.operators.similarity import matching_word_sets, words_of
from martforge.plans.staging import ORDER_KEY
from martforge.session import stored

#: Share of common words from which two product names count as the same product.
MIN_SIMILARITY = 0.7


def _named(stg_products: DataFrame) -> DataFrame:
    """Staged products with a SKU, and the words of their names."""
    return stg_products.filter(F.col("sku").isNotNull()).withColumn("words", words_of("product_name"))


def match_products(stg_products: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of a client A and a client C product with similar names, whatever the order of the words."""
    products = stored(_named(stg_products).select("client_id", "sku", "words"), "named-products")
    a, c = (products.filter(F.col("client_id") == client) for client in "AC")
    found = stored(matching_word_sets(a, c, min_similarity), "matching-names")
    return (found.join(a.select(F.col("words").alias("left_words"), F.col("sku").alias("sku_a")), "left_words")
                 .join(c.select(F.col("words").alias("right_words"), F.col("sku").alias("sku_c")), "right_words")
                 .select("sku_a", "sku_c", "similarity"))


def product_master(stg_products: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every product with the master product that it belongs to; chains of matching names share one.

    Names are grouped rather than products, so a name that many products carry
    is linked once.  A product whose name matches none is its own master.
    """
    products = stored(_named(stg_products).select("client_id", "sku", "product_name", "category", "words"), "named-products")
    a, c = (products.filter(F.col("client_id") == client) for client in "AC")
    found = matching_word_sets(a, c, min_similarity)
    # A match links the client A name with the client C name; both carry the former as their shared value.
    link = F.concat_ws(" ", "left_words")
    ends = F.array(F.concat(F.lit("A "), link), F.concat(F.lit("C "), F.concat_ws(" ", "right_words")))
    groups = connected_components(found.select(F.explode(ends).alias("name"), link.alias("link")), [], "name", "link")
    name = F.concat_ws(" ", "client_id", F.concat_ws(" ", "words"))
    own = F.concat_ws(" ", F.lit("="), "client_id", "sku")
    members = stored(products.withColumn("name", name).join(groups, "name", "left")
                             .withColumn("master", F.coalesce("label", own)), "master-members")
    place = F.struct("client_id", "sku")
    masters = members.groupBy("master").agg(
        F.min(place).alias("first"),
        F.min_by("product_name", F.when(F.col("product_name").isNotNull(), place)).alias("master_name"),
        F.min_by("category", F.when(F.col("category").isNotNull(), place)).alias("master_category"),
        F.count(F.lit(1)).alias("member_count"))
    return members.join(masters, "master").select(
        "client_id", "sku", F.col("first.client_id").alias("master_client_id"), F.col("first.sku").alias("master_sku"),
        "master_name", "master_category", "member_count")


def price_deviation(lines: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """What was billed per product against the catalogue prices in force on the orders' days.

    ``lines`` and ``orders`` are staged and carry the order key, ``versions`` is the
    product history.  Lines are added up per product and day before they meet
    the versions, so a best-seller brings one row a day.
    """
    days = orders.select("client_id", ORDER_KEY, C.parse_iso_date("order_date").alias("day"))
    known = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    daily = (lines.filter(~C.is_blank("sku")).join(days, ["client_id", ORDER_KEY])
                  .groupBy("client_id", "sku", "day")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(known).alias("n_known"),
                       F.sum(F.when(known, F.col("quantity"))).alias("quantity"),
                       F.sum(F.col("quantity").cast("decimal(20,0)") * F.abs("unit_price")).alias("billed")))
    prices = versions.select("client_id", "sku", F.to_date("valid_from").alias("since"), F.to_date("valid_to").alias("until"),
                             C.parse_decimal("unit_price", 12, 2).alias("list_price"))
    in_force = (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    met = daily.alias("d").join(prices.alias("p"), (F.col("d.client_id") == F.col("p.client_id"))
                                & (F.col("d.sku") == F.col("p.sku")) & in_force, "left")
    priced = F.coalesce(F.col("list_price") > 0, F.lit(False))
    n_priced = F.sum(F.when(priced, F.col("n_known")).otherwise(0))
    totals = met.groupBy("d.client_id", "d.sku").agg(
        n_priced.alias("priced_lines"), (F.sum("n") - n_priced).alias("unpriced_lines"),
        *[F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast("decimal(38,2)").alias(name)
          for name, value in (("billed", F.col("billed")), ("list_value", F.col("quantity").cast("decimal(25,0)") * F.col("list_price")))])
    return totals.withColumn("deviation", safe_subtract(["billed", "list_value"]).cast("decimal(38,2)"))
