"""Products bought together, and what to suggest to a person from them.

Pairs are formed within orders.  The products of a large order are dealt into
parts, and each pair of parts meets in a group of its own, so no order fills
a task.  Strengths are summed before the shuffle, and only a product's best
partners go on, so a product that stands in very many orders costs little more
than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_PRODUCTS = 256


def _best(rows: DataFrame, group: str, score: str, keep: int) -> DataFrame:
    """The ``keep`` rows of each group with the highest score, ties to the smaller product, with their rank."""
    order = Window.partitionBy(group).orderBy(F.desc(score), "product_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def product_partners(bought: DataFrame, keep: int = 5) -> DataFrame:
    """``partner_of, product_id, strength``: the products that share the most orders with each product.

    ``bought`` has one row per line; repeated rows and quantities change nothing.
    """
    baskets = bought.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / PART_PRODUCTS).cast("int").alias("parts"), F.count("*").alias("size"))
    dealt = baskets.join(sizes.where("size > 1"), "order_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    ones = dealt.select("order_id", F.col("product_id").alias("partner_of"), F.col("part").alias("one"), every("parts").alias("other"))
    others = dealt.select("order_id", "product_id", every("parts").alias("one"), F.col("part").alias("other"))
    pairs = ones.join(others, ["order_id", "one", "other"]).where("partner_of <> product_id")
    return _best(pairs.groupBy("partner_of", "product_id").agg(F.count("*").alias("strength")), "partner_of", "strength", keep).drop("rank")


def suggest_products(bought: DataFrame, person: str = "customer_unique_id", partners: int = 5, suggestions: int = 5) -> DataFrame:
    """Each person's best products that others bought together with the person's own.

    A product's score is the sum of its strengths with those of the person's
    products whose best partners it is among.  Products that the person has
    bought are left out; persons without any suggestion are absent.
    """
    owned = bought.select(person, F.col("product_id").alias("owned")).where(F.col(person).isNotNull()).distinct()
    near = product_partners(bought, partners)
    scored = owned.join(near, owned["owned"] == near["partner_of"]).groupBy(person, "product_id").agg(F.sum("strength").alias("score"))
    new = scored.join(owned.withColumnRenamed("owned", "product_id"), [person, "product_id"], "left_anti")
    return _best(new, person, "score", suggestions).select(person, F.col("rank").alias("suggestion_rank"), "product_id", "score")
