"""Joins of the order tables: translations, order lines, customer orders, master.

All are single-key equi-joins.  Spark picks the algorithm: a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast (planning), adaptive execution re-checks the runtime size and
splits skewed partitions.  The wide table deals the lines of a seller or product
with a large share of them over several tasks.  No broadcast is forced on a table
that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import (
    BUYERS, CATEGORY_NAMES, ORDER_LINES, ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, SELLERS, SHOP_ORDERS,
)
from .hot_keys import hot_keys, spread_join

ORDER_COLS = SHOP_ORDERS.fieldNames()
LINE_COLS = ORDER_LINES.fieldNames()
PAYMENT_COLS = ORDER_PAYMENTS.fieldNames()
BUYER_COLS = BUYERS.fieldNames()
PRODUCT_COLS = PRODUCTS.fieldNames()
SELLER_COLS = SELLERS.fieldNames()
REVIEW_COLS = ORDER_REVIEWS.fieldNames()
PRODUCT_MEASURES = PRODUCT_COLS[2:]


def _others(cols, key):
    return [c for c in cols if c != key]


def translate_categories(products: DataFrame, categories: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Full outer match of products to translations on the exact category text.

    One row per product with its English name (``unknown`` when there is no
    translation, including null categories) and one row per translation no
    product uses, with null product columns.  ``product_category_name`` is
    replaced by the English name.

    Planned as a left join plus the unused translations (an anti join
    against the products' distinct categories), so the product table is
    never shuffled for a full outer join.
    """
    english = "product_category_name_english"
    matched = products.join(categories, "product_category_name", "left")
    used = products.select("product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    unused = categories.join(used, "product_category_name", "left_anti")
    unused = unused.select(
        F.lit(None).cast("string").alias("product_id"),
        "product_category_name",
        *[F.lit(None).cast("double").alias(c) for c in PRODUCT_MEASURES],
        english,
    )
    both = matched.select("product_id", "product_category_name", *PRODUCT_MEASURES, english).unionByName(unused)
    name = F.coalesce(F.col(english), F.lit(unknown))
    return both.select("product_id", name.alias("product_category_name"), *PRODUCT_MEASURES, name.alias(english))


def translate_categories_for_lines(products: DataFrame, categories: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Translated product rows only (what an inner join on ``product_id`` can match)."""
    english = "product_category_name_english"
    matched = products.join(categories, "product_category_name", "left")
    name = F.coalesce(F.col(english), F.lit(unknown))
    return matched.select("product_id", name.alias("product_category_name"), *PRODUCT_MEASURES, name.alias(english))


def orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner match of order rows to line rows on ``order_id``; repeats multiply."""
    return orders.join(lines, "order_id", "inner").select(*ORDER_COLS, *_others(LINE_COLS, "order_id"))


def lines_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner match of line rows to product rows on ``product_id``."""
    return lines.join(products, "product_id", "inner").select(*LINE_COLS, *_others(PRODUCT_COLS, "product_id"))


def customer_orders(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Order lines with their order and buyer: orders ⋈ lines ⋈ buyers.

    Orders meet their buyer first, at order grain, so the larger line table
    is shuffled once, on ``order_id``.
    """
    order_buyers = orders.join(buyers, "customer_id", "inner")
    return (order_buyers.join(lines, "order_id", "inner")
            .select(*ORDER_COLS, *_others(LINE_COLS, "order_id"), *_others(BUYER_COLS, "customer_id")))


def build_master(orders: DataFrame, lines: DataFrame, payments: DataFrame, buyers: DataFrame,
                 products: DataFrame, sellers: DataFrame, reviews: DataFrame,
                 all_lines: DataFrame | None = None) -> DataFrame:
    """The seven-table wide table with its row fan-out.

    orders ⋈ lines ⋈ payments ⋈ buyers ⋈ products ⋈ sellers ⟕ reviews, every
    match multiplying rows.  Inner joins commute, so the plan joins orders to
    buyers at order grain and lines to products and sellers at line grain,
    then meets payments and reviews on ``order_id``: the three ``order_id``
    joins share one hash partitioning and the fanned-out rows are never
    shuffled again.  Products may carry an English name column; it is kept.
    Hot products and sellers are counted in ``all_lines``, by default ``lines``;
    give the uncleaned table if ``lines`` is costly to compute.
    """
    product_cols = _others(products.columns, "product_id")
    order_buyers = orders.join(buyers, "customer_id", "inner")
    hot = hot_keys(lines if all_lines is None else all_lines, "product_id", "seller_id")
    line_detail = spread_join(spread_join(lines, products, "product_id", hot["product_id"]), sellers, "seller_id", hot["seller_id"])
    joined = (order_buyers.join(line_detail, "order_id", "inner")
              .join(payments, "order_id", "inner")
              .join(reviews, "order_id", "left"))
    return joined.select(
        *ORDER_COLS,
        *_others(LINE_COLS, "order_id"),
        *_others(PAYMENT_COLS, "order_id"),
        *_others(BUYER_COLS, "customer_id"),
        *product_cols,
        *_others(SELLER_COLS, "seller_id"),
        *_others(REVIEW_COLS, "order_id"),
    )


def attach_person_key(df: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` from buyers when the frame lacks it."""
    if "customer_unique_id" in df.columns:
        return df
    return df.join(buyers.select("customer_id", "customer_unique_id"), "customer_id", "left")


def attach_churn_label(master: DataFrame, persons: DataFrame) -> DataFrame:
    """Per row: 1 if the person's segment is ``Churned``, 0 for another segment, null if unknown."""
    seg = persons.select("customer_unique_id", "segment")
    return (master.join(seg, "customer_unique_id", "left")
            .withColumn("churn", F.when(F.col("segment").isNull(), F.lit(None))
                        .when(F.col("segment") == "Churned", 1).otherwise(0).cast("int"))
            .drop("segment"))


__all__ = [
    "translate_categories", "translate_categories_for_lines", "orders_with_lines", "lines_with_products",
    "customer_orders", "build_master", "attach_person_key", "attach_churn_label", "CATEGORY_NAMES",
]


def align_on_key(frames: list[DataFrame], key: str) -> DataFrame:
    """Place keyed results side by side: a full outer join of all frames on ``key``.

    A key missing from a frame gets nulls in that frame's columns.  When the
    frames come from the same rows, one aggregate with several measures is
    cheaper than aligning separate results.
    """
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, key, "full")
    return out
