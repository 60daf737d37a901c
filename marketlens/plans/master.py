"""Jobs that join the order tables: line pairings, customer orders and the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as ops
from ..operators import joins
from . import prepared


def orders_with_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row paired with every line row of the same order, uncleaned."""
    src = prepared.load(spark, folder, "shop_orders", "order_lines")
    return joins.orders_with_lines(src["shop_orders"], src["order_lines"])


def lines_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every line row paired with its product record; order status is not consulted."""
    src = prepared.load(spark, folder, "order_lines", "products")
    return joins.lines_with_products(src["order_lines"], src["products"])


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approved orders ⋈ fenced lines ⋈ buyers, repeats kept: input of the notebook's metrics."""
    return prepared.customer_order_lines(prepared.load(spark, folder, "shop_orders", "order_lines", "buyers"))


def build_master(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh job's wide analysis table with its row fan-out and order features, kept for reports."""
    return prepared.stored_master(spark, folder)


def build_master_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's wide table: notebook cleaning, untranslated categories."""
    return prepared.master_table_notebook(prepared.load(spark, folder, *prepared.REFRESH_TABLES))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """``position, original_name, normalized_name`` for each column of the notebook master."""
    master = prepared.master_table_notebook(prepared.load(spark, folder, *prepared.REFRESH_TABLES))
    rows = [(i + 1, name, ops.normalized_name(name)) for i, name in enumerate(master.columns)]
    return spark.createDataFrame(rows, "position int, original_name string, normalized_name string")


def table_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders by purchase time, then id, then every other column (nulls first)."""
    orders = prepared.load(spark, folder, "shop_orders")["shop_orders"]
    order = ["order_purchase_timestamp", "order_id"] + [
        c for c in orders.columns if c not in ("order_purchase_timestamp", "order_id")]
    return orders.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
