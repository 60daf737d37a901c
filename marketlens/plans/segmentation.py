"""Person scoring jobs: RFM segments, churn heuristic, labels and order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import joins, rfm
from ..operators.stats import histogram
from ..session import new_run_dir, shared_dir
from . import prepared


def persons_from(rows: DataFrame) -> DataFrame:
    """Scored persons from any table of person rows (fan-out counts as rows)."""
    shared_dir(rows.sparkSession)
    return rfm.score_persons(rfm.rfm_metrics(rows))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores, segment and churn heuristic per person of the master."""
    return persons_from(prepared.master_table(prepared.load(spark, folder, *prepared.REFRESH_TABLES)))


def notebook_persons(src: dict[str, DataFrame]) -> DataFrame:
    """The notebook's person scores (from customer orders, no fan-out) with suggested actions."""
    return rfm.recommend_actions(persons_from(prepared.customer_order_lines(src)))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per segment with percent share."""
    persons = customer_rfm(spark, folder)
    return agg.count_distribution(persons, "segment", "customers").select("segment", "customers", "share_pct")


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Churned persons and mean churn probability."""
    return agg.churn_summary(customer_rfm(spark, folder))


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Churn label per notebook master row from the person's notebook segment."""
    src = prepared.load(spark, folder, *prepared.REFRESH_TABLES)
    master = prepared.master_table_notebook(src)
    labelled = joins.attach_churn_label(master, notebook_persons(src))
    return labelled.select("order_id", "order_item_id", "payment_sequential", "review_id",
                           "customer_unique_id", "churn")


def _approved_orders_per_person(spark: SparkSession, folder: str) -> DataFrame:
    src = prepared.load(spark, folder, "shop_orders", "buyers")
    orders = prepared.approved_orders(src["shop_orders"]).join(src["buyers"], "customer_id", "inner")
    return agg.orders_per_key(orders, "customer_unique_id")


def orders_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Approved order rows per person (a repeated export row counts again)."""
    return _approved_orders_per_person(spark, folder)


def order_frequency_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of orders per person with the persons in each, empty bins included."""
    per_person = _approved_orders_per_person(spark, folder)
    return histogram(per_person, "orders", bins).withColumnRenamed("count", "persons")


def segment_migration(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Persons per pair of segments, ``days`` days ago and now, and what they have bought since.

    The earlier segments come from the purchases up to then, scored among the
    persons of that time; who had not bought by then was ``New``.
    Purchases are joined and written once, for the cutoff, both scores and the later sales.
    """
    joined = prepared.customer_order_lines(prepared.load(spark, folder, "shop_orders", "order_lines", "buyers"))
    purchases = new_run_dir(spark, "purchases")
    joined.select("customer_unique_id", "order_id", "order_purchase_timestamp", "price").write.parquet(purchases)
    rows = spark.read.parquet(purchases)
    bought = F.col("order_purchase_timestamp")
    cutoff = rows.agg((F.max(bought) - F.make_dt_interval(F.lit(days))).alias("cutoff"))
    dated = rows.join(cutoff, F.lit(True))
    before = persons_from(dated.where(bought <= F.col("cutoff")).select(rows.columns))
    since = (dated.where(bought > F.col("cutoff")).groupBy("customer_unique_id")
             .agg(F.sum("price").alias("spent"), F.lit(1).alias("bought")))
    persons = (persons_from(rows).select("customer_unique_id", F.col("segment").alias("segment_now"))
               .join(before.select("customer_unique_id", F.col("segment").alias("segment_before")), "customer_unique_id", "left")
               .join(since, "customer_unique_id", "left"))
    return (persons.groupBy(F.coalesce("segment_before", F.lit("New")).alias("segment_before"), "segment_now")
            .agg(F.count(F.lit(1)).alias("persons"), F.count("bought").alias("buyers_since"),
                 F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(22,2)").alias("revenue_since")))
