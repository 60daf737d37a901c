"""Daily sales kept current while order and line records arrive.

Both tables are read as streams.  State keeps each order's purchase dates and
each line once, however often and in whatever order their records come, and
matches them when the later of the two arrives; no record is ever too late.
Every micro-batch yields what it adds to the days it touches, and the daily
table is written anew with that and published.  A batch that is repeated after a
failure starts from the table before it, so it never counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import lasting_dir, shared_dir
from ..sources.schemas import ORDER_LINES, SHOP_ORDERS
from ..sources.versions import publish, published_before

DAILY = "purchase_date date, orders bigint, revenue decimal(22,2)"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sales_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What arriving records add to each day: rows of date, orders and revenue."""
    dated = (orders.where("order_approved_at is not null").select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
             .dropDuplicates(["order_id", "purchase_date"]))
    priced = lines.select("order_id", "order_item_id", F.coalesce("price", F.lit(0)).alias("price")).dropDuplicates(["order_id", "order_item_id"])
    sold = dated.join(priced, "order_id").select("purchase_date", F.lit(0).alias("orders"), "price")
    return dated.select("purchase_date", F.lit(1).alias("orders"), F.lit(0).cast("decimal(12,2)").alias("price")).union(sold)


def add_changes(changes: DataFrame, batch_id: int, root: str) -> None:
    """Write and publish the daily table under ``root`` with the changes of one batch."""
    spark = changes.sparkSession
    known = published_before(spark, root, f"batch-{batch_id:012d}")
    added = changes.groupBy("purchase_date").agg(F.sum("orders").alias("orders"), F.sum("price").alias("revenue"))
    if known:
        added = added.union(spark.read.schema(DAILY).parquet(known)).groupBy("purchase_date").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    version = f"{root}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    added.select("purchase_date", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue")).coalesce(1).write.parquet(version)
    publish(spark, version)


def start_daily_sales(orders: DataFrame, lines: DataFrame, root: str, available_now: bool = True):
    """Start the query that keeps the daily table under ``root`` current; its checkpoint lies there too."""
    spark = orders.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # state grows with the orders, so it belongs on disk
    try:
        writer = (sales_changes(orders, lines).writeStream.option("checkpointLocation", f"{root}/checkpoint")
                  .foreachBatch(lambda changes, batch_id: add_changes(changes, batch_id, root)))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The daily table as of the last finished batch."""
    version = published_before(spark, root)
    return spark.read.schema(DAILY).parquet(version) if version else spark.createDataFrame([], DAILY)


def live_daily_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders and revenue per purchase day once all records of ``folder`` have arrived.

    Another call takes up what has arrived since the last one.
    """
    shared_dir(spark)
    root = root or lasting_dir(spark, "daily-sales", folder)
    # as a pattern, the path may be one file or a folder of them
    orders, lines = (spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
                     for name, schema in (("shop_orders", SHOP_ORDERS), ("order_lines", ORDER_LINES)))
    start_daily_sales(orders, lines, root).awaitTermination()
    return daily_sales(spark, root)
