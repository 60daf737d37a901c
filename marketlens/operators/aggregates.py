"""Revenue reports, distributions, rankings and headline figures.

Every report is a grouped aggregate with map-side partial aggregation; the
windows used for ranks, shares and growth run over the aggregated rows
(months, states, categories, statuses), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import format_metric, year_month

REVENUE_TYPE = T.DecimalType(22, 2)


def _revenue(price: str = "price"):
    return F.coalesce(F.sum(price), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("revenue")


def revenue_by(df: DataFrame, key, name: str | None = None, price: str = "price") -> DataFrame:
    """Sum of price per non-null key value (freight excluded)."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "key")
    return (df.select(key_col.alias(name), price).where(F.col(name).isNotNull())
            .groupBy(name).agg(_revenue(price)))


def revenue_by_year_month(lines: DataFrame) -> DataFrame:
    """Revenue per purchase month as ``yyyy-MM``; months without sales are absent."""
    return revenue_by(lines, year_month("order_purchase_timestamp"), "year_month")


def revenue_growth(series: DataFrame, order: str, value: str = "revenue", name: str = "growth_pct") -> DataFrame:
    """``(x / previous − 1) × 100`` against the previous observed period; first and zero-previous give null.

    The window runs over the aggregated series (one row per period).
    """
    prev = F.lag(value).over(Window.orderBy(order))
    growth = F.try_divide(F.col(value).cast("double"), prev.cast("double"))
    return series.withColumn(name, F.when(prev != 0, (growth - 1.0) * 100.0).cast("double"))


def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Each row's percent share of the column total (null when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * 100.0, total.cast("double")))


def count_distribution(df: DataFrame, key: str, count_name: str, drop_null_keys: bool = True) -> DataFrame:
    """Rows per key value with percent share of all counted rows."""
    data = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    counts = data.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return share_of_total(counts, count_name)


def ranked(df: DataFrame, order_by: Sequence, name: str = "rank") -> DataFrame:
    """Add a 1-based rank in the given order (over an aggregated, small frame)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k(df: DataFrame, key: str, value: str = "revenue", k: int = 10, descending: bool = True) -> DataFrame:
    """The ``k`` keys with the highest (or lowest) value, ties by key; with ``rank``."""
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return ranked(best, order).select("rank", key, value)


def top_key(df: DataFrame, key: str, value: str = "revenue") -> DataFrame:
    """One row: the key with the largest value, a tie going to the smallest key."""
    ordering = F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k"))
    return df.where(F.col(key).isNotNull()).agg(
        F.min_by(F.col(key), ordering).alias("top"),
        F.min_by(F.col(value), ordering).alias("top_value"),
    )


def revenue_kpis(master: DataFrame) -> DataFrame:
    """Revenue, distinct orders, mean delivery days and mean line price, in one aggregate."""
    return master.agg(
        _revenue().alias("total_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.avg(F.col("delivery_time").cast("double")).alias("avg_delivery_days"),
        F.avg(F.col("price").cast("double")).alias("avg_line_price"),
    )


def dashboard_cards(master: DataFrame) -> DataFrame:
    """Headline cards; where the card formula is unknown both readings are given."""
    cards = master.agg(
        _revenue(),
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.avg(F.col("total_order_value").cast("double")).alias("avg_total_order_value"),
        F.avg(F.col("delivery_time").cast("double")).alias("avg_delivery_days"),
        F.countDistinct("customer_unique_id").alias("customers"),
    )
    return cards.select(
        "revenue", "row_count", "order_count", "avg_total_order_value",
        F.try_divide(F.col("revenue").cast("double"), F.col("order_count").cast("double")).alias("revenue_per_order"),
        "avg_delivery_days", "customers",
    )


def delivery_success_rate(master: DataFrame, status: str = "delivered") -> DataFrame:
    """Rows with the exact delivered status, all rows, and their percent ratio."""
    return master.agg(
        F.count_if(F.col("order_status") == status).alias("delivered_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("rate_pct", F.try_divide(F.col("delivered_rows").cast("double") * 100.0,
                                          F.col("total_rows").cast("double")))


def churn_summary(persons: DataFrame) -> DataFrame:
    """Churned persons and the mean churn probability."""
    return persons.agg(
        F.count_if(F.col("segment") == "Churned").alias("churned_customers"),
        F.avg("churn_probability").alias("avg_churn_probability"),
    )


def orders_per_key(orders: DataFrame, key: str, name: str = "orders") -> DataFrame:
    """Non-null order count per key."""
    return orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("order_id").alias(name))


def fact_rows(df: DataFrame, section: str, metrics: Sequence[str], digits: int = 2) -> DataFrame:
    """Unpivot one-row figures into ``section, metric, value, display`` rows."""
    entries = [
        F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"),
                 F.col(m).cast("double").alias("value"),
                 F.coalesce(format_metric(m, digits), F.lit("n/a")).alias("display"))
        for m in metrics
    ]
    return df.select(F.explode(F.array(*entries)).alias("f")).select("f.*")


def report_rows(df: DataFrame, report: str, key: str, value: str) -> DataFrame:
    """A report as ``report, key, value`` rows with text keys and double values."""
    return df.select(F.lit(report).alias("report"), F.col(key).cast("string").alias("key"),
                     F.col(value).cast("double").alias("value"))
