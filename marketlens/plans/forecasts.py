"""Suggestions and forecasts: what persons may buy next, who returns, and how categories will sell."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..operators import baskets, joins
from ..session import shared_dir
from . import prepared

#: How far ahead a return is asked for, and how many earlier periods the model learns from.
RETURN_DAYS, LEARNED_PERIODS = 90, 4
RETURN_INPUTS = ("orders", "recent_orders", "log_recency", "log_age", "log_spent", "pace")
#: Months forecast and checked, and the weight of each month against the one after it.
MONTHS_CHECKED, MONTHS_AHEAD, MONTH_WEIGHT = 3, 3, 0.6


def product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products for each person, from what others bought together with the person's."""
    src = prepared.load(spark, folder, "shop_orders", "order_lines", "buyers")
    return baskets.suggest_products(prepared.customer_order_lines(src))


def person_orders(src: dict[str, DataFrame]) -> DataFrame:
    """One row per person and approved order: its earliest purchase time and what its lines cost."""
    lines = src["order_lines"].groupBy("order_id", "order_item_id").agg(F.max("price").alias("price"))
    spent = lines.groupBy("order_id").agg(F.sum("price").alias("spent"))
    bought = prepared.approved_orders(src["shop_orders"]).join(src["buyers"], "customer_id").groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"))
    return bought.join(spent, "order_id", "left")


def behaviour(orders: DataFrame, cutoff: Column) -> DataFrame:
    """What each person had done by ``cutoff``; later orders are left out.

    ``orders`` has one row per person, order and purchase time with what was spent.
    """
    days = lambda since: (F.unix_timestamp(cutoff.cast("timestamp")) - F.unix_timestamp(since.cast("timestamp"))) / 86400.0
    bought = F.col("purchased_at")
    known = orders.where(bought <= cutoff).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.count_if(days(bought) <= RETURN_DAYS).cast("double").alias("recent_orders"),
        F.log1p(days(F.max(bought))).alias("log_recency"), F.log1p(days(F.min(bought))).alias("log_age"),
        F.log1p(F.coalesce(F.sum("spent"), F.lit(0)).cast("double")).alias("log_spent"))
    return known.withColumn("pace", F.col("orders") / (F.exp("log_age") + RETURN_DAYS))


def with_outcome(known: DataFrame, orders: DataFrame, after: Column, until: Column) -> DataFrame:
    """Add whether each person bought anything after one time and not after another."""
    later = orders.where((F.col("purchased_at") > after) & (F.col("purchased_at") <= until)).select("customer_unique_id").distinct()
    return known.join(later.withColumn("returned", F.lit(True)), "customer_unique_id", "left").fillna(False, ["returned"])


def forecast_returns(orders: DataFrame) -> DataFrame:
    """Each person's chance of an order in the last ``RETURN_DAYS`` days, learned from the periods before them.

    The model sees, for several earlier cutoffs, what persons had done by then
    and whether they came back within as many days, which had all been seen by
    the last cutoff.  If nobody or everybody did, that share is the answer.
    """
    last = orders.agg(F.max("purchased_at")).first()[0]
    back = lambda periods: F.lit(last) - F.make_dt_interval(F.lit(RETURN_DAYS * periods))
    periods = [with_outcome(behaviour(orders, back(n + 1)), orders, back(n + 1), back(n)) for n in range(1, LEARNED_PERIODS + 1)]
    learned = periods[0]
    for period in periods[1:]:
        learned = learned.union(period)
    learned = learned.withColumn("label", F.col("returned").cast("double")).checkpoint()
    asked = with_outcome(behaviour(orders, back(1)), orders, back(1), back(0))
    share, kinds = learned.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return asked.select("customer_unique_id", "returned", F.lit(share or 0.0).alias("return_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(RETURN_INPUTS), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(learned)
    return model.transform(asked).select("customer_unique_id", "returned", vector_to_array("probability")[1].alias("return_probability"))


def return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Who was likely to buy again within 90 days, judged 90 days before the latest purchase, and who did."""
    shared_dir(spark)
    src = prepared.load(spark, folder, "shop_orders", "order_lines", "buyers")
    return forecast_returns(person_orders(src).checkpoint())


def monthly_units(src: dict[str, DataFrame]) -> tuple[DataFrame, int | None]:
    """Units sold per English category and month, and the latest month with an order; months count from year 0."""
    month = F.year("bought_at") * 12 + F.month("bought_at") - 1
    orders = prepared.clean_orders(src["shop_orders"]).groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("bought_at"))
    latest = prepared.clean_orders(src["shop_orders"]).agg(F.max("order_purchase_timestamp").alias("bought_at")).select(month).first()[0]
    names = joins.translate_categories_for_lines(src["products"], src["category_names"]).select("product_id", F.col("product_category_name").alias("category"))
    sold = prepared.clean_order_lines(src["order_lines"]).join(orders, "order_id").join(names, "product_id")
    return sold.groupBy("category", month.alias("month")).agg(F.count("*").alias("units")), latest


def forecast_units(units: DataFrame, latest: int) -> DataFrame:
    """Expected units per category for the months from three before ``latest`` to two after it.

    A forecast is the mean of the months before its period, each counting
    ``MONTH_WEIGHT`` as much as the next; months without sales count as zero.
    All categories share the first month with any sales as their beginning.
    """
    first = units.agg(F.min("month")).first()[0]

    def level(before: int) -> Column:
        weights = sum(MONTH_WEIGHT ** (before - 1 - month) for month in range(first, before))
        past = F.sum(F.when(F.col("month") < before, F.col("units") * F.pow(F.lit(MONTH_WEIGHT), before - 1 - F.col("month"))))
        return F.coalesce(past / weights, F.lit(0.0)) if weights else F.lit(0.0)

    start = latest - MONTHS_CHECKED
    actual = F.map_from_entries(F.collect_list(F.when(F.col("month").between(start, latest - 1), F.struct("month", "units"))))
    levels = units.groupBy("category").agg(level(start).alias("checked"), level(latest).alias("ahead"), actual.alias("actual"))
    months = levels.withColumn("month", F.explode(F.sequence(F.lit(start), F.lit(latest + MONTHS_AHEAD - 1))))
    return months.select(
        "category", year_month(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("year_month"),
        F.when(F.col("month") < latest, F.coalesce(F.col("actual")[F.col("month")], F.lit(0))).alias("actual_units"),
        F.when(F.col("month") < latest, F.col("checked")).otherwise(F.col("ahead")).alias("forecast_units"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each category will sell in the coming months, checked against the last three complete ones."""
    units, latest = monthly_units(prepared.load(spark, folder, "shop_orders", "order_lines", "products", "category_names"))
    if latest is None:
        return spark.createDataFrame([], "category string, year_month string, actual_units bigint, forecast_units double")
    return forecast_units(units, latest)
