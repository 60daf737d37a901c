"""Revenue and distribution reports over the cleaned tables and the master table."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, year_month
from ..operators import aggregates as agg
from ..operators import joins
from ..operators.stats import correlation_matrix
from ..session import lasting_dir
from ..sources.versions import new_version, publish
from . import prepared
from .segmentation import persons_from


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return prepared.master_table(prepared.load(spark, folder, *prepared.REFRESH_TABLES))


def revenue_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase ``yyyy-MM`` over approved orders and fenced lines."""
    lines = prepared.approved_lines(prepared.load(spark, folder, "shop_orders", "order_lines"))
    return agg.revenue_by_year_month(lines)


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth in percent against the previous month with sales."""
    return agg.revenue_growth(revenue_by_year_month(spark, folder), "year_month")


def revenue_by_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """Master revenue per month number 1–12, all years pooled."""
    return master_revenue_by_calendar_month(_master(spark, folder))


def master_revenue_by_calendar_month(master: DataFrame) -> DataFrame:
    return agg.revenue_by(master, "order_month")


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per English category over fenced lines, whatever the order's state."""
    src = prepared.load(spark, folder, "order_lines", "products", "category_names")
    products = joins.translate_categories_for_lines(src["products"], src["category_names"])
    lines = prepared.fenced_lines(src["order_lines"]).join(products, "product_id", "inner")
    return agg.revenue_by(lines, "product_category_name_english")


def master_top_categories(master: DataFrame, k: int = 10, descending: bool = True) -> DataFrame:
    by_cat = agg.revenue_by(master, "product_category_name_english")
    return agg.top_k(by_cat, "product_category_name_english", "revenue", k, descending)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten English categories with the most master revenue, ranked."""
    return master_top_categories(_master(spark, folder))


def bottom_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten English categories with the least master revenue among those with sales."""
    return master_top_categories(_master(spark, folder), descending=False)


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer state over customer orders, largest first, ranked."""
    rows = prepared.customer_order_lines(prepared.load(spark, folder, "shop_orders", "order_lines", "buyers"))
    by_state = agg.revenue_by(rows, "customer_state")
    return (agg.ranked(by_state, [F.col("revenue").desc(), F.col("customer_state").asc()])
            .select("rank", "customer_state", "revenue").orderBy("rank"))


def master_state_revenue_share(master: DataFrame) -> DataFrame:
    return agg.share_of_total(agg.revenue_by(master, "customer_state"), "revenue")


def state_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer state's percent share of master revenue."""
    return master_state_revenue_share(_master(spark, folder))


def order_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Approved order rows per exact status text, most frequent first."""
    orders = prepared.approved_orders(prepared.load(spark, folder, "shop_orders")["shop_orders"])
    counts = orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    return (agg.ranked(counts, [F.col("orders").desc(), F.col("order_status").asc()])
            .select("rank", "order_status", "orders").orderBy("rank"))


def payments_distribution(payments: DataFrame) -> DataFrame:
    return agg.count_distribution(payments, "payment_type", "payments").select("payment_type", "payments", "share_pct")


def payment_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned payment rows per payment type with percent share."""
    payments = prepared.clean_payments(prepared.load(spark, folder, "order_payments")["order_payments"])
    return payments_distribution(payments)


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders, mean delivery days and mean line price of the master."""
    return agg.revenue_kpis(_master(spark, folder))


def master_top_state_and_category(master: DataFrame) -> DataFrame:
    """One row with the top state and top English category by master revenue."""
    state = agg.top_key(agg.revenue_by(master, "customer_state"), "customer_state").select(
        F.lit("state").alias("kind"), "top", "top_value")
    category = agg.top_key(agg.revenue_by(master, "product_category_name_english"),
                           "product_category_name_english").select(F.lit("category").alias("kind"), "top", "top_value")
    both = state.unionByName(category)
    return both.agg(
        F.max(F.when(F.col("kind") == "state", F.col("top"))).alias("top_state"),
        F.max(F.when(F.col("kind") == "state", F.col("top_value"))).alias("top_state_revenue"),
        F.max(F.when(F.col("kind") == "category", F.col("top"))).alias("top_category"),
        F.max(F.when(F.col("kind") == "category", F.col("top_value"))).alias("top_category_revenue"),
    )


def top_state_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """The customer state and the English category with the most master revenue."""
    return master_top_state_and_category(prepared.report_master(spark, folder))


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly master revenue with year-over-year growth."""
    return agg.revenue_growth(agg.revenue_by(_master(spark, folder), "order_year"), "order_year")


def delivery_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of master rows whose status is exactly ``delivered``."""
    return agg.delivery_success_rate(_master(spark, folder))


def dashboard_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline cards over the master, both readings where ambiguous."""
    return agg.dashboard_cards(_master(spark, folder))


def facts_of(master: DataFrame, persons: DataFrame) -> DataFrame:
    """The figures a written summary is built from, as ``section, metric, value, display``."""
    kpis = agg.fact_rows(agg.revenue_kpis(master), "revenue",
                         ["total_revenue", "total_orders", "avg_delivery_days", "avg_line_price"])
    top = master_top_state_and_category(master)
    keys = top.select(F.explode(F.array(
        F.struct(F.lit("revenue").alias("section"), F.lit("top_state").alias("metric"),
                 F.lit(None).cast("double").alias("value"), F.col("top_state").alias("display")),
        F.struct(F.lit("revenue").alias("section"), F.lit("top_category").alias("metric"),
                 F.lit(None).cast("double").alias("value"), F.col("top_category").alias("display")),
    )).alias("f")).select("f.*")
    segments = agg.count_distribution(persons, "segment", "customers").select(
        F.lit("segments").alias("section"), F.col("segment").alias("metric"),
        F.col("customers").cast("double").alias("value"),
        F.concat(F.format_number("customers", 0), F.lit(" persons ("),
                 F.format_number("share_pct", 1), F.lit(" %)")).alias("display"))
    churn = agg.fact_rows(agg.churn_summary(persons), "churn", ["churned_customers", "avg_churn_probability"], 4)
    return reduce(DataFrame.unionByName, [kpis, keys, segments, churn])


def insight_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, segment and churn figures as one long fact table."""
    master = prepared.report_master(spark, folder)
    return facts_of(master, persons_from(master))


def report_tables(master: DataFrame, persons: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The six report tables of a refresh, each as ``report, key, value`` rows."""
    return {
        "monthly_revenue": agg.report_rows(master_revenue_by_calendar_month(master), "monthly_revenue",
                                           "order_month", "revenue"),
        "top_categories": agg.report_rows(master_top_categories(master), "top_categories",
                                          "product_category_name_english", "revenue"),
        "bottom_categories": agg.report_rows(master_top_categories(master, descending=False),
                                             "bottom_categories", "product_category_name_english", "revenue"),
        "state_revenue": agg.report_rows(agg.revenue_by(master, "customer_state"), "state_revenue",
                                         "customer_state", "revenue"),
        "segments": agg.report_rows(agg.count_distribution(persons, "segment", "customers"), "segments",
                                    "segment", "customers"),
        "payment_types": agg.report_rows(payments_distribution(payments), "payment_types",
                                         "payment_type", "payments"),
    }


def refresh_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The six report tables of a refresh, each written as its own table, stacked as ``report, key, value``."""
    master = prepared.report_master(spark, folder)
    payments = prepared.clean_payments(prepared.load(spark, folder, "order_payments")["order_payments"])
    version = new_version(lasting_dir(spark, "reports", folder))
    written = []
    for name, table in report_tables(master, persons_from(master), payments).items():
        table.write.parquet(f"{version}/{name}")
        written.append(spark.read.parquet(f"{version}/{name}"))
    publish(spark, version)
    return reduce(DataFrame.unionByName, written)


def price_freight_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among price, freight and line number of fenced lines."""
    lines = prepared.fenced_lines(prepared.load(spark, folder, "order_lines")["order_lines"])
    return correlation_matrix(lines, ["price", "freight_value", "order_item_id"])


def approx_buyers_by_state(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per customer state (HyperLogLog++, about 1 % error)."""
    buyers = prepared.load(spark, folder, "buyers")["buyers"]
    return (buyers.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("persons")))


def approx_price_quartiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of line price: values present in the data, rank error ≤ n/accuracy."""
    lines = prepared.load(spark, folder, "order_lines")["order_lines"]
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return lines.where(F.col("price").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_monthly_active_buyers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons with an approved order, per purchase month."""
    src = prepared.load(spark, folder, "shop_orders", "buyers")
    orders = prepared.approved_orders(src["shop_orders"]).join(src["buyers"], "customer_id", "inner")
    return (orders.groupBy(year_month("order_purchase_timestamp").alias("year_month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("persons")))


def late_delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: delivered orders, those delivered after their estimate, the late
    share in percent and the mean whole days late of the late ones.

    Orders are the refresh job's clean orders matched to their buyer; a record
    counts as delivered when it has a customer delivery time.
    """
    src = prepared.load(spark, folder, "shop_orders", "buyers")
    orders = prepared.clean_orders(src["shop_orders"]).join(src["buyers"], "customer_id", "inner")
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull() & F.col("customer_state").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    days_late = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")
    by_state = delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, days_late.cast("double"))).alias("avg_days_late"))
    return by_state.select(
        "customer_state", "delivered_orders", "late_orders",
        F.try_divide(F.col("late_orders").cast("double") * 100.0, F.col("delivered_orders").cast("double")).alias("late_pct"),
        "avg_days_late")


def seller_revenue_concentration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most revenue over clean lines, with their lines, share of all
    revenue and the cumulative share down the ranking.

    Seller totals aggregate map-side, so the seller that carries a large share
    of all lines costs one partial row per partition; only the top ``k``
    reach the ranking window.
    """
    lines = prepared.clean_order_lines(prepared.load(spark, folder, "order_lines")["order_lines"])
    per_seller = lines.groupBy("seller_id").agg(agg._revenue(), F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.sum("price")).first()[0]
    top = agg.top_k(per_seller, "seller_id", "revenue", k).join(per_seller.select("seller_id", "lines"), "seller_id")
    share = F.try_divide(F.col("revenue").cast("double") * 100.0, F.lit(float(total or 0)))
    cumulative = F.sum(share).over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (top.select("rank", "seller_id", "revenue", "lines", share.alias("share_pct"))
            .withColumn("cumulative_share_pct", cumulative).orderBy("rank"))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole day of delivery delay against the estimate (negative when early): the
    reviews filed and their mean score.

    Delivered clean orders meet every review filed for them on ``order_id``;
    the delay is floored to whole days.  One row per delay present.
    """
    src = prepared.load(spark, folder, "shop_orders", "order_reviews")
    delivered = prepared.clean_orders(src["shop_orders"]).where(F.col("order_delivered_customer_date").isNotNull())
    delay = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")
    rows = delivered.select("order_id", delay.alias("delay_days")).join(
        src["order_reviews"].select("order_id", "review_score"), "order_id", "inner")
    return rows.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("review_score").cast("double")).alias("avg_score"))


def repeat_buyer_rate(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per month of first purchase: persons, and those who bought again within ``days`` days.

    An order counts once, at its earliest purchase time.  Per person only the
    first two purchase times matter; both come from aggregates, so a person
    with very many orders is never gathered in one task.
    """
    src = prepared.load(spark, folder, "shop_orders", "buyers")
    orders = (prepared.approved_orders(src["shop_orders"]).join(src["buyers"], "customer_id", "inner")
              .groupBy("customer_unique_id", "order_id").agg(F.min("order_purchase_timestamp").alias("bought")))
    times = orders.groupBy("customer_unique_id", "bought").agg(F.count(F.lit(1)).alias("orders"))
    first = times.groupBy("customer_unique_id").agg(F.min("bought").alias("first"))
    again = (times["bought"] <= F.col("first") + F.make_dt_interval(F.lit(days))) & ((times["bought"] > F.col("first")) | (times["orders"] > 1))
    persons = (times.join(first, "customer_unique_id").groupBy("customer_unique_id", "first")
               .agg(F.coalesce(F.bool_or(again), F.lit(False)).alias("repeats")))
    return (persons.groupBy(year_month("first").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("repeats").alias("repeat_buyers"))
            .withColumn("repeat_pct", F.col("repeat_buyers") * 100.0 / F.col("buyers")))


#: Southernmost, northernmost, westernmost and easternmost degrees of the marketplace's country.
COUNTRY_BOX = (-33.75, 5.27, -73.99, -34.79)


def geolocation_outliers(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Zip-prefix points outside the country, with the percentage of such points in their state."""
    points = prepared.dedupe_geolocation(prepared.load(spark, folder, "geolocation")["geolocation"])
    south, north, west, east = box
    inside = F.col("geolocation_lat").between(south, north) & F.col("geolocation_lng").between(west, east)
    outside = ~F.coalesce(inside, F.lit(False))
    share = points.groupBy("geolocation_state").agg((F.count_if(outside) * 100.0 / F.count(F.lit(1))).alias("state_outside_pct"))
    state = F.col("share.geolocation_state")
    return (points.where(outside).alias("points").join(share.alias("share"), F.col("points.geolocation_state").eqNullSafe(state))
            .select("points.*", "state_outside_pct"))


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments do not add up to their lines' prices and freight.

    Repeated records of one line or one payment count once.  Lines and payments
    are stacked and summed per order, which finds orders that only one side has.
    """
    src = prepared.load(spark, folder, "order_lines", "order_payments")
    value = F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0).cast("decimal(12,2)"))
    lines = src["order_lines"].groupBy("order_id", "order_item_id").agg(F.max(value).alias("ordered"))
    payments = src["order_payments"].groupBy("order_id", "payment_sequential").agg(F.max("payment_value").alias("paid"))
    both = lines.select("order_id", "ordered", F.lit(True).alias("is_line")).unionByName(
        payments.select("order_id", "paid", F.lit(False).alias("is_line")), allowMissingColumns=True)

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")

    orders = both.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        total("ordered").alias("ordered_total"), total("paid").alias("paid_total"),
        F.bool_or("is_line").alias("has_lines"), F.bool_or(~F.col("is_line")).alias("has_payments"))
    difference = F.col("difference")
    problem = (F.when(~F.col("has_lines"), "no lines").when(~F.col("has_payments"), "no payment")
               .when(difference < 0, "underpaid").when(difference > 0, "overpaid"))
    return (orders.withColumn("difference", (F.col("paid_total") - F.col("ordered_total")).cast("decimal(22,2)"))
            .select("order_id", "ordered_total", "paid_total", "difference", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


EARTH_RADIUS_KM = 6371.0


def _full_prefix(prefix: str):
    """A zip prefix with the leading zeros that some exports lose."""
    return F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(F.col(prefix))


def freight_by_distance(spark: SparkSession, folder: str, band_km: int = 100,
                        box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Lines, mean freight and mean delivery days per band of distance between seller and buyer.

    A zip prefix lies at the mean of its distinct points inside the country;
    lines of which one end has no such point share the null band.
    """
    src = prepared.load(spark, folder, "shop_orders", "order_lines", "buyers", "sellers", "geolocation")
    south, north, west, east = box
    places = (prepared.dedupe_geolocation(src["geolocation"])
              .where(F.col("geolocation_lat").between(south, north) & F.col("geolocation_lng").between(west, east))
              .groupBy(_full_prefix("geolocation_zip_code_prefix").alias("prefix"))
              .agg(F.radians(F.avg("geolocation_lat")).alias("lat"), F.radians(F.avg("geolocation_lng")).alias("lng")))

    def placed(table: str, key: str, prefix: str, end: str) -> DataFrame:
        position = places.select(F.col("prefix"), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
        return (src[table].select(key, _full_prefix(prefix).alias("prefix")).join(position, "prefix", "left").drop("prefix"))

    orders = (prepared.clean_orders(src["shop_orders"])
              .select("order_id", "customer_id",
                      elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
              .join(placed("buyers", "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id"))
    lines = (prepared.clean_order_lines(src["order_lines"]).select("order_id", "seller_id", "freight_value")
             .join(placed("sellers", "seller_id", "seller_zip_code_prefix", "seller"), "seller_id"))
    half_chord = (F.pow(F.sin((F.col("buyer_lat") - F.col("seller_lat")) / 2), 2)
                  + F.cos("buyer_lat") * F.cos("seller_lat") * F.pow(F.sin((F.col("buyer_lng") - F.col("seller_lng")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half_chord))
    return (orders.join(lines, "order_id")
            .groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("distance_km"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
                 F.avg(F.col("days").cast("double")).alias("avg_delivery_days")))


CUBE_FILTERS = ("year_month", "customer_state", "category")


def cells_of(choices: Column) -> Column:
    """Every cell of the cube that takes in one of ``choices`` (month, state and category), each once; an open filter is null.

    A choice without a value for a filter only counts where that filter is open.
    """
    def cells(filters: tuple[str, ...]) -> Column:
        complete = F.filter(choices, lambda choice: reduce(and_, [choice[name].isNotNull() for name in filters], F.lit(True)))
        return F.array_distinct(F.transform(complete, lambda choice: F.struct(*[
            (choice[name] if name in filters else F.lit(None).cast("string")).alias(name) for name in CUBE_FILTERS])))

    return F.flatten(F.array(*[cells(filters) for n in range(len(CUBE_FILTERS) + 1) for filters in combinations(CUBE_FILTERS, n)]))


def cube_of(master: DataFrame) -> DataFrame:
    """Sales, orders and persons of a wide table for every choice of month, state and category; an open filter is null.

    Each order and each person names the cells it lies in once, so that counting
    different ones is adding up and takes one small sum per cell in every task.
    """
    rows = master.select(year_month("order_purchase_timestamp").alias("year_month"), "customer_state",
                         F.col("product_category_name_english").alias("category"), "order_id", "customer_unique_id", "price", "delivery_time")
    choice = F.struct(*CUBE_FILTERS)

    def places(key: str, name: str) -> DataFrame:
        own = (rows.where(F.col(key).isNotNull()).select(key, *CUBE_FILTERS).repartition(key)
               .groupBy(key).agg(F.collect_set(choice).alias("choices")))
        return own.select(F.explode(cells_of(F.col("choices"))).alias("cell"), F.lit(1).alias(name))

    sums = rows.groupBy(*CUBE_FILTERS).agg(
        F.sum("price").alias("price"), F.sum("delivery_time").alias("days"), F.count("delivery_time").alias("delivered"))
    stacked = (sums.select(F.explode(cells_of(F.array(choice))).alias("cell"), "price", "days", "delivered")
               .unionByName(places("order_id", "order"), allowMissingColumns=True)
               .unionByName(places("customer_unique_id", "person"), allowMissingColumns=True))
    cells = stacked.groupBy("cell").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"), F.count("order").alias("orders"), F.count("person").alias("persons"),
        F.try_divide(F.sum("days").cast("double"), F.sum("delivered").cast("double")).alias("avg_delivery_days"))
    return cells.select("cell.*", "revenue", "orders", "persons", "avg_delivery_days")


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """One table behind the dashboard's filters, from all three set to all three open."""
    return cube_of(prepared.report_master(spark, folder))
