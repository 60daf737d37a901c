"""Cleaning, joins, features, segments and reports on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import elapsed_days
from marketlens.operators import aggregates, clean, joins, rfm
from marketlens.sources.schemas import (
    BUYERS, CATEGORY_NAMES, ORDER_LINES, ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, SELLERS, SHOP_ORDERS,
)


def test_invalid_payment_rule_is_null_safe(spark):
    rows = [("o", 1, "not_defined", 1, Decimal("0")), ("o", 2, "not_defined", 1, Decimal("5")),
            ("o", 3, "voucher", 1, Decimal("0")), ("o", 4, None, 1, Decimal("0")), ("o", 5, "not_defined", 1, None)]
    df = spark.createDataFrame(rows, ORDER_PAYMENTS)
    kept = sorted(r.payment_sequential for r in clean.drop_invalid_payments(df).collect())
    assert kept == [2, 3, 4, 5]


def test_normalized_name():
    assert clean.normalized_name(" Order  ID ") == "order__id"
    assert clean.normalized_name("price") == "price"


def test_elapsed_days_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
                                (dt.datetime(2018, 1, 2, 1), dt.datetime(2018, 1, 2, 0)),
                                (dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 4)),
                                (dt.datetime(2018, 1, 1), None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [0, -1, 3, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_elapsed_days_ignore_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2017, 10, 14, 0, 30), dt.datetime(2017, 10, 15)), (dt.datetime(2017, 10, 15, 0, 10), dt.datetime(2017, 10, 16, 0, 20)),
                (dt.datetime(2018, 1, 1, 1), dt.datetime(2018, 1, 1)), (dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [0, 1, -1, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_translation_keeps_unknown_and_unused(spark):
    products = spark.createDataFrame([("p1", "casa", *[1.0] * 7), ("p2", "nueva", *[1.0] * 7),
                                      ("p3", None, *[None] * 7)], PRODUCTS)
    names = spark.createDataFrame([("casa", "home"), ("huerfano", "orphan")], CATEGORY_NAMES)
    rows = {(r.product_id, r.product_category_name_english) for r in joins.translate_categories(products, names).collect()}
    assert rows == {("p1", "home"), ("p2", "Unknown"), ("p3", "Unknown"), (None, "orphan")}


def _one_order(spark):
    t = dt.datetime(2018, 3, 1, 10)
    orders = spark.createDataFrame([("o1", "c1", "delivered", t, t, t, t + dt.timedelta(days=2, hours=-1), t)], SHOP_ORDERS)
    lines = spark.createDataFrame([("o1", 1, "p1", "s1", t, Decimal("10"), Decimal("1")),
                                   ("o1", 2, "p1", "s1", t, Decimal("20"), None)], ORDER_LINES)
    payments = spark.createDataFrame([("o1", 1, "credit_card", 1, Decimal("15")),
                                      ("o1", 2, "voucher", 1, Decimal("16"))], ORDER_PAYMENTS)
    buyers = spark.createDataFrame([("c1", "u1", "01", "city", "SP")], BUYERS)
    products = spark.createDataFrame([("p1", "casa", *[1.0] * 7)], PRODUCTS)
    sellers = spark.createDataFrame([("s1", "02", "town", "RJ")], SELLERS)
    reviews = spark.createDataFrame([], ORDER_REVIEWS)
    return joins.build_master(orders, lines, payments, buyers, products, sellers, reviews)


def test_master_fans_out_and_rfm_counts_rows(spark):
    master = clean.add_order_features(_one_order(spark))
    rows = master.collect()
    assert len(rows) == 4
    assert {r.delivery_time for r in rows} == {1}
    assert {r.total_order_value for r in rows} == {Decimal("11"), None}
    assert all(r.review_id is None for r in rows)
    metrics = rfm.rfm_metrics(master).collect()
    assert [(m.frequency, m.monetary) for m in metrics] == [(4, Decimal("60"))]


def test_segment_floors(spark):
    df = spark.createDataFrame([(s,) for s in (5, 6, 8, 9, 11, 12)], "s int")
    got = [r.seg for r in df.select(rfm.segment_of(F.col("s")).alias("seg")).orderBy("s").collect()]
    assert got == ["Churned", "Needs Attention", "Needs Attention", "Regular", "Regular", "Premium"]


def test_growth_against_previous_observed_period(spark):
    df = spark.createDataFrame([("2018-01", Decimal("100")), ("2018-03", Decimal("150"))], "m string, revenue decimal(22,2)")
    got = [r.g for r in aggregates.revenue_growth(df, "m", name="g").orderBy("m").collect()]
    assert got == [None, 50.0]


def test_top_key_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b", Decimal(2)), ("a", Decimal(2)), ("c", Decimal(1))], "k string, revenue decimal(22,2)")
    assert aggregates.top_key(df, "k").first().top == "a"


def test_dedupe_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "a int, b string")
    assert clean.drop_duplicate_rows(df).count() == 2


def test_align_on_key_keeps_missing_keys(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, a int")
    b = spark.createDataFrame([("y", 20), ("z", 30)], "k string, b int")
    got = sorted(tuple(r) for r in joins.align_on_key([a, b], "k").collect())
    assert got == [("x", 1, None), ("y", 2, 20), ("z", None, 30)]


def test_report_numbers_round_like_binary_floats(spark):
    from marketlens.functions import format_metric, map_values

    df = spark.createDataFrame([(2.675, "Premium"), (1234567.891, "unknown")], "x double, s string")
    got = df.select(format_metric("x", 2).alias("f"), map_values("s", {"Premium": "reward"}).alias("a")).collect()
    assert [(r.f, r.a) for r in got] == [(f"{2.675:.2f}", "reward"), ("1,234,567.89", None)]
