"""Suggestions, forecasts and live sales on hand-worked rows and against what later happened."""

import bisect
import datetime as dt
import random
import shutil
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets
from marketlens.plans import forecasts
from marketlens.sources import read_table
from marketlens.streaming import daily_sales, start_daily_sales

BOUGHT = "order_id string, product_id string, customer_unique_id string"


def test_suggestions_worked_by_hand(spark):
    rows = [("o1", "a", "ann"), ("o1", "b", "ann"), ("o1", "b", "ann"), ("o2", "a", "bob"), ("o2", "b", "bob"), ("o2", "c", "bob"),
            ("o3", "a", "cy"), ("o4", "d", "dee"), ("o5", None, "ann")]
    found = baskets.suggest_products(spark.createDataFrame(rows, BOUGHT)).collect()
    # a and b share two orders, c shares one with each; ann lacks c, cy lacks b and c, dee's product has no partner
    assert sorted(map(tuple, found)) == [("ann", 1, "c", 2), ("cy", 1, "b", 2), ("cy", 2, "c", 1)]


def test_partners_of_large_orders_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART_PRODUCTS", 7)
    draw = random.Random(2)
    orders = {f"o{i}": {f"p{draw.randrange(60):02}" for _ in range(draw.choice([1, 2, 3, 50]))} for i in range(40)}
    strength = defaultdict(Counter)
    for products in orders.values():
        for one in products:
            strength[one].update(products - {one})
    expected = {(one, other, n) for one, others in strength.items() for other, n in sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5]}
    rows = [(order, product, "x") for order, products in orders.items() for product in products]
    found = baskets.product_partners(spark.createDataFrame(rows, BOUGHT)).select("partner_of", "product_id", "strength").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def auc(rows) -> float:
    """Chance that a returned person has a higher probability than another, ties counting half."""
    yes, no = ([r.return_probability for r in rows if r.returned == kind] for kind in (True, False))
    ranked, equal = sorted(no), Counter(no)
    return sum(bisect.bisect_left(ranked, p) + equal[p] / 2 for p in yes) / (len(yes) * len(no))


def test_category_forecasts_come_close_and_learn_only_from_earlier_months(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = forecasts.category_demand_forecast(spark, folder).collect()
    months = sorted({r.year_month for r in rows})
    assert len(months) == 6 and len(rows) == 6 * len({r.category for r in rows})
    checked = [r for r in rows if r.actual_units is not None]
    assert {r.year_month for r in checked} == set(months[:3]) and min(r.forecast_units for r in rows) >= 0
    sold = sum(r.actual_units for r in checked)
    assert abs(sum(r.forecast_units for r in checked) - sold) <= 0.4 * sold


def test_forecast_units_worked_by_hand(spark):
    units = spark.createDataFrame([("a", 24213, 10), ("a", 24214, 20), ("a", 24216, 5), ("b", 24217, 7)], "category string, month int, units long")
    found = {(r.category, r.year_month): (r.actual_units, r.forecast_units) for r in forecasts.forecast_units(units, 24217).collect()}
    before = 10  # only the month before the three checked ones
    after = (5 + 20 * 0.36 + 10 * 0.216) / (1 + 0.6 + 0.36 + 0.216)
    assert found["a", "2017-11"] == (20, before) and found["a", "2017-12"] == (0, before) and found["a", "2018-01"] == (5, before)
    assert found["a", "2018-02"] == (None, pytest.approx(after)) and found["b", "2018-04"] == (None, 0) and found["b", "2017-11"] == (0, 0)


def test_daily_sales_do_not_depend_on_arrival(spark, data_root, tmp_path):
    """Records that arrive in several batches, in any order and repeatedly, over a restart."""
    source = str(data_root / "sf0.001")
    orders, lines = read_table(spark, source, "shop_orders"), read_table(spark, source, "order_lines")
    landing = {"orders": orders, "lines": lines}
    expected = None
    for attempt, steps in enumerate([[("orders", 0), ("lines", 0)], [("lines", 1), ("orders", 2), ("lines", 2), ("orders", 1), ("lines", 1)]]):
        folder, root = tmp_path / f"landing{attempt}", str(tmp_path / f"out{attempt}")
        streams = {}
        for name, table in landing.items():
            table.limit(0).write.parquet(f"{folder}/{name}")
            streams[name] = spark.readStream.schema(table.schema).parquet(f"{folder}/{name}")
        for number, (name, part) in enumerate(steps):
            rows = landing[name].where(F.lit(part == 0) | (F.pmod(F.xxhash64("order_id"), F.lit(2)) == part - 1))
            rows.coalesce(1).write.parquet(f"{tmp_path}/new{attempt}-{number}")
            for file in (tmp_path / f"new{attempt}-{number}").glob("*.parquet"):
                shutil.copyfile(file, folder / name / f"{number}-{file.name}")
            start_daily_sales(streams["orders"], streams["lines"], root).awaitTermination()
        found = sorted(map(tuple, daily_sales(spark, root).collect()))
        expected = expected or found
        assert found == expected and sum((row[2] for row in found), Decimal(0)) > 0
