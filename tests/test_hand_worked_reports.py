"""Reports on small made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal
from itertools import product

from marketlens.operators import ml
from marketlens.plans import reports
from marketlens.sources.schemas import BUYERS, GEOLOCATION, ORDER_LINES, ORDER_PAYMENTS, SELLERS, SHOP_ORDERS


def test_repeat_buyers(spark, tmp_path):
    day = lambda month, d: dt.datetime(2018, month, d, 12)
    placed = [("o1", "c1", day(1, 1)), ("o2", "c2", day(4, 1)),  # exactly 90 days later
              ("o3", "c3", day(1, 5)), ("o3", "c3", day(1, 5)),  # one order, repeated
              ("o4", "c4", day(2, 1)), ("o5", "c5", day(2, 1)),  # two orders at one moment
              ("o6", "c6", day(2, 2)), ("o7", "c7", day(6, 2)), ("o8", "nobody", day(2, 3))]
    persons = {"c1": "a", "c2": "a", "c3": "b", "c4": "c", "c5": "c", "c6": "d", "c7": "d"}
    orders = [(o, c, "delivered", t, t, None, None, t) for o, c, t in placed] + [("o9", "c3", "created", day(1, 9), None, None, None, day(1, 9))]
    spark.createDataFrame(orders, SHOP_ORDERS).write.parquet(f"{tmp_path}/shop_orders.parquet")
    buyers = [(c, p, "01000", "city", "SP") for c, p in persons.items()]
    spark.createDataFrame(buyers, BUYERS).write.parquet(f"{tmp_path}/buyers.parquet")
    rows = sorted(tuple(r) for r in reports.repeat_buyer_rate(spark, str(tmp_path)).collect())
    assert rows == [("2018-01", 2, 1, 50.0), ("2018-02", 2, 1, 50.0)]


def test_points_outside_the_country(spark, tmp_path):
    points = [("1", -23.0, -46.0, "a", "SP"), ("1", -23.0, -46.0, "a", "SP"), ("2", 45.0, -46.0, "b", "SP"), ("3", -33.75, -34.79, "c", "RS"),
              ("4", float("nan"), -46.0, "d", "RJ")]
    spark.createDataFrame(points, GEOLOCATION).write.parquet(f"{tmp_path}/geolocation.parquet")
    rows = sorted((r.geolocation_zip_code_prefix, r.state_outside_pct) for r in reports.geolocation_outliers(spark, str(tmp_path)).collect())
    assert rows == [("2", 50.0), ("4", 100.0)]


def line(order, number, price, freight, seller="s"):
    return order, number, "p", seller, None, Decimal(price), None if freight is None else Decimal(freight)


def test_payments_that_do_not_add_up(spark, tmp_path):
    lines = [line("even", 1, "10.00", "1.50"), line("even", 1, "10.00", "1.50"), line("even", 2, "5.00", None),
             line("under", 1, "10.00", "2.00"), line("over", 1, "3.00", "0.00"), line("unpaid", 1, "0.00", "0.00")]
    paid = [("even", 1, "10.00"), ("even", 2, "6.50"), ("even", 2, "6.50"), ("under", 1, "11.99"), ("over", 1, "4.00"), ("lost", 1, "7.00")]
    spark.createDataFrame(lines, ORDER_LINES).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.createDataFrame([(o, n, "voucher", 1, Decimal(v)) for o, n, v in paid], ORDER_PAYMENTS).write.parquet(f"{tmp_path}/order_payments.parquet")
    rows = {r.order_id: (r.problem, str(r.difference)) for r in reports.reconcile_payments(spark, str(tmp_path)).collect()}
    assert rows == {"under": ("underpaid", "-0.01"), "over": ("overpaid", "1.00"), "unpaid": ("no payment", "0.00"), "lost": ("no lines", "7.00")}


def test_freight_by_distance(spark, tmp_path):
    bought = dt.datetime(2018, 1, 1)
    orders = [(o, c, "delivered", bought, bought, None, bought + dt.timedelta(days=d), bought) for o, c, d in (("o1", "near", 2), ("o2", "far", 5), ("o3", "nowhere", 9))]
    tables = {
        "shop_orders": (orders, SHOP_ORDERS),
        "order_lines": ([line("o1", 1, "10.00", "1.00"), line("o1", 2, "10.00", "2.00"), line("o2", 1, "10.00", "8.00"), line("o3", 1, "10.00", None)], ORDER_LINES),
        "buyers": ([("near", "a", "1000", "x", "SP"), ("far", "b", "02000", "y", "SP"), ("nowhere", "c", "03000", "z", "SP")], BUYERS),
        "sellers": ([("s", "01000", "x", "SP")], SELLERS),
        # one degree of latitude is 111.19 km; the point in the north Atlantic does not count
        "geolocation": ([("01000", -20.0, -45.0, "x", "SP"), ("2000", -23.0, -45.0, "y", "SP"), ("02000", 40.0, -45.0, "y", "SP")], GEOLOCATION),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.distance_km: tuple(r)[1:] for r in reports.freight_by_distance(spark, str(tmp_path)).collect()}
    assert found == {0: (2, 1.5, 2.0), 300: (1, 8.0, 5.0), None: (1, None, 9.0)}


def test_forests_are_bounded_by_their_settings():
    for spec in ml.FORESTS.values():
        forest = ml.forest_estimator(spec)
        assert (forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (spec.max_depth, spec.min_instances)
        assert forest.getMaxDepth() <= 12


def test_the_cube_counts_each_order_and_person_once_per_cell(spark, capsys):
    rows = [("o1", "a", 1, "SP", "toys", "10.00", 2), ("o1", "a", 1, "SP", "toys", "10.00", 2), ("o1", "a", 1, "SP", "books", "5.00", None),
            ("o2", "a", 2, "SP", "toys", "7.00", 4), ("o3", "b", 2, "RJ", None, "1.00", 5), ("o4", None, 2, None, "toys", None, None), ("o1", "b", 2, "RJ", "toys", "2.00", 1)]
    table = spark.createDataFrame(
        [(o, p, dt.datetime(2018, m, 5), s, c, None if v is None else Decimal(v), d) for o, p, m, s, c, v, d in rows],
        "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, customer_state string, "
        "product_category_name_english string, price decimal(12,2), delivery_time bigint")
    expected = {}
    for opened in product((True, False), repeat=3):
        for order, person, month, *filters, price, days in rows:
            values = (f"2018-{month:02}", *filters)
            if all(is_open or value is not None for is_open, value in zip(opened, values)):
                cell = tuple(None if is_open else value for is_open, value in zip(opened, values))
                expected.setdefault(cell, []).append((order, person, price, days))
    cube = reports.cube_of(table)
    found = {tuple(row)[:3]: tuple(row)[3:] for row in cube.collect()}
    assert cube.count() == len(found) == len(expected)
    for cell, own in expected.items():
        prices, days = [Decimal(r[2]) for r in own if r[2] is not None], [r[3] for r in own if r[3] is not None]
        assert found[cell] == (sum(prices) if prices else None, len({r[0] for r in own}), len({r[1] for r in own} - {None}),
                               sum(days) / len(days) if days else None)
    cube.explain()
    assert "Expand" not in capsys.readouterr().out  # rows are not copied for every cell and count
