"""Moves between segments keep every person and every purchase."""

import datetime as dt
from decimal import Decimal

from marketlens.plans import segmentation
from marketlens.sources.schemas import BUYERS, ORDER_LINES, SHOP_ORDERS


def test_purchases_are_joined_once(spark, tmp_path):
    """Twelve made-up persons buy ten days apart; three of them did so over 90 days before the last."""
    days = [dt.datetime(2018, 1, 1) + dt.timedelta(days=10 * n) for n in range(12)]
    tables = {
        "shop_orders": ([(f"o{n}", f"c{n}", "delivered", day, day, None, None, day) for n, day in enumerate(days)], SHOP_ORDERS),
        "order_lines": ([(f"o{n}", 1, "p", "s", None, Decimal(10 + n), None) for n in range(12)], ORDER_LINES),
        "buyers": ([(f"c{n}", f"person {n}", "01000", "city", "SP") for n in range(12)], BUYERS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    moves = segmentation.segment_migration(spark, str(tmp_path))
    assert not [file for file in moves.inputFiles() if str(tmp_path) in file]  # the sources are not read again
    rows = moves.collect()
    assert sum(row.persons for row in rows if row.segment_before != "New") == 3
    assert sum(row.revenue_since for row in rows) == sum(range(13, 22))
