"""Joins on hot keys give the rows of a plain join, in tasks of about one size."""

from collections import Counter

from pyspark.sql import functions as F

from marketlens.operators.hot_keys import hot_keys, spread_join


def _sold(spark):
    """Made-up lines: one seller has half of them, some have none, and a few rows repeat."""
    line = F.col("id")
    seller = F.when(line % 2 == 0, "big").when(line % 101 == 0, None).otherwise(F.concat(F.lit("s"), line % 997))
    lines = spark.range(40_000).select(line.alias("line"), seller.alias("seller_id"))
    lines = lines.union(lines.where("line < 10"))
    sellers = spark.range(900).select(F.concat(F.lit("s"), "id").alias("seller_id"), F.col("id").alias("city"))
    return lines, sellers.union(spark.createDataFrame([("big", -1), ("big", -2), (None, -3)], "seller_id string, city bigint"))


def test_a_seller_with_half_of_all_lines_gives_the_same_rows_in_even_tasks(spark):
    lines, sellers = _sold(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        hot = hot_keys(lines, "seller_id")["seller_id"]
        assert [tuple(row) for row in hot.collect()] == [("big", 8)]
        spread, plain = spread_join(lines, sellers, "seller_id", hot), lines.join(sellers, "seller_id")
        assert spread.columns == plain.columns
        assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
        largest = [max(row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()) for df in (spread, plain)]
        total = plain.count()
        assert largest[1] > total / 2 and largest[0] < total / 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_rows_have_no_hot_keys(spark):
    lines, sellers = _sold(spark)
    hot = hot_keys(lines.limit(0), "seller_id", "line")
    assert hot["seller_id"].isEmpty() and hot["line"].isEmpty()
    assert spread_join(lines.limit(0), sellers, "seller_id", hot["seller_id"]).isEmpty()
