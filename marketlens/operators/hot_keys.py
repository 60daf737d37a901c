"""Inner joins on keys of which a few hold a large share of all rows.

A hash join sends all rows of a key to one task.  Here a key that would fill
more than one task's share is found by a heavy-hitter count, its rows are dealt
over as many tasks as they need, and each of these gets a copy of the key's
rows on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that no table has.
DEAL, SHARES = "task of hot key", "tasks of hot key"
TRACKED_PER_TASK, MOST_TRACKED = 100, 1_000_000


def hot_keys(rows: DataFrame, *keys: str) -> dict[str, DataFrame]:
    """For each key column, its values with more rows than one task's share, and the tasks they need.

    One pass without a shuffle of the rows.  With n shuffle partitions fewer than n
    values can hold more than 1/n of the rows, so the result is always small.
    Nulls never match and are left out.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(TRACKED_PER_TASK * tasks, MOST_TRACKED)
    found = rows.agg(F.count("*"), *[F.expr(f"approx_top_k(`{key}`, {min(tasks, tracked)}, {tracked})") for key in keys]).first()
    hot = {}
    for key, items in zip(keys, found[1:]):
        needed = [(item["item"], -(-item["count"] * tasks // found[0])) for item in items if item["item"] is not None]
        schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, `{SHARES}` bigint"
        hot[key] = spark.createDataFrame([row for row in needed if row[1] > 1], schema)
    return hot


def spread_join(rows: DataFrame, entries: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``rows.join(entries, key)`` with the rows of ``hot`` keys dealt over several tasks by their content.

    ``hot`` is broadcast: it has fewer rows than there are shuffle partitions.
    """
    hot, shares = F.broadcast(hot), F.coalesce(F.col(SHARES), F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn(DEAL, F.pmod(F.xxhash64(*rows.columns), shares)).drop(SHARES)
    copied = entries.join(hot, key, "left").withColumn(DEAL, F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop(SHARES)
    return dealt.join(copied, [key, DEAL]).drop(DEAL)
