"""Codes of texts: the place of each text among its column's distinct values.

The values are ranked where they lie: sorted ranges of them are numbered in their
tasks, and each range adds how many values stand before it.  Only the number of
values per range reaches the driver, so a column may hold any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_BITS = 33  # of monotonically_increasing_id; the bits above them number the partition


def text_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``name, value, code``: the distinct values of each text column with codes from 0, in code-point order.

    Nulls have no code.  Needs a checkpoint folder.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in columns]))
    values = df.select(entries.alias("entry")).select("entry.*").where("value is not null").distinct().checkpoint()
    placed = (values.repartitionByRange("name", "value").sortWithinPartitions("name", "value")
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("place", ROW_BITS)
    ends = placed.groupBy("name", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("values")).orderBy("name", "part").collect()
    before, starts = {}, []
    for name, number, first, count in ends:
        starts.append((name, number, before.get(name, 0) - first))
        before[name] = before.get(name, 0) + count
    offsets = df.sparkSession.createDataFrame(starts, "name string, part bigint, shift bigint")
    return placed.withColumn("part", part).join(offsets, ["name", "part"]).select("name", "value", (F.col("place") + F.col("shift")).cast("int").alias("code"))


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the texts of each column by their codes; nulls stay."""
    codes = text_codes(df, columns)
    names = df.columns
    for name in columns:
        own = codes.where(F.col("name") == name).select(F.col("value").alias(f"{name} as text"), F.col("code").alias(f"{name} as code"))
        df = df.join(own, F.col(f"`{name}`") == F.col(f"`{name} as text`"), "left").drop(name, f"{name} as text").withColumnRenamed(f"{name} as code", name)
    return df.select(*names)
