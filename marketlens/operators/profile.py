"""Profiling operators: shape, null counts, duplicates and per-column summaries.

Each operator scans a table once with one aggregate and unpivots the
one-row result into long form; string and numeric summaries group the
unpivoted values so that every column of a table is profiled in the same
pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stats import _Region, select_in_regions


def _unpivot(one_row: DataFrame, entries: list) -> DataFrame:
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_overview(df: DataFrame, table: str) -> DataFrame:
    """Per column: position, name, declared type, non-null count and table rows."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    return _unpivot(stats, entries)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows where each column is null (blank text is not null)."""
    fields = df.schema.fields
    stats = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(fields)]
    return _unpivot(stats, entries)


def duplicate_count(df: DataFrame, table: str) -> DataFrame:
    """All rows and the rows that repeat an earlier row in every column (nulls equal).

    Copies are counted per distinct row with map-side partial aggregation,
    so a row repeated across a large share of the table stays cheap.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("_distinct")).select(
        F.lit(table).alias("table_name"), "rows", (F.col("rows") - F.col("_distinct")).alias("duplicates"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(col).distinct()


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def describe_strings(df: DataFrame, table: str) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties to the
    smallest in code-point order) and its frequency; top is null and freq 0 without values."""
    spark = df.sparkSession
    cols = _string_columns(df)
    if not cols:
        return spark.createDataFrame([], "table_name string, column_name string, count bigint, distinct bigint, top string, freq bigint")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                         for c in cols])).alias("e")).select("e.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", order).alias("top"), F.max("n").alias("freq"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "top", F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq"))


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(tables: dict[str, DataFrame], probs: Sequence = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of every numeric
    column of the given tables, all as double.

    All columns are unpivoted into one ``(column id, value)`` table so that a
    single distributed selection finds every quartile: a value's rank inside
    its column is its rank in ``(column id, value)`` order minus the rows of
    the columns before it.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, c) for t, df in tables.items() for c in numeric_columns(df)]
    parts = []
    for t, df in tables.items():
        entries = [F.struct(F.lit(i).alias("cid"), F.col(c).cast("double").alias("v"))
                   for i, (tt, c) in enumerate(columns) if tt == t]
        if entries:
            parts.append(df.select(F.explode(F.array(*entries)).alias("e")).select("e.cid", "e.v"))
    long = reduce(DataFrame.unionByName, parts).where(F.col("v").isNotNull())
    # Every selection round scans the values again: keep them for the job.
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    moments = long.groupBy("cid").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.approx_count_distinct("v").alias("distinct"))
    stats_rows = {row["cid"]: row for row in moments.collect()}
    counts = {cid: int(row["count"]) for cid, row in stats_rows.items()}
    moments = spark.createDataFrame(
        [(cid, r["count"], r["mean"], r["std"], r["min"], r["max"]) for cid, r in stats_rows.items()],
        "cid int, count bigint, mean double, std double, min double, max double")
    # One bracket per column, bounded by its own minimum and maximum.
    offsets, running = {}, 0
    regions = []
    for cid in range(len(columns)):
        offsets[cid] = running
        n = counts.get(cid, 0)
        if n:
            row = stats_rows[cid]
            ranks = set()
            for p in probs:
                pos = p * (n - 1)
                lo = int(pos)
                ranks.add(running + lo + 1)
                if pos != lo:
                    ranks.add(running + lo + 2)
            regions.append(_Region((cid, row["min"]), (cid, row["max"]), running, n,
                                   max(1, int(row["distinct"])), sorted(ranks)))
        running += n
    try:
        at = select_in_regions(long.select("cid", "v"), ["cid", "v"], regions)
    finally:
        long.unpersist()
    rows = []
    for cid, (t, c) in enumerate(columns):
        n = counts.get(cid, 0)
        qs = []
        for p in probs:
            if n == 0:
                qs.append(None)
                continue
            pos = p * (n - 1)
            lo = int(pos)
            a = at[offsets[cid] + lo + 1][1]
            b = at[offsets[cid] + lo + 2][1] if pos != lo else a
            qs.append(a + (b - a) * float(pos - lo))
        rows.append((cid, t, c, *qs))
    quartiles = spark.createDataFrame(rows, "cid int, table_name string, column_name string, p25 double, p50 double, p75 double")
    return quartiles.join(moments, "cid", "left").select(
        "table_name", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max")
