"""Profiling jobs over the nine source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile
from . import prepared


def _each_table(spark: SparkSession, folder: str, op) -> DataFrame:
    src = prepared.load(spark, folder)
    return reduce(DataFrame.unionByName, [op(df, name) for name, df in src.items()])


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and column: declared type, non-null count and table row count."""
    return _each_table(spark, folder, profile.table_overview)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of every source table."""
    return _each_table(spark, folder, profile.null_counts)


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact repeated rows per source table."""
    return _each_table(spark, folder, profile.duplicate_count)


def string_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of every text column."""
    return _each_table(spark, folder, profile.describe_strings)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    return profile.describe_numeric(prepared.load(spark, folder))


def distinct_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct order status texts, null included."""
    return profile.distinct_values(prepared.load(spark, folder, "shop_orders")["shop_orders"], "order_status")
