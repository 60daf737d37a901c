"""Cleaning operators: null drops, fills, deduplication, payment rules, features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, total_order_value


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``.

    Written as ``IS NOT NULL`` conditions so the scan receives them as pushed
    filters.
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by fixed values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each group of rows equal in every column (nulls equal).

    Copies collapse map-side before the shuffle, so a group of copies that
    holds a large share of the table costs one row per partition to move.
    """
    return df.dropDuplicates()


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def drop_invalid_payments(df: DataFrame, type_col: str = "payment_type", value_col: str = "payment_value") -> DataFrame:
    """Drop rows typed ``not_defined`` with value 0; a null in either keeps the row."""
    invalid = F.col(type_col).eqNullSafe("not_defined") & F.col(value_col).eqNullSafe(F.lit(0))
    return df.where(~invalid)


def normalized_name(name: str) -> str:
    """Trim surrounding white space, lower-case, then each space becomes ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns in one step."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def add_order_features(master: DataFrame) -> DataFrame:
    """Add ``delivery_time`` (floored days, null if undelivered), ``total_order_value``,
    ``order_month`` and ``order_year`` of the purchase."""
    return master.withColumns({
        "delivery_time": elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"),
        "total_order_value": total_order_value("price", "freight_value"),
        "order_month": F.month("order_purchase_timestamp"),
        "order_year": F.year("order_purchase_timestamp"),
    })
