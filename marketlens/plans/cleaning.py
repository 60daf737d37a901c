"""Jobs that read, type and clean the raw exports, and audit what cleaning removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as ops
from ..operators import joins
from ..session import lasting_dir
from ..sources.schemas import SOURCE_TABLES
from ..sources.tables import read_csv_sources
from ..sources.versions import new_version, publish
from . import prepared


def ingest_raw_tables(spark: SparkSession, folder: str, out_dir: str | None = None, csv: bool = False) -> DataFrame:
    """Read the nine source tables with declared types, write a typed parquet copy of
    each, and report ``table_name, rows_read`` from the copies.

    Nothing is dropped or altered; floating NaN becomes null and a value that
    does not fit its declared type fails the read.  With ``csv`` the folder
    holds ``<table>.csv`` exports.  The copies become the current version under
    ``out_dir``, a folder that every other job accepts as its source.
    """
    version = new_version(out_dir or lasting_dir(spark, "typed", folder))
    src = read_csv_sources(spark, folder) if csv else prepared.load(spark, folder)
    counts = []
    for name in SOURCE_TABLES:
        path = f"{version}/{name}.parquet"
        src[name].write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_read"))
                      .select(F.lit(name).alias("table_name"), "rows_read"))
    publish(spark, version)
    return reduce(DataFrame.unionByName, counts)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approved orders, exact repeated rows collapsed; stale-status variants stay."""
    return prepared.clean_orders(prepared.load(spark, folder, "shop_orders")["shop_orders"])


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines within the 1.5·IQR price fences, exact repeats collapsed."""
    return prepared.clean_order_lines(prepared.load(spark, folder, "order_lines")["order_lines"])


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments as the refresh job keeps them: fences, invalid zeros out, repeats collapsed."""
    return prepared.clean_payments(prepared.load(spark, folder, "order_payments")["order_payments"])


def clean_payments_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Payments as the notebook keeps them: invalid zeros out first, then fences."""
    return prepared.clean_payments_notebook(prepared.load(spark, folder, "order_payments")["order_payments"])


def clean_products_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Products with all four dimensions, three of them median-filled, category labelled."""
    return prepared.clean_products_notebook(prepared.load(spark, folder, "products")["products"])


def fill_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with missing title and message replaced by the refresh job's labels."""
    return prepared.reviews_filled(prepared.load(spark, folder, "order_reviews")["order_reviews"])


def dedupe_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Zip-prefix points with exact repeated rows removed."""
    return prepared.dedupe_geolocation(prepared.load(spark, folder, "geolocation")["geolocation"])


def zero_value_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose value is exactly zero."""
    return ops.filter_equals(prepared.load(spark, folder, "order_payments")["order_payments"], "payment_value", 0)


def undefined_type_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows typed exactly ``not_defined``."""
    return ops.filter_equals(prepared.load(spark, folder, "order_payments")["order_payments"],
                             "payment_type", "not_defined")


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Products with English categories; untranslated ones 'Unknown', unused translations kept."""
    src = prepared.load(spark, folder, "products", "category_names")
    return joins.translate_categories(src["products"], src["category_names"])


def _step(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    rows_in = before.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = after.agg(F.count(F.lit(1)).alias("rows_out"))
    both = rows_in.select(F.lit(name).alias("step"), "rows_in").join(
        rows_out.select(F.lit(name).alias("step"), "rows_out"), "step")
    return both.select("step", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("dropped"))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts before and after each cleaning step of the refresh, and the master count."""
    src = prepared.load(spark, folder)
    lines = prepared.clean_order_lines(src["order_lines"])
    steps = [
        _step("orders", src["shop_orders"], prepared.clean_orders(src["shop_orders"])),
        _step("order_lines", src["order_lines"], lines),
        _step("payments", src["order_payments"], prepared.clean_payments(src["order_payments"])),
        _step("products", src["products"], joins.translate_categories(src["products"], src["category_names"])),
        _step("geolocation", src["geolocation"], prepared.dedupe_geolocation(src["geolocation"])),
        _step("master", lines, prepared.master_table(src)),
    ]
    return reduce(DataFrame.unionByName, steps)
