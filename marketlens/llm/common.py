"""What the operators share: reading tables, batch bounds and plain text handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library, and bound what one receives at once.

    Texts differ a thousandfold in length, so batches are bounded by bytes too.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; a null text stays null.

    Texts without other letters take Spark's own ``lower``, which is several
    times faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
