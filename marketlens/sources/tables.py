"""Reading the source tables with declared types (parquet and CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import ALL_SCHEMAS, SOURCE_TABLES

# Text that pandas' CSV reader treats as a missing value by default; a CSV
# export of the marketplace is read with the same list.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The CSV parser reports an unquoted empty field as this marker and a quoted
# empty field as empty text, so nulls and empty text read back apart.
UNQUOTED_EMPTY = "\u0001"

# Only the reviews export holds free text with quoted line breaks; other
# CSV files stay splittable.
MULTILINE_TABLES = frozenset({"order_reviews"})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by null in every double or float column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet source table ``{folder}/{name}.parquet`` with its declared schema.

    A file whose column types disagree with the declared schema, or that lacks
    one of its columns, fails the read.
    """
    schema, path = ALL_SCHEMAS[name], f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    missing = set(schema.names).difference(table.columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    if any(table.schema[field.name].dataType != field.dataType for field in schema):
        table = spark.read.schema(schema).parquet(path)
    return nan_to_null(table.select(schema.names))


def read_sources(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The named source tables of ``folder`` as lazily read DataFrames."""
    return {name: read_table(spark, folder, name) for name in names}


def read_csv_table(spark: SparkSession, path: str | list[str], schema: T.StructType, multiline: bool = False,
                   exact: bool = False) -> DataFrame:
    """Headered CSV files or folders read with a declared schema.

    Quoted fields may hold commas, doubled quotes and (with ``multiline``)
    line breaks.  The tokens of ``CSV_NULL_TOKENS`` read as null, or with
    ``exact`` only empty fields without quotes, so that all text stays.  Every
    other value is cast to its declared type, and text that cannot be read as
    that type fails the job, whatever the session's ANSI setting.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", UNQUOTED_EMPTY if exact else None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if not exact:
            c = F.when(c.isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(c)
        if not isinstance(field.dataType, T.StringType):
            typed = c.try_cast(field.dataType)
            bad = F.raise_error(F.concat(F.lit(f"{field.name} cannot hold "), c))
            c = F.when(c.isNotNull() & typed.isNull(), bad).otherwise(typed)
        cols.append(c.alias(field.name))
    return nan_to_null(raw.select(*cols))


def read_csv_sources(spark: SparkSession, folder: str, files: dict[str, str | list[str]] | None = None,
                     exact: bool = False) -> dict[str, DataFrame]:
    """Source tables from CSV exports; ``files`` maps table name to file name, or to those of its parts."""
    files = files or {name: f"{name}.csv" for name in SOURCE_TABLES}
    paths = {name: [f"{folder.rstrip('/')}/{part}" for part in ([file] if isinstance(file, str) else file)] for name, file in files.items()}
    return {name: read_csv_table(spark, own, ALL_SCHEMAS[name], exact or name in MULTILINE_TABLES, exact) for name, own in paths.items()}
