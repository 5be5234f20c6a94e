"""Delimited text, line and JSON-array file readers.

Each reader declares its schema or its parsing rule, so a file never changes
the types it yields. Month ids in series files stay strings (``1900.10`` must
not become ``1900.1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json_text import json_elements
from tessera.operators.fetches import element_fields

EQUITY_TSV_SCHEMA = "month_id string, level double, annual_dividend double"
INFLATION_TSV_SCHEMA = "month_id string, cpi double"


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with column types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=False, inferSchema=True)


def labelled_csv_scan(spark: SparkSession, path: str, feature_fields: list[int], label_field: int,
                      missing_mark: str | None = "?") -> DataFrame:
    """Headerless CSV read as strings: ``features`` (array of doubles from the listed
    0-based fields) and ``label`` (string). Rows with the missing mark in a feature
    field are dropped; an empty field is null in its place, and its row is kept."""
    raw = spark.read.csv(path, header=False, inferSchema=False)
    names = raw.columns
    cols = [F.col(names[i]) for i in feature_fields]
    complete = raw
    for c in cols if missing_mark is not None else []:
        complete = complete.where(~F.trim(c).eqNullSafe(F.lit(missing_mark)))
    return complete.select(F.array(*[c.try_cast("double") for c in cols]).alias("features"),
                           F.col(names[label_field]).alias("label"))


def text_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); blank lines are kept."""
    return spark.read.text(path)


def tsv_series_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Tab-separated monthly series; the first line is a header and is skipped whatever
    its separators."""
    return spark.read.csv(path, sep="\t", header=True, schema=schema)


def market_series_scan(spark: SparkSession, equity_path: str, inflation_path: str) -> DataFrame:
    """Monthly values of all indexes and regions: ``kind`` ('equity' or 'inflation'), ``series_code``,
    ``month_id``, ``value`` and ``annual_dividend`` (null for inflation). Each series has its own
    files in a folder ``index_code=<code>`` or ``region_code=<code>``."""
    equity = tsv_series_scan(spark, equity_path, f"{EQUITY_TSV_SCHEMA}, index_code string")
    inflation = tsv_series_scan(spark, inflation_path, f"{INFLATION_TSV_SCHEMA}, region_code string")
    return equity.select(F.lit("equity").alias("kind"), F.col("index_code").alias("series_code"), "month_id",
                         F.col("level").alias("value"), "annual_dividend").unionByName(
        inflation.select(F.lit("inflation").alias("kind"), F.col("region_code").alias("series_code"), "month_id",
                         F.col("cpi").alias("value"), F.lit(None).cast("double").alias("annual_dividend")))


def json_array_scan(spark: SparkSession, path: str) -> DataFrame:
    """Each file holds one JSON array (possibly over many lines): one all-string row per
    element with its 0-based position, the file it came from and any partition
    columns of the folder layout."""
    whole = spark.read.text(path, wholetext=True)
    keep = [c for c in whole.columns if c != "value"]
    return (whole.select(*keep, F.col("_metadata.file_path").alias("file"),
                         F.posexplode(json_elements("value")).alias("pos", "e"))
            .select(*keep, "file", "pos", *element_fields("e")))
