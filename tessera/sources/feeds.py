"""Vendor ad feeds and the curated campaign table.

A vendor feed arrives as a JSON array per file (``<vendor>_..._.json``); the
vendor is the file name up to its first underscore.  Rows of many feeds can
also sit in one table with a ``source_file`` column; both shapes end up as the
same DataFrame of ``source_file`` plus the contract columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import path_exists

# The feed contract: field, declared type, required flag, in contract order.
FEED_CONTRACT = [
    ("campaign_id", "string", True),
    ("product", "string", False),
    ("impressions", "integer", False),
    ("clicks", "integer", False),
    ("spend", "float", False),
    ("conversions", "integer", False),
]
CONTRACT_COLUMNS = [name for name, _, _ in FEED_CONTRACT]

# The Spark type of each declared type.
CONTRACT_TYPES = {"string": T.StringType(), "integer": T.LongType(), "float": T.DoubleType(), "boolean": T.BooleanType()}


def contract_schema(contract: list[tuple[str, str, bool]]) -> T.StructType:
    """The columns that a contract declares."""
    return T.StructType([T.StructField(name, CONTRACT_TYPES[kind]) for name, kind, _ in contract])


FEED_SCHEMA = contract_schema(FEED_CONTRACT)

# Quotes are doubled inside quoted values; white space belongs to a value.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader puts for "" until it is told from a missing value, which has no quotes.
_EMPTY = "\x01empty\x01"

CURATED_SCHEMA = T.StructType([T.StructField("vendor", T.StringType())] + FEED_SCHEMA.fields)


def vendor_of(source_file: Column) -> Column:
    """File name up to the first underscore, first letter upper-case and the rest lower-case."""
    stem = F.substring_index(F.regexp_extract(source_file, r"([^/]*)$", 1), "_", 1)
    return F.concat(F.upper(stem.substr(F.lit(1), F.lit(1))), F.lower(stem.substr(F.lit(2), F.length(stem))))


def nan_as_null(col: str) -> Column:
    """Treat floating NaN as missing, the way the feeds' producers mean it."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def feed_rows(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``vendor`` plus the contract columns present, NaN spend as NULL; no casting."""
    cols = [c for c in CONTRACT_COLUMNS if c in raw.columns]
    exprs = [vendor_of(F.col("source_file")).alias("vendor")]
    for c in cols:
        exprs.append(nan_as_null(c).alias(c) if c == "spend" else F.col(c))
    return raw.select(*exprs, *(keep or []))


def read_json_feeds(spark: SparkSession, folder: str, pattern: str = "*_ads_sample.json",
                    multiline: bool = True, schema: T.StructType | None = FEED_SCHEMA) -> DataFrame:
    """Every matching feed file with its ``source_file``; a missing folder gives an empty table.

    ``multiline`` reads whole-file JSON arrays; pass False for JSON Lines, which
    Spark splits across tasks.  Without a ``schema`` the columns are those the
    files have, so that a contract check sees extra and mistyped ones.
    """
    empty = spark.createDataFrame([], T.StructType([T.StructField("source_file", T.StringType())]
                                                   + FEED_SCHEMA.fields))
    try:
        reader = spark.read.option("multiLine", multiline).option("pathGlobFilter", pattern)
        df = (reader.schema(schema) if schema else reader).json(folder)
    except AnalysisException:
        return empty
    return df.withColumn("source_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)) \
        .select("source_file", *df.columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """A header CSV table read with a schema; a missing path gives an empty table.

    Values come back as :func:`write_csv` got them.  A file is read by one task,
    as values may hold line breaks.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, emptyValue=_EMPTY).csv(path)
    return df.select(*[F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite a CSV table with a header. Writes nothing when ``df`` has no rows."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return True


def write_quality_reports(report: DataFrame, path: str) -> None:
    """One JSON report folder per vendor below ``path/by_vendor`` and a combined one in ``path/combined``."""
    report.write.mode("overwrite").partitionBy("vendor").json(os.path.join(path, "by_vendor"))
    report.coalesce(1).write.mode("overwrite").json(os.path.join(path, "combined"))
