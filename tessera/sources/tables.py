"""Raw tables as one Parquet file (or folder) per table below a tables folder."""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; the plan stays lazy so later projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the store raises."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A tag of the files behind a table: other files, sizes or times give another tag.  Contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
    tag = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{int(tag or 0) & (1 << 64) - 1:016x}"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet; used to hand a training set from export to training."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partition(df: DataFrame, path: str, column: str, value: object, form: str = "parquet") -> None:
    """Make ``df`` the whole content of the partition ``column=value`` of the table at ``path``.

    A run that has no rows (any more) leaves an empty partition, where an
    overwrite of the partitions found in ``df`` would keep the old rows.
    """
    df.drop(column).write.mode("overwrite").format(form).save(os.path.join(path, f"{column}={quote(str(value), safe='')}"))


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Replace a stage as a temporary view, or as a stored table at ``path``.

    A stored table cuts the lineage: later stages read the written files, so a
    lost executor does not force the whole upstream plan to run again.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a stored table needs a path")
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored
    raise ValueError(f"unknown kind {kind!r}")
