"""Loading the analysis tables with their declared schemas.

A table ``name`` lives at ``<data_dir>/<name>.parquet``: a Parquet file or a
directory of Parquet files, for example one partitioned by ``day``. Scans bound
the ``day`` column with literals so Spark prunes partitions and pushes the
range into the Parquet reader.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewyield.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail unless the stored columns and types equal the declared schema.

    Only the Parquet footer is read. Nullability is not compared: every column
    is treated as nullable. Neither is the order of columns: in a table written
    by day, the day column comes last.
    """
    stored = spark.read.parquet(path).schema
    if sorted(_comparable(stored)) != sorted(_comparable(declared)):
        raise ValueError(
            f"schema of {path} differs from the declared one:\n"
            f"  stored:   {_comparable(stored)}\n  declared: {_comparable(declared)}")


def load_table(spark: SparkSession, data_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read one table with its declared schema (optionally verified first)."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Changes when a file of these tables is added, removed or replaced; reads the file listing only."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, n) for n in names])
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.select(listed.alias("file")).agg(F.sum("file"), F.count("file")).first())


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def scan_date_range(log: DataFrame, start, end) -> DataFrame:
    """Rows of a day-partitioned log with ``start <= day <= end``."""
    return log.where(F.col("day").between(_as_date(start), _as_date(end)))


def scan_hour(log: DataFrame, day, hour: int) -> DataFrame:
    """Rows of one partition hour of one partition day."""
    return log.where((F.col("day") == _as_date(day)) & (F.col("hour") == F.lit(hour)))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A directory is watched for new files. A single Parquet file is matched
    through a one-name glob, since file streams list a directory or a pattern.
    """
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        path = os.path.join(head, "{" + tail + "}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
