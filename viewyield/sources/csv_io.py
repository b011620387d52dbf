"""CSV exchange of statistics: exports with a header, imports with a schema.

Folders are written by Spark as part files; ``mode="overwrite"`` replaces an
earlier export of the same folder. Arrays, which CSV cannot hold, are written
as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, null_token: str | None = None,
              partition_by: list[str] | None = None) -> None:
    """Write a CSV folder with a header, replacing old output."""
    writer = _csv_ready(df).write.mode("overwrite").option("partitionOverwriteMode", "static").option("header", True)
    if null_token is not None:
        writer = writer.option("nullValue", null_token)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_stats_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_token: str | None = None) -> DataFrame:
    """Read exported statistics with a header; the schema is declared or inferred.

    A leading unnamed row-label column (``_c0``) is dropped.
    """
    reader = spark.read.option("header", True)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.drop("_c0") if "_c0" in df.columns else df


def read_offers_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    null_token: str = "NULL") -> DataFrame:
    """Read offer features in which a token (``NULL`` by default) means missing."""
    return read_stats_csv(spark, path, schema, null_token)


def export_runs(stats: DataFrame, path: str, null_token: str | None = "NULL") -> None:
    """Write run statistics as one CSV export per run, in folders ``run_id=<id>``."""
    write_csv(stats, path, null_token=null_token, partition_by=["run_id"])


def read_runs(spark: SparkSession, path: str, schema: T.StructType,
              run_ids: list[int] | None = None, null_token: str | None = "NULL") -> DataFrame:
    """Read per-run exports, each row tagged with the run id taken from its folder name.

    ``schema`` describes the export's own columns; ``run_id`` comes from the
    ``run_id=<id>`` folder, so runs can be added without touching the files.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.IntegerType())])
    df = read_stats_csv(spark, path, full, null_token)
    if run_ids is not None:
        df = df.where(F.col("run_id").isin(list(run_ids)))
    return df.select("run_id", *[f.name for f in schema.fields])
