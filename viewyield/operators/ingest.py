"""Ingestion of raw logs into clean day-partitioned tables with a quarantine.

Re-ingesting some days replaces exactly those day folders of the clean table
and of the quarantine, also where a day has no rows any more.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.functions.columns import cpa_revenue, cpc_revenue, request_path, request_product_id
from viewyield.operators.audits import click_rule_failures, view_rule_failures


def write_day_partitions(df: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Write partitioned by ``day``: the whole table, or the folders of ``days`` alone."""
    if days is None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
        return
    for day in days:
        df.where(F.col("day") == F.lit(day)).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")


def split_views(access: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean product views, rejected rows with the rules they failed)."""
    checked = access.withColumn("failed_rules", view_rule_failures())
    clean = (checked.where(F.size("failed_rules") == 0)
             .select("day", "hour", "ts", "user_key", request_path("request").alias("path"),
                     request_product_id("request").alias("item_id")))
    return clean, checked.where(F.size("failed_rules") > 0)


def split_clicks(clicks: DataFrame, channel: str) -> tuple[DataFrame, DataFrame]:
    """(priced clean clicks of one channel, rejected rows with the rules they failed)."""
    action = channel == "cpa"
    checked = clicks.withColumn("failed_rules", click_rule_failures(action))
    revenue = cpa_revenue("offer_price", "fee") if action else cpc_revenue("price")
    clean = checked.where(F.size("failed_rules") == 0).select(
        F.lit(channel).alias("channel"), "click_id", "day", "ts", "user_key", "item_id",
        revenue.alias("revenue"))
    return clean, checked.where(F.size("failed_rules") > 0)
