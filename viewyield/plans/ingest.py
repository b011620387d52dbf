"""Ingestion jobs and tables derived from the raw logs."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, RunConfig
from viewyield.functions.columns import cpa_click_kept, cpc_click_kept, cpc_revenue
from viewyield.operators import attribution as A
from viewyield.operators.ingest import split_clicks, split_views, write_day_partitions
from viewyield.plans.common import clean_logs
from viewyield.session import job_dir, source_tag
from viewyield.sources.tables import load_table


def _only_days(df: DataFrame, days: Sequence[date] | None) -> DataFrame:
    return df if days is None else df.where(F.col("day").isin(list(days)))


def view_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    days: Sequence[date] | None = None) -> DataFrame:
    """Clean day-partitioned table of product views from the raw access log.

    The input is checked against the declared schema first. Rejected rows go
    to ``quarantine`` with the rules they failed. Passing ``days`` re-ingests
    those days only, replacing their partitions and leaving the others.
    """
    root = out_dir or job_dir(spark, "ingest", "views", source_tag(data_dir))
    access = _only_days(load_table(spark, data_dir, "page_views", check=True), days)
    clean, rejected = split_views(access)
    write_day_partitions(clean, os.path.join(root, "clean"), days)
    write_day_partitions(rejected, os.path.join(root, "quarantine"), days)
    # Read with the written schema: a table with no clean rows has no files.
    return spark.read.schema(clean.schema).parquet(os.path.join(root, "clean")).select(
        "day", "hour", "ts", "user_key", "path", "item_id")


def click_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     days: Sequence[date] | None = None) -> DataFrame:
    """One clean day-partitioned table of priced clicks from both click logs."""
    root = out_dir or job_dir(spark, "ingest", "clicks", source_tag(data_dir))
    cpc_clean, cpc_rejected = split_clicks(
        _only_days(load_table(spark, data_dir, "cpc_clicks", check=True), days), "cpc")
    cpa_clean, cpa_rejected = split_clicks(
        _only_days(load_table(spark, data_dir, "cpa_clicks", check=True), days), "cpa")
    clean = cpc_clean.unionByName(cpa_clean)
    write_day_partitions(clean, os.path.join(root, "clean"), days)
    write_day_partitions(cpc_rejected, os.path.join(root, "quarantine", "cpc_clicks"), days)
    write_day_partitions(cpa_rejected, os.path.join(root, "quarantine", "cpa_clicks"), days)
    return spark.read.schema(clean.schema).parquet(os.path.join(root, "clean")).select(
        "channel", "click_id", "day", "ts", "user_key", "item_id", "revenue")


def daily_cpm_from_logs(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Daily revenue per view per product, built from the raw logs.

    Attribution works within a day: a (user, product) pair's clicks of a day
    count toward its views of the same day. Per (product, day) with a clean
    view: ``cpm = attributed revenue / views``, with the views and revenue.
    """
    logs = clean_logs(spark, data_dir, config)
    pairs = A.viewed_pairs(A.pair_totals(logs.views, logs.cpc, logs.cpa, extra_keys=["day"]))
    revenue = (F.sum(F.coalesce("cpa_revenue", F.lit(0.0)))
               + F.sum(F.coalesce("cpc_revenue", F.lit(0.0))))
    per_day = pairs.groupBy("item_id", "day").agg(F.sum("n_views").alias("views"), revenue.alias("revenue"))
    return per_day.select("item_id", "day", (F.col("revenue") / F.col("views")).alias("cpm"),
                          "views", "revenue")


# Look-back windows, in days before the end of the span, of the windowed variants.
OFFER_WINDOWS = {"15": 15, "30": 30, "45": 45}


def offer_features_build(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per-product averages of click bid and action fee for the variants all, 15, 30, 45, se and fe.

    ``bid`` is the currency price of a paid click; ``fee`` the fee share of an
    action click. Variants ``all``, ``15``, ``30`` and ``45`` average every
    click with a known product and amount over the span or its last 15, 30
    or 45 days; ``bid_se`` and ``fee_fe`` average only the clean clicks that
    the revenue jobs keep. One shuffle: both logs are unioned and aggregated
    by product with conditional averages.
    """
    def window(n_days: int):
        return F.col("day") > F.date_sub(F.lit(config.end), n_days)

    def span(log: str) -> DataFrame:
        return load_table(spark, data_dir, log).where(
            F.col("day").between(F.lit(config.start), F.lit(config.end)) & (F.col("item_id") > 0))
    none = F.lit(None).cast("double")
    rows = (span("cpc_clicks").select("item_id", "day", cpc_revenue("price").alias("bid"), none.alias("fee"),
                                      cpc_click_kept(config.placements).alias("kept"))
            .unionByName(span("cpa_clicks").select("item_id", "day", none.alias("bid"),
                                                   F.col("fee").cast("double").alias("fee"),
                                                   cpa_click_kept(config.placements).alias("kept"))))
    aggs = [F.avg("bid").alias("bid_all"), F.avg("fee").alias("fee_all")]
    for name, n_days in OFFER_WINDOWS.items():
        aggs += [F.avg(F.when(window(n_days), F.col("bid"))).alias(f"bid_{name}"),
                 F.avg(F.when(window(n_days), F.col("fee"))).alias(f"fee_{name}")]
    aggs += [F.avg(F.when(F.col("kept"), F.col("bid"))).alias("bid_se"),
             F.avg(F.when(F.col("kept"), F.col("fee"))).alias("fee_fe")]
    return rows.groupBy("item_id").agg(*aggs)
