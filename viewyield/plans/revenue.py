"""Jobs of the revenue-per-view run: cleaning, attribution and item statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, RunConfig
from viewyield.functions.columns import bucket_of, request_path
from viewyield.operators import attribution as A
from viewyield.operators.cleaning import (
    clean_cpa,
    clean_cpc,
    clean_views,
    filter_desktop_views,
    filter_valid_users,
)
from viewyield.plans.common import clean_logs
from viewyield.session import job_dir, source_tag
from viewyield.sources.tables import load_table, scan_date_range


def request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log row with its request path (query and fragment removed)."""
    access = load_table(spark, data_dir, "page_views")
    return access.select("day", "user_key", request_path("request").alias("path"))


def clean_item_views(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Successful desktop product-page views of valid users, with the product id."""
    views = clean_views(load_table(spark, data_dir, "page_views"), config)
    return views.select("day", "hour", "user_key", "item_id")


def views_per_user_item(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Clean views per (user, product) with the user's bucket."""
    views = clean_views(load_table(spark, data_dir, "page_views"), config)
    counts = A.count_views(views)
    return counts.select("user_key", "item_id", bucket_of("user_key", config.n_groups).alias("bucket"),
                         "n_views")


def user_buckets(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each distinct valid user of successful desktop requests with its bucket."""
    access = scan_date_range(load_table(spark, data_dir, "page_views"), config.start, config.end)
    users = filter_desktop_views(filter_valid_users(access), config.host_prefix, config.status)
    return (users.select("user_key").distinct()
            .select("user_key", bucket_of("user_key", config.n_groups).alias("bucket")))


def cpc_revenue_per_user_item(spark: SparkSession, data_dir: str,
                              config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Clean paid-click revenue and clicks per (user, product)."""
    logs = clean_logs(spark, data_dir, config)
    return A.sum_cpc_revenue(logs.cpc)


def cpa_revenue_per_user_item(spark: SparkSession, data_dir: str,
                              config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Clean action-click revenue and clicks per (user, product)."""
    logs = clean_logs(spark, data_dir, config)
    return A.sum_cpa_revenue(logs.cpa)


def merged_click_revenue(spark: SparkSession, data_dir: str,
                         config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Both channels' revenue per (user, product), pairs of either channel kept."""
    logs = clean_logs(spark, data_dir, config)
    totals = A.pair_totals(None, logs.cpc, logs.cpa)
    return A.revenue_pairs(totals).select("user_key", "item_id", "cpc_revenue", "cpa_revenue")


def attributed_views(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Viewed pairs with their bucket, views and click revenue of each channel."""
    logs = clean_logs(spark, data_dir, config)
    totals = A.viewed_pairs(A.pair_totals(logs.views, logs.cpc, logs.cpa))
    return totals.select("user_key", "item_id", bucket_of("user_key", config.n_groups).alias("bucket"),
                         "n_views", "cpc_revenue", "cpa_revenue")


def bucket_cpm(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Revenue per view of each product in each user bucket."""
    return A.bucket_cpm(attributed_views(spark, data_dir, config)).select(
        "item_id", "bucket", "n_users", "views", "cpm")


def item_bucket_stats(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per product: mean, deviation and count of bucket revenue per view, no cut."""
    stats = A.item_stats(bucket_cpm(spark, data_dir, config))
    return stats.select("item_id", "cpm_avg", "n", "sd", "cpm_array")


def revenue_per_view(access: DataFrame, cpc: DataFrame, cpa: DataFrame,
                     config: RunConfig = DEFAULT_RUN, with_array: bool = True) -> DataFrame:
    """Three raw logs in, per-product revenue-per-view statistics out.

    Plan: one shuffle on (user, product) for the union of the cleaned logs,
    one on (product, bucket) and one on product; every aggregation is
    combined map-side first, so hot products and hot users shrink to one
    row per task before they move.
    """
    views = clean_views(access, config)
    totals = A.viewed_pairs(A.pair_totals(views, clean_cpc(cpc, config), clean_cpa(cpa, config)))
    buckets = A.bucket_cpm(totals.withColumn("bucket", bucket_of("user_key", config.n_groups)))
    stats = A.filter_min_sample(A.item_stats(buckets, with_array=with_array), config.min_n)
    return A.stamp_run(stats, config.start, config.end)


def flagship_stats(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The flagship run's statistics as a lazy frame, neither written nor holding the bucket values."""
    return revenue_per_view(load_table(spark, data_dir, "page_views"), load_table(spark, data_dir, "cpc_clicks"),
                            load_table(spark, data_dir, "cpa_clicks"), config, with_array=False)


def run_output_path(out_dir: str, config: RunConfig) -> str:
    return os.path.join(out_dir, f"start={config.start}_end={config.end}_groups={config.n_groups}")


def revenue_per_view_by_buckets(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                                out_dir: str | None = None) -> DataFrame:
    """Flagship run: per-product statistics across user buckets, written as the run's table.

    The three logs are read with their declared schemas (checked against the
    files). The result replaces the run's earlier output, so a rerun after a
    stop gives the same table; the returned frame reads that table back.
    """
    access = load_table(spark, data_dir, "page_views", check=True)
    cpc = load_table(spark, data_dir, "cpc_clicks", check=True)
    cpa = load_table(spark, data_dir, "cpa_clicks", check=True)
    stats = revenue_per_view(access, cpc, cpa, config)
    path = run_output_path(out_dir or job_dir(spark, "revenue_per_view", source_tag(data_dir, config)), config)
    stats.write.mode("overwrite").parquet(path)
    return spark.read.schema(stats.schema).parquet(path)


def revenue_conservation_check(spark: SparkSession, data_dir: str,
                               config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Cleaned click revenue = revenue attached to views + orphan revenue.

    The total comes straight from the cleaned click rows; the two parts come
    from the per-pair attribution, so a pair lost or counted twice shows up.
    Raises ``ValueError`` if the split does not balance.
    """
    logs = clean_logs(spark, data_dir, config)
    none = F.lit(None).cast("double")
    clicks = (logs.cpc.select("revenue").unionByName(logs.cpa.select("revenue"))
              .select(F.col("revenue").alias("total"), none.alias("attributed"), none.alias("orphan")))
    totals = A.revenue_pairs(A.pair_totals(logs.views, logs.cpc, logs.cpa))
    revenue = F.coalesce("cpc_revenue", F.lit(0.0)) + F.coalesce("cpa_revenue", F.lit(0.0))
    viewed = F.col("n_views") > 0
    parts = totals.select(none.alias("total"), F.when(viewed, revenue).alias("attributed"),
                          F.when(~viewed, revenue).alias("orphan"))
    sums = clicks.unionByName(parts).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_revenue")
          for c in ("total", "attributed", "orphan")])
    gap = F.abs(F.col("total_revenue") - F.col("attributed_revenue") - F.col("orphan_revenue"))
    balanced = gap <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.col("total_revenue"))
    checked = sums.select("total_revenue", "attributed_revenue", "orphan_revenue", balanced.alias("balanced"))
    row = checked.first()
    if not row["balanced"]:
        raise ValueError(f"click revenue does not split into attributed and orphan revenue: {row}")
    return spark.createDataFrame([row], checked.schema)
