"""Audit and monitoring jobs over the three logs."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, RunConfig
from viewyield.functions.columns import is_numeric_key, request_product_id, view_kept
from viewyield.operators import attribution as A
from viewyield.operators import audits as U
from viewyield.plans.common import clean_logs
from viewyield.session import job_dir, source_tag
from viewyield.sources.tables import load_table, scan_date_range, scan_hour

# Spot-check slice and orphan-trace day of the audits.
AUDIT_DAY = date(2025, 11, 10)
AUDIT_HOUR = 3
ORPHAN_DAY = date(2025, 11, 15)
# The crawler key whose rows the trace shows.
TRACE_USER = "1000000011600000000"


def hourly_view_slice(spark: SparkSession, data_dir: str, day: date = AUDIT_DAY,
                      hour: int = AUDIT_HOUR) -> DataFrame:
    """All access-log rows of one partition hour of one partition day."""
    return scan_hour(load_table(spark, data_dir, "page_views"), day, hour)


def distinct_successful_users(spark: SparkSession, data_dir: str, day: date = AUDIT_DAY,
                              hour: int = AUDIT_HOUR) -> DataFrame:
    """Distinct user keys with a successful request in one hour, junk keys included."""
    return U.distinct_users(hourly_view_slice(spark, data_dir, day, hour))


def bucket_balance_audit(spark: SparkSession, data_dir: str, day: date = AUDIT_DAY,
                         hour: int = AUDIT_HOUR, n_groups: int = 90) -> DataFrame:
    """Distinct successful users per bucket in one hour; counts sum to the distinct users."""
    return U.bucket_distribution(distinct_successful_users(spark, data_dir, day, hour), n_groups)


def approx_bucket_distribution(spark: SparkSession, data_dir: str, n_groups: int = 90) -> DataFrame:
    """Approximate distinct successful users per bucket over the whole log."""
    return U.approx_bucket_distribution(load_table(spark, data_dir, "page_views"), n_groups)


def orphan_user_trace(spark: SparkSession, data_dir: str, day: date = ORPHAN_DAY,
                      user_key: str = TRACE_USER) -> DataFrame:
    """All raw access-log rows of one user on one day."""
    return U.lookup_user(load_table(spark, data_dir, "page_views"), day, user_key)


def orphan_click_audit(spark: SparkSession, data_dir: str, day: date = ORPHAN_DAY) -> DataFrame:
    """Pairs with kept-click revenue on the day but no clean view that day."""
    logs = clean_logs(spark, data_dir, DEFAULT_RUN.with_(start=day, end=day))
    totals = A.pair_totals(logs.views, logs.cpc, logs.cpa)
    orphans = A.revenue_pairs(totals).where(F.col("n_views") == 0)
    return orphans.select("user_key", "item_id", "cpc_revenue", "cpa_revenue")


def orphan_revenue_share(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Revenue pairs, orphan pairs, their share and the orphan revenue."""
    logs = clean_logs(spark, data_dir, config)
    pairs = A.revenue_pairs(A.pair_totals(logs.views, logs.cpc, logs.cpa))
    orphan = F.col("n_views") == 0
    revenue = F.coalesce("cpc_revenue", F.lit(0.0)) + F.coalesce("cpa_revenue", F.lit(0.0))
    return pairs.agg(
        F.count(F.lit(1)).alias("revenue_pairs"),
        F.count_if(orphan).alias("orphan_pairs"),
        F.try_divide(F.count_if(orphan).cast("double"), F.count(F.lit(1)).cast("double")).alias("orphan_share"),
        F.coalesce(F.sum(F.when(orphan, revenue)), F.lit(0.0)).alias("orphan_revenue"),
    )


def orphan_pairs_by_reason(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Orphan pairs and their revenue, counted by why no view matched.

    One aggregation by (user, product) covers every access row of the range
    (non-clean rows under a null product) and every kept click, so each log
    is read once. The per-user facts (any row at all, any clean view) are
    window sums over a user's pairs, at most one row per product.
    """
    access = scan_date_range(load_table(spark, data_dir, "page_views"), config.start, config.end)
    logs = clean_logs(spark, data_dir, config)
    clean = view_kept(config.host_prefix, config.status)
    none, zero, one = F.lit(None).cast("double"), F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = (access.select("user_key", F.when(clean, request_product_id("request")).alias("item_id"),
                          F.when(clean, one).otherwise(zero).alias("v"), one.alias("seen"),
                          none.alias("rev"), zero.alias("clicks"))
            .unionByName(logs.cpc.select("user_key", "item_id", zero.alias("v"), zero.alias("seen"),
                                         F.col("revenue").alias("rev"), one.alias("clicks")))
            .unionByName(logs.cpa.select("user_key", "item_id", zero.alias("v"), zero.alias("seen"),
                                         F.col("revenue").alias("rev"), one.alias("clicks"))))
    pairs = rows.groupBy("user_key", "item_id").agg(
        F.sum("v").alias("n_views"), F.sum("seen").alias("n_rows"),
        F.sum(F.coalesce("rev", F.lit(0.0))).alias("revenue"), F.sum("clicks").alias("n_clicks"))
    # Two flags per user, summed map-side, so a crawler's pairs never meet in one task.
    users = pairs.groupBy(F.col("user_key").alias("user")).agg(
        (F.sum("n_rows") > 0).alias("has_rows"), (F.sum("n_views") > 0).alias("has_clean_view"))
    orphans = pairs.where(F.col("item_id").isNotNull() & (F.col("n_views") == 0) & (F.col("n_clicks") > 0))
    joined = orphans.join(users, F.col("user_key").eqNullSafe(F.col("user")))
    reason = U.orphan_reason(is_numeric_key("user_key"), F.col("has_rows"), F.col("has_clean_view"))
    return (joined.select(reason.alias("reason"), "revenue")
            .groupBy("reason").agg(F.count(F.lit(1)).alias("pairs"), F.sum("revenue").alias("revenue")))


def item_daily_views_revenue(spark: SparkSession, data_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Per (product, partition day): clean views and kept-click revenue, orphans included.

    Covers all days of the logs, or those of ``config``.
    """
    logs = clean_logs(spark, data_dir, config)
    none, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    rows = (logs.views.select("item_id", "day", F.lit(1).cast("long").alias("v"), none.alias("r"))
            .unionByName(logs.cpc.select("item_id", "day", zero.alias("v"), F.col("revenue").alias("r")))
            .unionByName(logs.cpa.select("item_id", "day", zero.alias("v"), F.col("revenue").alias("r"))))
    return rows.groupBy("item_id", "day").agg(
        F.sum("v").alias("views"), F.coalesce(F.sum("r"), F.lit(0.0)).alias("revenue"))


def daily_traffic_summary(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per day of the span: clean views, kept clicks and revenue of each channel.

    Days without traffic appear with zeros; the calendar is generated from
    the run's range, one row per day.
    """
    logs = clean_logs(spark, data_dir, config)
    none, zero, one = F.lit(None).cast("double"), F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = (logs.views.select("day", one.alias("v"), zero.alias("n_cpc"), zero.alias("n_cpa"),
                              none.alias("r_cpc"), none.alias("r_cpa"))
            .unionByName(logs.cpc.select("day", zero.alias("v"), one.alias("n_cpc"), zero.alias("n_cpa"),
                                         F.col("revenue").alias("r_cpc"), none.alias("r_cpa")))
            .unionByName(logs.cpa.select("day", zero.alias("v"), zero.alias("n_cpc"), one.alias("n_cpa"),
                                         none.alias("r_cpc"), F.col("revenue").alias("r_cpa"))))
    per_day = rows.groupBy("day").agg(F.sum("v").alias("views"), F.sum("n_cpc").alias("cpc_clicks"),
                                      F.sum("n_cpa").alias("cpa_clicks"), F.sum("r_cpc").alias("cpc_revenue"),
                                      F.sum("r_cpa").alias("cpa_revenue"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(config.start), F.lit(config.end))).alias("day"))
    out = calendar.join(per_day, "day", "left")
    return out.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "cpc_clicks", "cpa_clicks")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("cpc_revenue", "cpa_revenue")])


def log_quality_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per log and day: rows, bad users, bad items and rows rejected by any cleaning rule.

    Rejected rows are kept, with the rules they failed, in a quarantine folder
    per log, partitioned by day. The rule counts are read from that written
    quarantine and the row counts from the ``day`` column alone, so each log
    is read in full once.
    """
    target = quarantine_dir or job_dir(spark, "quarantine", "log_quality", source_tag(data_dir))
    reports = []
    for log, failures in (("page_views", U.view_rule_failures()),
                          ("cpc_clicks", U.click_rule_failures(action=False)),
                          ("cpa_clicks", U.click_rule_failures(action=True))):
        raw = load_table(spark, data_dir, log)
        path = os.path.join(target, log)
        quarantine = raw.withColumn("failed_rules", failures).where(F.size("failed_rules") > 0)
        quarantine.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
        # Read with the written schema: a log with no rejected rows leaves no files.
        rejected = spark.read.schema(quarantine.schema).parquet(path).groupBy("day").agg(
            F.count_if(F.array_contains("failed_rules", "user_key")).alias("bad_user"),
            F.count_if(F.array_contains("failed_rules", "item_id")).alias("bad_item"),
            F.count(F.lit(1)).alias("rejected"))
        rows = raw.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
        reports.append(rows.join(rejected, "day", "left").select(
            F.lit(log).alias("log"), "day", "rows",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bad_user", "bad_item", "rejected")]))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
