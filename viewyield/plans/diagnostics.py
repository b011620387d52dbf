"""Jobs that question the revenue-per-view estimates: their precision, their change, and what distorts them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, RunConfig
from viewyield.functions.columns import bucket_of
from viewyield.functions.tdist import precision_pvalue, replicates_needed
from viewyield.operators import attribution as A
from viewyield.plans.common import clean_logs
from viewyield.plans.ingest import daily_cpm_from_logs
from viewyield.plans.revenue import flagship_stats
from viewyield.sources.tables import load_table

# The two periods compared: the last two whole months of the logs.
BEFORE = (date(2025, 10, 1), date(2025, 10, 31))
AFTER = (date(2025, 11, 1), date(2025, 11, 30))

_MICROS_PER_HOUR = 3_600_000_000


def replicates_needed_for_precision(spark: SparkSession, data_dir: str,
                                    config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """How many buckets, and how many days, would make each product's estimate reliable at 10%.

    Assumes that the spread between replicates stays as it is. Days are null for
    products with revenue on none, or with fewer than two.
    """
    buckets = flagship_stats(spark, data_dir, config).select(
        "item_id", "cpm_avg", "n", replicates_needed("cpm_avg", "sd").alias("buckets_needed"))
    days = A.item_stats(daily_cpm_from_logs(spark, data_dir, config), with_array=False).select(
        "item_id", replicates_needed("cpm_avg", "sd").alias("days_needed"))
    return buckets.join(days, "item_id", "left")


def revenue_per_view_change(spark: SparkSession, data_dir: str, before: tuple[date, date] = BEFORE,
                            after: tuple[date, date] = AFTER, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Change of each product's revenue per view between two periods, tested over paired user buckets.

    Attribution stays within a period. The periods may not overlap.
    """
    if before[0] <= after[1] and after[0] <= before[1]:
        raise ValueError("the two periods overlap")
    whole = config.with_(start=min(before[0], after[0]), end=max(before[1], after[1]))
    logs = clean_logs(spark, data_dir, whole)
    period = (F.when(F.col("day").between(*map(F.lit, before)), "before")
              .when(F.col("day").between(*map(F.lit, after)), "after"))
    views, cpc, cpa = (log.withColumn("period", period).where("period is not null")
                       for log in (logs.views, logs.cpc, logs.cpa))
    pairs = A.viewed_pairs(A.pair_totals(views, cpc, cpa, extra_keys=["period"]))
    buckets = A.bucket_cpm(pairs.withColumn("bucket", bucket_of("user_key", config.n_groups)), extra_keys=["period"])
    paired = buckets.groupBy("item_id", "bucket").agg(
        *[F.max(F.when(F.col("period") == p, F.col("cpm"))).alias(p) for p in ("before", "after")]).dropna(
        subset=["before", "after"])
    stats = paired.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("before").alias("cpm_before"), F.avg("after").alias("cpm_after"),
        F.stddev_samp(F.col("after") - F.col("before")).alias("sd")).where(F.col("n") > config.min_n)
    changed = stats.withColumn("change", F.col("cpm_after") - F.col("cpm_before"))
    # A shift of 100 percent of the change is the change itself: the test of a mean difference of zero.
    return changed.select("item_id", "n", "cpm_before", "cpm_after", "change", "sd",
                          precision_pvalue("change", "sd", "n", threshold_pct=100).alias("pvalue"))


def staff_traffic_effect(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each product's revenue per view with and without the visits of staff members.

    Staff are the users with a staff click in either click log. Cleaning removes
    those clicks, but not the page views of the same people.
    """
    logs = clean_logs(spark, data_dir, config)
    clicks = [load_table(spark, data_dir, log).where("state = 0 and user_key <> ''").select("user_key")
              for log in ("cpc_clicks", "cpa_clicks")]
    staff = clicks[0].unionByName(clicks[1]).distinct().withColumn("staff", F.lit(True))
    pairs = A.viewed_pairs(A.pair_totals(logs.views, logs.cpc, logs.cpa)).join(staff, "user_key", "left")
    is_staff = F.col("staff").isNotNull()

    def total(column, kept=F.lit(True)):
        return F.sum(F.when(kept, F.coalesce(column, F.lit(0))))

    def cpm(kept):
        return F.try_divide(total("cpa_revenue", kept) + total("cpc_revenue", kept), total("n_views", kept))

    buckets = pairs.groupBy("item_id", bucket_of("user_key", config.n_groups).alias("bucket")).agg(
        total("n_views").alias("views"), F.coalesce(total("n_views", is_staff), F.lit(0)).alias("staff_views"),
        cpm(F.lit(True)).alias("cpm"), cpm(~is_staff).alias("cpm_no_staff"))
    stats = buckets.groupBy("item_id").agg(
        F.sum("views").alias("views"), F.sum("staff_views").alias("staff_views"), F.avg("cpm").alias("cpm_avg"),
        F.avg("cpm_no_staff").alias("cpm_avg_no_staff"), F.count(F.lit(1)).alias("n"))
    return A.filter_min_sample(stats, config.min_n).drop("n")


def attribution_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and revenue by the whole days since the user's latest view of the product.

    ``match`` is ``before`` when a view came first, ``after`` when all views came
    later than the click (attribution ignores time, so they count all the same)
    and ``none`` without a view. Each (user, product) pair is searched hour by
    hour, and earlier hours are carried along as one row each, so a pair with
    very many views is never sorted in one task.
    """
    logs = clean_logs(spark, data_dir, None)
    pair = ["user_key", "item_id"]
    keys = [*pair, F.floor(F.unix_micros("ts") / F.lit(_MICROS_PER_HOUR)).alias("hour")]
    clicks = logs.cpc.select(*pair, "ts", "revenue").unionByName(logs.cpa.select(*pair, "ts", "revenue"))
    none = F.lit(None)
    events = (logs.views.select(*pair, "ts").distinct()
              .select(*keys, "ts", F.col("ts").alias("viewed"), none.cast("double").alias("revenue"))
              .unionByName(clicks.select(*keys, "ts", none.cast("timestamp").alias("viewed"),
                                         F.coalesce("revenue", F.lit(0.0)).alias("revenue"))))
    # A view at the very time of the click counts as earlier: the frame is by value, so it takes in ties.
    so_far = Window.partitionBy(*pair, "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicked = events.withColumn("latest", F.max("viewed").over(so_far)).where("revenue is not null")

    of_pair = Window.partitionBy(*pair)
    hours = events.groupBy(*pair, "hour").agg(F.max("viewed").alias("viewed")).select(
        *pair, "hour",
        F.max("viewed").over(of_pair.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.max("viewed").over(of_pair).isNotNull().alias("has_view"))
    latest = F.coalesce("latest", "earlier")
    matched = clicked.join(hours, [*pair, "hour"]).select(
        F.when(latest.isNotNull(), "before").when(F.col("has_view"), "after").otherwise("none").alias("match"),
        F.floor((F.unix_micros("ts") - F.unix_micros(latest)) / F.lit(24 * _MICROS_PER_HOUR)).alias("lag_days"),
        "revenue")
    return matched.groupBy("match", "lag_days").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("revenue").alias("revenue"))
