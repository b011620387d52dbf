"""Attribution of click revenue to product views and revenue per view.

Revenue earned by a (user, product) pair is attached to the pair's views over
the whole day range; time inside the range is ignored. Pairs with revenue but
no view lose it. Per (product, bucket) the revenue per view is
``(CPA revenue + CPC revenue) / views``; the product's statistic is the
unweighted mean of its bucket ratios, with buckets acting as replicates.

``pair_totals`` computes views and both revenues per pair with one shuffle, by
aggregating the union of the three cleaned logs. ``merge_revenue`` and
``attribute_revenue`` are the equivalent join form, kept for callers that
already hold per-pair totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.functions.columns import bucket_of

PAIR = ["user_key", "item_id"]


def count_views(views: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Views per (user, product); every repeated view counts."""
    return views.groupBy(*extra_keys, *PAIR).agg(F.count(F.lit(1)).alias("n_views"))


def assign_buckets(df: DataFrame, n_groups=100, column: str = "bucket") -> DataFrame:
    """Add the deterministic user bucket (null when the key prefix is no integer)."""
    return df.withColumn(column, bucket_of("user_key", n_groups))


def sum_cpc_revenue(cpc_clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """CPC revenue and kept clicks per (user, product); null prices are skipped."""
    return cpc_clean.groupBy(*extra_keys, *PAIR).agg(
        F.sum("revenue").alias("cpc_revenue"), F.count(F.lit(1)).alias("n_clicks"))


def sum_cpa_revenue(cpa_clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """CPA revenue and kept clicks per (user, product); null amounts are skipped."""
    return cpa_clean.groupBy(*extra_keys, *PAIR).agg(
        F.sum("revenue").alias("cpa_revenue"), F.count(F.lit(1)).alias("n_clicks"))


def merge_revenue(cpc_totals: DataFrame, cpa_totals: DataFrame) -> DataFrame:
    """Full outer join of the two channels; a channel the pair lacks stays null."""
    return (cpc_totals.select(*PAIR, "cpc_revenue")
            .join(cpa_totals.select(*PAIR, "cpa_revenue"), PAIR, "full"))


def attribute_revenue(view_counts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Every viewed pair with its revenue; revenue of unviewed pairs is dropped."""
    return view_counts.join(revenue, PAIR, "left")


def pair_totals(views: DataFrame | None, cpc_clean: DataFrame, cpa_clean: DataFrame,
                extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per (user, product): views, revenue and kept clicks of each channel, in one shuffle.

    Revenue sums are null when the channel has no kept click or only null
    amounts. Pairs appear when they have a view or a kept click; callers pick
    viewed pairs (``n_views > 0``) or revenue pairs (``n_cpc + n_cpa > 0``).
    Without ``views`` the result merges the two channels only.
    """
    keys = [*extra_keys, *PAIR]
    zero, one, none = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("double")
    rows = (
        cpc_clean.select(*keys, zero.alias("v"), F.col("revenue").alias("cpc"),
                         none.alias("cpa"), one.alias("c_cpc"), zero.alias("c_cpa"))
        .unionByName(cpa_clean.select(*keys, zero.alias("v"), none.alias("cpc"),
                                      F.col("revenue").alias("cpa"), zero.alias("c_cpc"),
                                      one.alias("c_cpa")))
    )
    if views is not None:
        rows = rows.unionByName(views.select(*keys, one.alias("v"), none.alias("cpc"),
                                             none.alias("cpa"), zero.alias("c_cpc"),
                                             zero.alias("c_cpa")))
    return rows.groupBy(*keys).agg(
        F.sum("v").alias("n_views"),
        F.sum("cpc").alias("cpc_revenue"),
        F.sum("cpa").alias("cpa_revenue"),
        F.sum("c_cpc").alias("n_cpc"),
        F.sum("c_cpa").alias("n_cpa"),
    )


def viewed_pairs(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_views") > 0)


def revenue_pairs(totals: DataFrame) -> DataFrame:
    return totals.where((F.col("n_cpc") + F.col("n_cpa")) > 0)


def bucket_cpm(attributed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per view of each (product, bucket); the null bucket is a group.

    ``cpm = (sum of CPA revenue + sum of CPC revenue, nulls as 0) / views``.
    """
    revenue = (F.sum(F.coalesce("cpa_revenue", F.lit(0.0)))
               + F.sum(F.coalesce("cpc_revenue", F.lit(0.0))))
    views = F.sum("n_views")
    return attributed.groupBy(*extra_keys, "item_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_users"),
        views.alias("views"),
        F.try_divide(revenue, views).alias("cpm"),
    )


def collect_samples(value: str = "cpm"):
    """Aggregate: the replicate values ascending, repeats kept (for debugging)."""
    return F.sort_array(F.collect_list(value))


def item_stats(replicates: DataFrame, keys: Sequence[str] = ("item_id",), value: str = "cpm",
               with_array: bool = True) -> DataFrame:
    """Mean, replicate count and sample deviation of the replicate values per key.

    ``n`` counts rows; ``sd`` is null for a single replicate. The array of
    values is bounded by the number of replicates (buckets or days).
    """
    aggs = [F.avg(value).alias("cpm_avg"), F.count(F.lit(1)).alias("n"),
            F.stddev_samp(value).alias("sd")]
    if with_array:
        aggs.append(collect_samples(value).alias("cpm_array"))
    return replicates.groupBy(*keys).agg(*aggs)


def filter_min_sample(stats: DataFrame, min_n: int = 30, positive: bool = True) -> DataFrame:
    """Keep ``n > min_n`` (strictly) and, by default, a positive mean."""
    cond = F.col("n") > F.lit(min_n)
    if positive:
        cond = cond & (F.col("cpm_avg") > 0)
    return stats.where(cond)


def stamp_run(stats: DataFrame, start, end) -> DataFrame:
    """Add the run's date range as constant columns in front."""
    return stats.select(F.lit(start).cast("date").alias("start_date"),
                        F.lit(end).cast("date").alias("end_date"), "*")
