"""Jobs that score and select reliable products, for buckets and for days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, RunConfig
from viewyield.operators import daily as D
from viewyield.operators.reliability import filter_reliable, score_precision
from viewyield.plans.revenue import flagship_stats
from viewyield.session import job_dir, source_tag
from viewyield.sources.csv_io import read_stats_csv, write_csv
from viewyield.sources.tables import load_table


def _scored_flagship(spark: SparkSession, data_dir: str, config: RunConfig,
                     threshold_pct: float = 10) -> DataFrame:
    return score_precision(flagship_stats(spark, data_dir, config), threshold_pct=threshold_pct)


def reliable_items_report(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                          out_dir: str | None = None, threshold_pct: float = 10) -> DataFrame:
    """Flagship products whose revenue per view is precise at 10%, written as CSV.

    The folder is replaced on every run; the returned frame is the result.
    """
    reliable = filter_reliable(_scored_flagship(spark, data_dir, config, threshold_pct),
                               alpha=0.10, digits=4)
    result = reliable.select("item_id", "cpm_avg", "sd", "n", "pvalue")
    path = out_dir or job_dir(spark, "reliable_items", source_tag(data_dir, config, threshold_pct))
    write_csv(result, path)
    return read_stats_csv(spark, path, result.schema)


def reliable_items_enriched(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                            threshold_pct: float = 10) -> DataFrame:
    """Reliable flagship products with dictionary name and category (null when unknown)."""
    reliable = filter_reliable(_scored_flagship(spark, data_dir, config, threshold_pct),
                               alpha=0.10, digits=4)
    enriched = D.enrich_items(reliable, load_table(spark, data_dir, "item_dict"))
    return enriched.select("item_id", "name", "category_id", "cpm_avg", "sd", "n", "pvalue")


def daily_cpm_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily revenue-per-view row with the product's name and category."""
    enriched = D.enrich_items(load_table(spark, data_dir, "daily_cpm"),
                              load_table(spark, data_dir, "item_dict"))
    return enriched.select("item_id", "day", "cpm", "name", "category_id")


def daily_stats(spark: SparkSession, data_dir: str, n_days: int = 21, with_array: bool = False) -> DataFrame:
    daily = load_table(spark, data_dir, "daily_cpm")
    enriched = D.enrich_items(daily, load_table(spark, data_dir, "item_dict"))
    stats = D.filter_complete_series(D.daily_item_stats(enriched), n_days)
    return D.attach_daily_samples(stats, daily) if with_array else stats


def daily_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with a complete 21-day series: daily mean, deviation, count and values."""
    return daily_stats(spark, data_dir, with_array=True).select(
        "item_id", "name", "category_id", "cpm_avg", "sd", "n", "cpm_array")


def daily_reliable(spark: SparkSession, data_dir: str, threshold_pct: float = 10,
                   alpha: float = 0.10) -> DataFrame:
    scored = score_precision(daily_stats(spark, data_dir), threshold_pct)
    return filter_reliable(scored, alpha=alpha, digits=4).select(
        "item_id", "name", "category_id", "cpm_avg", "sd", "n", "pvalue")


def daily_reliable_items(spark: SparkSession, data_dir: str, threshold_pct: float = 10) -> DataFrame:
    """Daily-variant products reliable at 10% (p-value rounded to 4 digits)."""
    return daily_reliable(spark, data_dir, threshold_pct)


def revenue_per_view_by_days(spark: SparkSession, data_dir: str, config: RunConfig | None = None,
                             threshold_pct: float = 10) -> DataFrame:
    """Per product: revenue per view with days, not buckets, as replicates, from the raw logs.

    Daily revenue per view comes from ``daily_cpm_from_logs`` (same-day
    attribution); a product's mean, deviation and day count run over the days
    on which it had a clean view. Products with more than ``min_n`` such days
    and a positive mean are kept and scored at ``threshold_pct``. Without a
    ``config``, all days of the logs count.
    """
    from viewyield.operators.attribution import filter_min_sample, item_stats
    from viewyield.plans.ingest import daily_cpm_from_logs

    days = daily_cpm_from_logs(spark, data_dir, config)
    stats = filter_min_sample(item_stats(days, with_array=False), (config or DEFAULT_RUN).min_n)
    return score_precision(stats, threshold_pct).select("item_id", "cpm_avg", "n", "sd", "pvalue")
