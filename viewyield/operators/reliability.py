"""Precision scoring of per-item revenue-per-view estimates.

An estimate is reliable when a shift of ``threshold_pct`` percent of its mean
is significant under a two-sided Student-t test across the replicates
(buckets or days): equivalently, when the confidence interval is narrower
than that share of the mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.functions.tdist import precision_pvalue, t_quantile


def score_precision(stats: DataFrame, threshold_pct: float = 10, mean: str = "cpm_avg",
                    sd: str = "sd", n: str = "n", column: str = "pvalue") -> DataFrame:
    """Add the two-sided p-value of a ``threshold_pct`` percent shift of the mean."""
    return stats.withColumn(column, precision_pvalue(mean, sd, n, threshold_pct))


def filter_reliable(scored: DataFrame, alpha: float = 0.10, digits: int | None = 4,
                    column: str = "pvalue") -> DataFrame:
    """Keep ``pvalue < alpha`` (null fails), then round the p-value (half away from zero)."""
    kept = scored.where(F.col(column) < F.lit(alpha))
    if digits is not None:
        kept = kept.withColumn(column, F.round(column, digits))
    return kept


def is_reliable(alpha: float = 0.05, column: str = "pvalue"):
    """Predicate for counting reliable rows; a null p-value is not reliable."""
    return F.coalesce(F.col(column) < F.lit(alpha), F.lit(False))


def precision_halfwidth(stats: DataFrame, confidence: float = 0.95, mean: str = "cpm_avg",
                        sd: str = "sd", n: str = "n", column: str = "halfwidth_pct") -> DataFrame:
    """Add the half-width of the two-sided confidence interval as a percent of the mean.

    Rows need ``n >= 2``, a non-null ``sd`` and a positive mean. The t quantile
    is computed once per distinct replicate count and joined back; adaptive
    execution broadcasts that table when its measured size allows.
    """
    prob = 1.0 - (1.0 - confidence) / 2.0
    rows = stats.where((F.col(n) >= 2) & F.col(sd).isNotNull() & (F.col(mean) > 0))
    counts = rows.select(F.col(n).alias("_df_n")).distinct()
    quantiles = counts.withColumn("_q", t_quantile(prob, F.col("_df_n") - 1))
    joined = rows.join(quantiles, rows[n] == quantiles["_df_n"], "inner")
    width = F.lit(100.0) * F.col("_q") * F.col(sd) / (F.sqrt(F.col(n).cast("double")) * F.col(mean))
    return joined.withColumn(column, width).drop("_df_n", "_q")
