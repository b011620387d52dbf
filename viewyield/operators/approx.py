"""Approximate summaries that trade a bounded error for small aggregation state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.operators.scalars import with_scalars


def approx_distinct_users_per_item(views: DataFrame) -> DataFrame:
    """Per product: distinct users and views.

    Most products have few users, whose keys take less room than a sketch per
    product and task. So the count is exact: rows shrink to (product, user) and
    then to products, both map-side before their shuffle.
    """
    pairs = views.groupBy("item_id", "user_key").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("item_id").agg(F.count("user_key").alias("n_users"), F.sum("n").alias("n_views"))


def approx_quantiles(df: DataFrame, value: str, by: str,
                     probs: Sequence[float] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (rank error about n / accuracy)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return grouped.select(by, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_items(views: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all views, with their share.

    Counts per product combine map-side, so the shuffle carries one row per
    product and task; the total is a one-row aggregate. The shares are exact,
    which is within any error the approximate form allows.
    """
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("_views"))
    total = counts.agg(F.sum("_views").alias("_total"))
    shared = with_scalars(counts, total).select(
        "item_id", (F.col("_views") / F.col("_total")).alias("share"))
    return shared.where(F.col("share") >= F.lit(min_share))
