"""Fast approximate views of the logs and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.operators import approx as X
from viewyield.operators.cleaning import clean_views
from viewyield.sources.tables import load_table


def approx_distinct_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with a clean view: estimated distinct users and exact views."""
    views = clean_views(load_table(spark, data_dir, "page_views"), None, columns=("user_key", "item_id"))
    return X.approx_distinct_users_per_item(views)


def approx_daily_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows and approximate quartiles and 0.9 quantile of daily revenue per view."""
    daily = load_table(spark, data_dir, "daily_cpm").where(F.col("cpm").isNotNull())
    items = load_table(spark, data_dir, "item_dict").where(F.col("category_id").isNotNull())
    rows = daily.join(items.select(F.col("id").alias("item_id"), "category_id"), "item_id")
    return X.approx_quantiles(rows, "cpm", "category_id")


def approx_top_viewed_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products taking at least 1% of all clean views, with their share."""
    views = clean_views(load_table(spark, data_dir, "page_views"), None, columns=("item_id",))
    return X.heavy_items(views, min_share)
