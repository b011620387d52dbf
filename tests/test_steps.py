"""The single cleaning and attribution steps against the jobs that do them in one go."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewyield.operators.attribution import assign_buckets
from viewyield.operators.audits import orphan_clicks
from viewyield.operators.cleaning import (
    clean_views,
    extract_item_ids,
    extract_paths,
    filter_desktop_views,
    filter_item_pages,
    filter_valid_users,
)


def test_cleaning_steps_give_the_clean_views(spark):
    access = spark.read.parquet(f"{data_dir('odd')}/page_views.parquet")
    columns = ["day", "hour", "ts", "user_key", "path", "item_id"]
    steps = filter_item_pages(extract_item_ids(extract_paths(filter_desktop_views(filter_valid_users(access))))).select(columns)
    whole = clean_views(access).select(columns)
    assert steps.count() > 0
    assert steps.exceptAll(whole).count() == whole.exceptAll(steps).count() == 0


def test_buckets_follow_the_start_of_the_key(spark):
    # Made-up user keys.
    keys = spark.createDataFrame([("1234567890000000000",), ("1234567111111111111",), ("undefined",), (None,)], "user_key string")
    assert [r.bucket for r in assign_buckets(keys, 100).collect()] == [67, 67, None, None]


def test_orphan_clicks_are_pairs_without_a_view(spark):
    views = spark.createDataFrame([("a", 1), ("b", 2)], "user_key string, item_id long")
    revenue = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), (None, 1, 3.0), ("b", None, 4.0)],
                                    "user_key string, item_id long, revenue double")
    assert orphan_clicks(views, revenue).agg(F.sum("revenue")).first()[0] == 9.0
