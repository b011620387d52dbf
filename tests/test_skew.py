"""Skewed logs: one (user, product) pair holds a third of the views, a crawler key a sixth.

The logs and the run list are generated here with Spark and are made up for
the test. Each log job must give what its reference SQL gives on the same
files, whatever share of the rows one key holds.
"""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from viewyield.plans import audits, ingest
from viewyield.plans import reference_sql as R
from viewyield.plans.revenue import revenue_per_view_by_buckets
from viewyield.sources.schemas import CPA_CLICKS, CPC_CLICKS, PAGE_VIEWS, RUN_PARAMS
from viewyield.streaming import reference_sql as S

VIEWS = 240_000
HOT_USER, HOT_ITEM = "1000001700000000", 5
CRAWLER = "9999999900000000"


def _user(ids):
    return F.format_string("1%06d00000", ids % 4001)


def _item(ids):
    return (ids % 40 + 1).cast("long")


def _day(ids):
    return F.date_add(F.lit("2025-09-01").cast("date"), (ids % 90).cast("int"))


def _write(df, schema, path):
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(path)


def _make_logs(spark, root):
    i = F.col("id")
    hot = i < VIEWS // 3
    crawler = (i >= VIEWS // 3) & (i < VIEWS // 2)
    item = F.when(hot, F.lit(HOT_ITEM).cast("long")).otherwise(_item(i))
    views = spark.range(VIEWS).select(
        _day(i).alias("day"), (i % 24).cast("int").alias("hour"),
        F.timestamp_seconds(F.unix_date(_day(i)).cast("long") * 86400 + (i % 24) * 3600).alias("ts"),
        F.when(hot, F.lit(HOT_USER)).when(crawler, F.lit(CRAWLER)).otherwise(_user(i)).alias("user_key"),
        F.concat(F.lit("/product/"), item.cast("string")).alias("request"),
        F.lit("200").alias("status"), F.lit("shop.example.com").alias("vhost"))
    _write(views, PAGE_VIEWS, os.path.join(root, "page_views.parquet"))

    clicks = 30_000
    hot_click = i < clicks // 3
    cpc = spark.range(clicks).select(
        i.alias("click_id"), _day(i).alias("day"),
        F.timestamp_seconds(F.unix_date(_day(i)).cast("long") * 86400).alias("ts"),
        F.when(hot_click, F.lit(HOT_USER)).otherwise(_user(i)).alias("user_key"),
        F.when(hot_click, F.lit(HOT_ITEM).cast("long")).otherwise(_item(i)).alias("item_id"),
        F.when(hot_click, F.lit(10.0)).otherwise((i % 7 + 1).cast("double")).alias("price"),
        F.lit(0).alias("fraud_flag"), F.lit(1).alias("state"), F.lit(6).alias("placement"))
    _write(cpc, CPC_CLICKS, os.path.join(root, "cpc_clicks.parquet"))

    cpa = spark.range(6_000).select(
        i.alias("click_id"), _day(i).alias("day"),
        F.timestamp_seconds(F.unix_date(_day(i)).cast("long") * 86400).alias("ts"),
        # A fifth of the action clicks are on products nobody viewed: orphan revenue.
        _user(i).alias("user_key"), F.when(i % 5 == 0, _item(i) + 40).otherwise(_item(i)).alias("item_id"),
        (F.lit(100.0) + i % 50).alias("offer_price"), F.lit(0.02).alias("fee"),
        F.lit(0).alias("fraud_flag"), F.lit(1).alias("state"), F.lit(0).alias("type_id"),
        F.lit(6).alias("placement"))
    _write(cpa, CPA_CLICKS, os.path.join(root, "cpa_clicks.parquet"))

    runs = spark.createDataFrame(
        [(1, date(2025, 9, 1), date(2025, 11, 30), 100), (2, date(2025, 10, 1), date(2025, 10, 31), 50),
         (3, date(2025, 9, 15), date(2025, 11, 15), 90), (4, date(2025, 9, 1), date(2025, 11, 30), 30)],
        RUN_PARAMS)
    runs.write.parquet(os.path.join(root, "run_params.parquet"))


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed") / "logs")
    _make_logs(spark, root)
    return root


def test_flagship_with_a_hot_pair_and_a_crawler_key(spark, skewed, tmp_path):
    result = revenue_per_view_by_buckets(spark, skewed, out_dir=str(tmp_path / "out"))
    assert result.where(F.col("item_id") == HOT_ITEM).count() == 1
    assert_matches_sql(result, R.REVENUE_PER_VIEW_BY_BUCKETS_SQL, skewed, rel=1e-9, abs_=1e-9)


def test_skewed_logs_have_orphan_revenue(spark, skewed):
    share = audits.orphan_revenue_share(spark, skewed).first()
    assert share["orphan_pairs"] > 0 and share["orphan_revenue"] > 0


WRITE_CASES = [
    ("view_log_ingest", ingest.view_log_ingest, R.VIEW_LOG_INGEST_SQL),
    ("click_log_ingest", ingest.click_log_ingest, R.CLICK_LOG_INGEST_SQL),
    ("log_quality_report", audits.log_quality_report, R.LOG_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", WRITE_CASES, ids=[c[0] for c in WRITE_CASES])
def test_writing_jobs_on_skewed_logs(spark, skewed, tmp_path, name, job, sql):
    assert_matches_sql(job(spark, skewed, str(tmp_path / "out")), sql, skewed, rel=1e-9, abs_=1e-9)
