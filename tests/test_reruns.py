"""Jobs that write tables: day folders as input, reruns on changed input, several sources, late files."""

import os

import pytest
from pyspark.sql import functions as F
from viewyield.config import DEFAULT_RUN
from viewyield.plans import audits, ingest, revenue, runs

LOGS = ("page_views", "cpc_clicks", "cpa_clicks")


@pytest.fixture
def dynamic(spark):
    """The overwrite mode that the package's own session sets."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    yield
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.fixture(scope="module")
def by_day(spark, sf001, tmp_path_factory):
    """The last four days of the logs, written with a folder per day."""
    target = str(tmp_path_factory.mktemp("by-day"))
    for name in LOGS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).where("day >= '2025-11-27'")
        df.write.partitionBy("day").parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_logs_in_day_folders(spark, by_day, tmp_path):
    flagship = revenue.revenue_per_view_by_buckets(spark, by_day, DEFAULT_RUN.with_(min_n=1), out_dir=str(tmp_path / "f"))
    assert flagship.count() > 0
    assert ingest.view_log_ingest(spark, by_day, out_dir=str(tmp_path / "v")).count() > 0
    assert ingest.click_log_ingest(spark, by_day, out_dir=str(tmp_path / "c")).count() > 0


def test_a_day_without_rows_loses_its_old_ones(spark, dynamic, by_day, tmp_path):
    out = str(tmp_path / "out")
    days = [r.day for r in ingest.view_log_ingest(spark, by_day, out_dir=out).select("day").distinct().collect()]
    changed = str(tmp_path / "changed")
    spark.read.parquet(os.path.join(by_day, "page_views.parquet")).withColumn(
        "status", F.when(F.col("day") == min(days), "500").otherwise(F.col("status"))).write.parquet(
        os.path.join(changed, "page_views.parquet"))
    again = ingest.view_log_ingest(spark, changed, out_dir=out, days=[min(days)])
    assert {r.day for r in again.select("day").distinct().collect()} == set(days) - {min(days)}


def test_quality_report_forgets_rows_that_are_clean_now(spark, dynamic, by_day, tmp_path):
    out, clean = str(tmp_path / "q"), str(tmp_path / "clean")
    audits.log_quality_report(spark, by_day, out)
    for name in LOGS:
        spark.read.parquet(os.path.join(by_day, f"{name}.parquet")).where("day > '2025-11-27' or false").write.parquet(
            os.path.join(clean, f"{name}.parquet"))
    report = audits.log_quality_report(spark, clean, out)
    assert report.where("day = '2025-11-27'").count() == 0
    assert not os.path.exists(os.path.join(out, "page_views", "day=2025-11-27"))


def test_sources_do_not_share_a_folder(spark, sf001, by_day, tmp_path):
    small = str(tmp_path / "small")
    spark.read.parquet(os.path.join(sf001, "run_exports.parquet")).limit(7).write.parquet(
        os.path.join(small, "run_exports.parquet"))
    one, two = runs.stats_csv_roundtrip(spark, sf001), runs.stats_csv_roundtrip(spark, small)
    assert two.count() == 7 and one.count() > 7


def test_an_unbalanced_split_fails(spark, by_day, monkeypatch):
    assert revenue.revenue_conservation_check(spark, by_day).first().balanced
    kept = revenue.A.revenue_pairs
    monkeypatch.setattr(revenue.A, "revenue_pairs", lambda df: kept(df).where("n_views > 0"))
    with pytest.raises(ValueError, match="does not split"):
        revenue.revenue_conservation_check(spark, by_day)
