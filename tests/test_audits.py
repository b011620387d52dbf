import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from tests.conftest import data_dir
from viewyield.plans import audits
from viewyield.plans import reference_sql as R

CASES = [
    ("hourly_view_slice", audits.hourly_view_slice, R.HOURLY_VIEW_SLICE_SQL),
    ("distinct_successful_users", audits.distinct_successful_users, R.DISTINCT_SUCCESSFUL_USERS_SQL),
    ("bucket_balance_audit", audits.bucket_balance_audit, R.BUCKET_BALANCE_AUDIT_SQL),
    ("orphan_user_trace", audits.orphan_user_trace, R.ORPHAN_USER_TRACE_SQL),
    ("orphan_click_audit", audits.orphan_click_audit, R.ORPHAN_CLICK_AUDIT_SQL),
    ("orphan_revenue_share", audits.orphan_revenue_share, R.ORPHAN_REVENUE_SHARE_SQL),
    ("orphan_pairs_by_reason", audits.orphan_pairs_by_reason, R.ORPHAN_PAIRS_BY_REASON_SQL),
    ("item_daily_views_revenue", audits.item_daily_views_revenue, R.ITEM_DAILY_VIEWS_REVENUE_SQL),
    ("daily_traffic_summary", audits.daily_traffic_summary, R.DAILY_TRAFFIC_SUMMARY_SQL),
    ("log_quality_report", audits.log_quality_report, R.LOG_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, job, sql):
    path = data_dir(dataset)
    assert_matches_sql(job(spark, path), sql, path, rel=1e-9, abs_=1e-9)


def test_bucket_counts_sum_to_distinct_users(spark, sf001):
    buckets = audits.bucket_balance_audit(spark, sf001)
    users = audits.distinct_successful_users(spark, sf001)
    assert buckets.agg(F.sum("n_users")).first()[0] == users.count()


def test_approx_bucket_distribution_is_close_to_exact(spark):
    path = data_dir("sf0.1")
    got = {r["bucket"]: r["n_users"] for r in audits.approx_bucket_distribution(spark, path).collect()}
    exact_sql = f"""SELECT {R.bucket_sql('user_key', 90)} AS bucket, COUNT(DISTINCT user_key) AS n
                    FROM page_views WHERE status = '200' AND user_key IS NOT NULL GROUP BY 1"""
    exact = {b: n for b, n in duck(path).sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    for bucket, n in exact.items():
        if n > 1000:
            assert abs(got[bucket] - n) <= 0.03 * n, (bucket, got[bucket], n)
        else:
            assert abs(got[bucket] - n) <= max(0.05 * n, 3), (bucket, got[bucket], n)


def test_quarantine_holds_rejected_rows(spark, sf001, tmp_path):
    report = audits.log_quality_report(spark, sf001, quarantine_dir=str(tmp_path))
    rejected = {r["log"]: r["n"] for r in report.groupBy("log").agg(F.sum("rejected").alias("n")).collect()}
    for log, n in rejected.items():
        kept = spark.read.parquet(str(tmp_path / log))
        assert kept.count() == n
        assert kept.where(F.size("failed_rules") == 0).count() == 0
