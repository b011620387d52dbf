from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from tests.conftest import data_dir
from viewyield.plans import approx, ingest
from viewyield.plans import reference_sql as R

CLEAN_VIEWS = f"WITH {R.clean_views_cte(R._ALL_DAYS)} SELECT * FROM clean_views"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_view_log_ingest(spark, dataset, tmp_path):
    path = data_dir(dataset)
    assert_matches_sql(ingest.view_log_ingest(spark, path, str(tmp_path)), R.VIEW_LOG_INGEST_SQL, path)
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    raw = spark.read.parquet(f"{path}/page_views.parquet").count()
    assert quarantined.count() + spark.read.parquet(str(tmp_path / "clean")).count() == raw


def test_reingesting_a_day_replaces_only_that_day(spark, sf001, tmp_path):
    full = ingest.view_log_ingest(spark, sf001, str(tmp_path))
    before = {r["day"]: r["n"] for r in full.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    again = ingest.view_log_ingest(spark, sf001, str(tmp_path), days=[date(2025, 11, 15)])
    after = {r["day"]: r["n"] for r in again.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert after == before


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_click_log_ingest(spark, dataset, tmp_path):
    path = data_dir(dataset)
    assert_matches_sql(ingest.click_log_ingest(spark, path, str(tmp_path)), R.CLICK_LOG_INGEST_SQL, path)


def test_ingest_rejects_a_changed_schema(spark, tmp_path):
    bad = tmp_path / "data"
    spark.range(3).withColumnRenamed("id", "day").write.parquet(str(bad / "page_views.parquet"))
    with pytest.raises(ValueError):
        ingest.view_log_ingest(spark, str(bad), str(tmp_path / "out"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_cpm_from_logs(spark, dataset):
    path = data_dir(dataset)
    assert_matches_sql(ingest.daily_cpm_from_logs(spark, path), R.DAILY_CPM_FROM_LOGS_SQL, path)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_offer_features_build(spark, dataset):
    path = data_dir(dataset)
    assert_matches_sql(ingest.offer_features_build(spark, path), R.OFFER_FEATURES_BUILD_SQL, path)


def test_approx_distinct_users_per_item(spark):
    path = data_dir("sf0.1")
    got = {r["item_id"]: (r["n_users"], r["n_views"])
           for r in approx.approx_distinct_users_per_item(spark, path).collect()}
    exact = {i: (u, v) for i, u, v in duck(path).sql(
        f"SELECT item_id, COUNT(DISTINCT user_key), COUNT(*) FROM ({CLEAN_VIEWS}) GROUP BY item_id").fetchall()}
    assert set(got) == set(exact)
    assert all(got[i][1] == exact[i][1] for i in exact)
    large = [i for i in exact if exact[i][0] >= 100]
    within = [i for i in large if abs(got[i][0] - exact[i][0]) <= 0.05 * exact[i][0]]
    assert len(within) >= 0.95 * len(large)


def test_approx_daily_cpm_quantiles_ranks(spark, sf001):
    got = approx.approx_daily_cpm_quantiles(spark, sf001).collect()
    con = duck(sf001)
    values = {}
    for cat, cpm in con.sql("""SELECT i.category_id, d.cpm FROM daily_cpm d JOIN item_dict i ON d.item_id = i.id
                               WHERE d.cpm IS NOT NULL AND i.category_id IS NOT NULL""").fetchall():
        values.setdefault(cat, []).append(cpm)
    assert {r["category_id"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["category_id"]])
        n = len(vals)
        assert r["n_rows"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"]), (0.9, r["q90"])):
            below = sum(v < q for v in vals)
            at_most = sum(v <= q for v in vals)
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n


def test_approx_top_viewed_items(spark, sf001):
    got = {r["item_id"]: r["share"] for r in approx.approx_top_viewed_items(spark, sf001).collect()}
    rows = duck(sf001).sql(f"SELECT item_id, COUNT(*) AS n FROM ({CLEAN_VIEWS}) GROUP BY item_id").fetchall()
    total = sum(n for _, n in rows)
    for item, n in rows:
        share = n / total
        if share >= 0.01:
            assert item in got and abs(got[item] - share) <= 0.1 * share
        if share < 0.005:
            assert item not in got


def test_ingesting_a_day_without_rows_gives_an_empty_table(spark, sf001, tmp_path):
    empty_day = [date(2030, 1, 1)]
    views = ingest.view_log_ingest(spark, sf001, str(tmp_path / "views"), days=empty_day)
    clicks = ingest.click_log_ingest(spark, sf001, str(tmp_path / "clicks"), days=empty_day)
    assert views.count() == 0 and clicks.count() == 0
    assert views.columns == ["day", "hour", "ts", "user_key", "path", "item_id"]
