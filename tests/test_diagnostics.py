import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from viewyield.config import DEFAULT_RUN
from viewyield.functions.tdist import precision_pvalue, replicates_needed
from viewyield.plans import diagnostics, prediction, reliability
from viewyield.plans import reference_sql as R
from viewyield.plans.revenue import flagship_stats
from viewyield.sources.tables import load_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (diagnostics.revenue_per_view_change, R.REVENUE_PER_VIEW_CHANGE_SQL),
    (diagnostics.staff_traffic_effect, R.STAFF_TRAFFIC_EFFECT_SQL),
    (diagnostics.attribution_lag_profile, R.ATTRIBUTION_LAG_PROFILE_SQL),
], ids=["change", "staff", "lag"])
def test_matches_reference_sql(spark, dataset, job, sql):
    path = data_dir(dataset)
    assert_matches_sql(job(spark, path), sql, path, rel=1e-8, abs_=1e-9)


def test_swapped_periods_flip_the_change(spark):
    path = data_dir("sf0.01")
    there = diagnostics.revenue_per_view_change(spark, path)
    back = diagnostics.revenue_per_view_change(spark, path, diagnostics.AFTER, diagnostics.BEFORE)
    both = there.join(back.select("item_id", F.col("change").alias("c"), F.col("pvalue").alias("p")), "item_id").collect()
    assert len(both) == there.count() > 0
    for row in both:
        assert (row.change, row.pvalue) == (pytest.approx(-row.c), pytest.approx(row.p))
    with pytest.raises(ValueError, match="overlap"):
        diagnostics.revenue_per_view_change(spark, path, diagnostics.BEFORE, diagnostics.BEFORE)


def test_replicates_needed_is_the_first_precise_count(spark):
    # Spread over mean from 0 to 4 crosses from the exact search to the expansion at about 1.
    rows = spark.createDataFrame([(1.0, r / 50) for r in range(200)] + [(0.0, 1.0), (1.0, None)], "cpm_avg double, sd double")
    counted = rows.withColumn("k", replicates_needed())
    got = counted.select("*", precision_pvalue(n="k").alias("p"), precision_pvalue(n=F.col("k") - 1).alias("before")).collect()
    assert [r.k for r in got[-2:]] == [None, None]
    assert got[0].k == 2 and max(r.k for r in got[:-2]) > 4000
    for r in got[:-2]:
        assert r.p < 0.10 and (r.k == 2 or r.before >= 0.10), r


def test_reliable_products_need_no_more_buckets_than_they_have(spark):
    path = data_dir("sf0.1")
    needed = diagnostics.replicates_needed_for_precision(spark, path).collect()
    reliable = {r.item_id for r in reliability.reliable_items_report(spark, path).collect()}
    assert reliable and {r.item_id for r in needed if r.buckets_needed <= r.n} == reliable
    assert any(r.days_needed for r in needed)


def test_saved_fits_equal_least_squares_and_predict(spark, tmp_path):
    path = data_dir("sf0.01")
    config = DEFAULT_RUN.with_(min_n=10)
    offers = load_table(spark, path, "offer_features")
    offers.write.option("header", True).option("nullValue", "NULL").csv(str(tmp_path / "offers"))
    fits = {r.variant: r for r in prediction.flagship_offer_calibration(
        spark, path, config, offers_csv=str(tmp_path / "offers"), out_dir=str(tmp_path / "out")).collect()}
    assert set(fits) == {"all", "15", "30", "45", "se_fe"}
    assert spark.read.parquet(str(tmp_path / "out" / "curve")).count() == 5 * 1001

    rows = flagship_stats(spark, path, config).join(offers.dropna(), "item_id").toPandas()
    for name, fit in fits.items():
        bid, fee = ("bid_se", "fee_fe") if name == "se_fe" else (f"bid_{name}", f"fee_{name}")
        design = np.column_stack([np.ones(len(rows)), rows[bid], rows[fee]])
        want = np.linalg.lstsq(design, rows.cpm_avg, rcond=None)[0]
        assert fit.n_rows == len(rows) > 3
        np.testing.assert_allclose([fit.intercept, fit.b_bid, fit.b_fee], want, rtol=1e-6, atol=1e-9)
        corr = [np.corrcoef(rows[bid] * k / 10 + rows[fee], rows.cpm_avg)[0, 1] for k in range(1001)]
        assert fit.best_corr == pytest.approx(max(corr)) and corr[round(fit.best_coef * 10)] == pytest.approx(max(corr))

    fit = fits["se_fe"]
    predicted = prediction.predict_revenue_per_view(spark, path, config, fits_dir=str(tmp_path / "out")).collect()
    assert len(predicted) == offers.where("bid_se is not null and fee_fe is not null").count()
    for r in predicted:
        assert r.cpm_predicted == pytest.approx(fit.intercept + fit.b_bid * r.bid_se + fit.b_fee * r.fee_fe)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_prediction_without_a_saved_fit_calibrates_first(spark, dataset):
    path = data_dir(dataset)
    predicted = prediction.predict_revenue_per_view(spark, path)
    assert predicted.count() == load_table(spark, path, "offer_features").where(
        "bid_se is not null and fee_fe is not null").count()
    assert prediction.flagship_offer_calibration(spark, path).count() == 5


def test_changed_tables_are_calibrated_anew(spark, tmp_path):
    for name in ("page_views", "cpc_clicks", "cpa_clicks", "offer_features"):
        load_table(spark, data_dir("sf0.01"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = {r.item_id: r.cpm_predicted for r in prediction.predict_revenue_per_view(spark, str(tmp_path)).collect()}
    clicks = load_table(spark, data_dir("sf0.01"), "cpc_clicks").withColumn("price", F.col("price") * 3)
    clicks.write.mode("overwrite").parquet(str(tmp_path / "cpc_clicks.parquet"))
    after = {r.item_id: r.cpm_predicted for r in prediction.predict_revenue_per_view(spark, str(tmp_path)).collect()}
    assert after.keys() == before.keys() and after != before
