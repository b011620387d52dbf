"""Unit tests on small frames built here, including odd rows.

All user keys, prices and paths below are made up for the tests.
"""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewyield.config import DEFAULT_RUN
from viewyield.functions.columns import bucket_of, product_id, request_path, request_product_id, valid_user
from viewyield.functions.tdist import precision_pvalue, t_quantile, t_two_sided_pvalue
from viewyield.operators import attribution as A
from viewyield.operators import calibration as C
from viewyield.operators import tuning as TU
from viewyield.operators.cleaning import clean_cpa, clean_cpc, clean_views
from viewyield.operators.reliability import filter_reliable, precision_halfwidth, score_precision
from viewyield.plans.revenue import revenue_per_view
from viewyield.session import INPUT_PER_SHUFFLE_PARTITION, SPLIT_BYTES, scale_conf
from viewyield.sources.schemas import CPA_CLICKS, CPC_CLICKS, PAGE_VIEWS

DAY = date(2025, 10, 1)
TS = None


def _views(spark, rows):
    return spark.createDataFrame(
        [(DAY, 1, TS, key, req, "200", "shop.example.com") for key, req in rows], PAGE_VIEWS)


def _hand_worked(spark):
    # Made-up users of product 7 (see the expected values in the test below).
    u2, u3, u4, u5 = "10000021700000000", "10000031700000000", "10000041700000000", "10000051700000000"
    views = _views(spark, [(u2, "/product/7"), (u2, "/product/7?x=1"), (u3, "/product/7"),
                           (u4, "/product/7"), (u4, "/product/7"), (u4, "/product--x/7/spec")])
    cpc = spark.createDataFrame([(1, DAY, TS, u2, 7, 10.0, 0, 1, 6), (2, DAY, TS, u5, 7, 20.0, None, 1, 6)],
                                CPC_CLICKS)
    cpa = spark.createDataFrame([(3, DAY, TS, u2, 7, 1000.0, 0.02, 0, 1, None, 6),
                                 (4, DAY, TS, u3, 7, 1000.0, 0.02, 0, 1, 0, 6)], CPA_CLICKS)
    return views, cpc, cpa


def test_hand_worked_attribution(spark):
    views, cpc, cpa = _hand_worked(spark)
    config = DEFAULT_RUN.with_(n_groups=3, min_n=0)
    stats = score_precision(revenue_per_view(views, cpc, cpa, config), 10).collect()
    assert len(stats) == 1
    row = stats[0]
    assert row["item_id"] == 7 and row["n"] == 3
    assert row["cpm_avg"] == pytest.approx(1.0, abs=1e-12)  # 5/6 would mean a pooled ratio
    assert row["sd"] == pytest.approx(1.0, abs=1e-12)
    assert row["cpm_array"] == pytest.approx([0.0, 1.0, 2.0])
    assert row["pvalue"] == pytest.approx(0.878433865229, abs=1e-10)
    totals = A.pair_totals(clean_views(views, config), clean_cpc(cpc, config), clean_cpa(cpa, config))
    pairs = A.revenue_pairs(totals)
    assert pairs.count() == 3 and pairs.where("n_views = 0").count() == 1


def test_union_form_equals_join_form(spark):
    views, cpc, cpa = _hand_worked(spark)
    config = DEFAULT_RUN.with_(n_groups=3, min_n=0)
    v, c, a = clean_views(views, config), clean_cpc(cpc, config), clean_cpa(cpa, config)
    joined = A.attribute_revenue(A.count_views(v), A.merge_revenue(A.sum_cpc_revenue(c), A.sum_cpa_revenue(a)))
    union = A.viewed_pairs(A.pair_totals(v, c, a)).select(*joined.columns)
    assert_same_rows(union, joined.toPandas())


def test_repartitioning_changes_nothing(spark, sf001):
    from viewyield.sources.tables import load_table

    logs = [load_table(spark, sf001, n) for n in ("page_views", "cpc_clicks", "cpa_clicks")]
    base = revenue_per_view(*logs)
    shuffled = revenue_per_view(*[df.repartition(13) for df in logs])
    assert_same_rows(shuffled, base.toPandas(), rel=1e-9, abs_=1e-12)


def test_golden_pvalues(spark):
    rows = [(5.26978169855, 0.744871827465, 21, 0.00408421332137682),
            (3.41954367106, 0.748980805801, 21, 0.0493796023895446),
            (10.0506732014, 0.8466820166, 21, 2.5224050404323e-05)]
    df = spark.createDataFrame(rows, "m double, s double, n long, want double")
    for r in df.select(precision_pvalue("m", "s", "n", 10).alias("p"), "want").collect():
        assert r["p"] == pytest.approx(r["want"], abs=1e-10)


@pytest.mark.parametrize("dof,want", [(1, 0.295167235301), (2, 0.183503419072), (3, 0.139325968559),
                                      (49, 0.051059148257), (99, 0.048239693373)])
def test_tail_at_t_two(spark, dof, want):
    got = spark.range(1).select(t_two_sided_pvalue(F.lit(2.0), F.lit(dof))).first()[0]
    assert got == pytest.approx(want, abs=1e-11)


def test_pvalue_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 0.0, 5), (0.0, 0.0, 5), (1.0, 1.0, 1), (None, 1.0, 5), (1.0, None, 5)],
                               "m double, s double, n long")
    got = [r[0] for r in df.select(precision_pvalue("m", "s", "n")).collect()]
    assert got == [0.0, None, None, None, None]


def test_quantile_inverts_the_tail(spark):
    df = spark.range(1, 120).select(F.col("id").cast("int").alias("v"))
    q = df.select("v", t_quantile(0.975, F.col("v")).alias("q"))
    for r in q.select(t_two_sided_pvalue("q", "v").alias("p")).collect():
        assert r["p"] == pytest.approx(0.05, abs=1e-12)


def test_halfwidth_is_where_pvalue_hits_five_percent(spark):
    stats = spark.createDataFrame([(1, 1, 2.0, 1.5, 9), (1, 2, 3.0, 0.0, 4), (1, 3, 1.0, 2.0, 1),
                                   (1, 4, -1.0, 1.0, 5), (1, 5, 5.0, None, 5)],
                                  "run_id int, item_id long, cpm_avg double, sd double, n long")
    hw = {r["item_id"]: r for r in precision_halfwidth(stats).collect()}
    assert set(hw) == {1, 2}
    assert hw[2]["halfwidth_pct"] == 0.0
    row = hw[1]
    check = spark.createDataFrame([(row["cpm_avg"], row["sd"], row["n"])], "m double, s double, n long")
    p = check.select(precision_pvalue("m", "s", "n", row["halfwidth_pct"])).first()[0]
    assert p == pytest.approx(0.05, abs=1e-12)


def test_paths_and_product_ids(spark):
    cases = [("/product/1?x=/2#f", "/product/1", 1), ("/product/12", "/product/12", 12),
             ("/product--x/12/spec", "/product--x/12/spec", 12), ("/product/12abc", "/product/12abc", 12),
             ("/product/12/reviews/7", "/product/12/reviews/7", 7), ("/products/007", "/products/007", 7),
             ("/product12", "/product12", None), ("/search?q=/product/5", "/search", None),
             ("/product/0", "/product/0", 0), ("/product/a b|c%20/9?q=1", "/product/a b|c%20/9", 9),
             ("/product#/5", "/product", None), ("/product/99999999999999999999999", None, None)]
    df = spark.createDataFrame([(r,) for r, _, _ in cases], "request string")
    got = df.select(request_path("request").alias("p"), product_id(request_path("request")).alias("a"),
                    request_product_id("request").alias("b")).collect()
    for (req, path, item), row in zip(cases, got):
        if path is not None:
            assert row["p"] == path, req
        assert row["a"] == item and row["b"] == item, req


def test_user_rules_and_buckets(spark):
    keys = [None, "", "junk", "-", "1e5", "12.3456", " 1234567160000000", "１２３４５６７", "0", "+1234567"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", valid_user("k").alias("ok"), bucket_of("k", 100).alias("b")).collect()
    ok = {r["k"]: r["ok"] for r in got}
    assert ok[""] is False and ok["junk"] is False and ok["-"] is False and ok["１２３４５６７"] is False
    assert ok["1e5"] and ok["12.3456"] and ok[" 1234567160000000"] and ok["0"]
    b = {r["k"]: r["b"] for r in got}
    assert b["1e5"] is None and b["12.3456"] is None and b["junk"] is None
    assert b[" 1234567160000000"] == 123456 % 100 and b["0"] == 0 and b["+1234567"] == 123456 % 100


def test_click_rules(spark):
    # Made-up clicks; one column at a time breaks a rule.
    rows = [(1, None, 1, 6, "k"), (2, 1, 1, 6, "k"), (3, 0, None, 6, "k"), (4, 0, 1, None, "k"),
            (5, 0, 1, 999, "k"), (6, 0, 0, 6, "k"), (7, 0, 1, 6, ""), (8, 0, 1, 6, None)]
    cpc = spark.createDataFrame([(i, DAY, TS, k, 5, 1.0, f, s, p) for i, f, s, p, k in rows], CPC_CLICKS)
    assert [r[0] for r in clean_cpc(cpc).select("click_id").collect()] == [1]
    cpa = spark.createDataFrame([(1, DAY, TS, "k", 5, 10.0, 0.1, 0, 1, None, 6),
                                 (2, DAY, TS, "k", 5, 10.0, 0.1, 0, 1, 2, 6),
                                 (3, DAY, TS, "k", 5, None, 0.1, 0, 1, 0, 6)], CPA_CLICKS)
    kept = {r["click_id"]: r["revenue"] for r in clean_cpa(cpa).collect()}
    assert kept == {1: pytest.approx(10.0 * 0.1 * 0.05), 3: None}


def test_min_sample_and_reliability_cut(spark):
    stats = spark.createDataFrame([(1, 1.0, 30, 0.1), (2, 1.0, 31, 0.1), (3, 0.0, 40, 0.1)],
                                  "item_id long, cpm_avg double, n long, sd double")
    assert [r[0] for r in A.filter_min_sample(stats, 30).select("item_id").collect()] == [2]
    scored = spark.createDataFrame([(1, 0.09999), (2, 0.1), (3, None), (4, 0.00005)], "item_id long, pvalue double")
    kept = {r["item_id"]: r["pvalue"] for r in filter_reliable(scored, 0.10, 4).collect()}
    assert kept == {1: 0.1, 4: 0.0001}


def test_sweep_of_correlations_equals_direct_correlation(spark):
    rng = np.random.default_rng(1)
    n = 40
    rows = [(float(y), *map(float, rng.random(10))) for y in rng.random(n)]
    cols = ["cpm_avg"] + [f"{k}_{v}" for v in ("all", "15", "30", "45") for k in ("bid", "fee")] + ["bid_se", "fee_fe"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    curve = {(r["coef"], r["variant"]): r["corr"] for r in C.correlation_sweep(df).collect()}
    assert len(curve) == 4004
    data = np.array(rows)
    for coef in (0.0, 0.1, 28.0, 100.0):
        for j, v in enumerate(("all", "15", "30", "45")):
            blend = data[:, 1 + 2 * j] * coef + data[:, 2 + 2 * j]
            assert curve[(coef, v)] == pytest.approx(np.corrcoef(data[:, 0], blend)[0, 1], abs=1e-12)


def test_constant_target_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 0.1 * i, 0.2 * i) for i in range(5)], "cpm_avg double, bid_se double, fee_fe double")
    assert C.blend_correlation(df).first()["corr"] is None
    wide = spark.createDataFrame([(1.0, *[0.1 * i] * 8) for i in range(5)],
                                 "cpm_avg double, " + ", ".join(f"{k}_{v} double" for v in ("all", "15", "30", "45")
                                                                 for k in ("bid", "fee")))
    assert all(r["corr"] is None for r in C.correlation_sweep(wide).collect())


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    x1, x2 = rng.random(30), rng.random(30)
    y = 0.5 + 2.0 * x1 - 1.5 * x2 + rng.normal(0, 0.01, 30)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)],
                               "cpm_avg double, bid_se double, fee_fe double")
    fit = C.fit_linear(df).first()
    design = np.column_stack([np.ones(30), x1, x2])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ coef
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert fit["n_rows"] == 30
    assert [fit["intercept"], fit["b_bid"], fit["b_fee"]] == pytest.approx(list(coef), abs=1e-9)
    assert fit["r2"] == pytest.approx(r2, abs=1e-9)
    singular = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(5)],
                                     "cpm_avg double, bid_se double, fee_fe double")
    assert C.fit_linear(singular).first()["b_bid"] is None
    model = C.fit_linear(df)
    pred = C.apply_linear(df, model).select("cpm_predicted").toPandas()["cpm_predicted"].to_numpy()
    assert pred == pytest.approx(design @ coef, abs=1e-9)


def test_run_tables_fill_column_by_column(spark):
    values = spark.createDataFrame([(r, float(r)) for r in range(72, 90)], "run_id int, v double")
    grid = TU.pivot_runs(values, "v").collect()
    assert [tuple(r) for r in grid[:1]] == [(1, 72.0, 78.0, 84.0)]
    missing = spark.createDataFrame([(r, None if r == 80 else float(r)) for r in range(72, 90)], "run_id int, v double")
    assert TU.pivot_runs(missing, "v").collect()[2]["V2"] is None


def test_summary_keeps_runs_without_the_probe(spark):
    runs = spark.createDataFrame([(72,), (73,)], "run_id int")
    scored = spark.createDataFrame([(72, 5, 1.0, 0.01), (72, 6, 2.0, 0.5)],
                                   "run_id int, item_id long, cpm_avg double, pvalue double")
    got = {r["run_id"]: r for r in TU.summarize_runs(scored, runs, probe_item=6).collect()}
    assert got[72]["n_reliable"] == 1 and got[72]["cpm_avg"] == 2.0
    assert got[73]["n_reliable"] == 0 and got[73]["cpm_avg"] is None


def test_stack_curves_and_lookup(spark):
    wide = spark.createDataFrame([(0.0, 0.5, 0.6), (0.1, 0.55, None)], "coef double, all double, `15` double")
    long = {(r["coef"], r["variant"]): r["corr"] for r in C.stack_curves(wide, ["all", "15"]).collect()}
    assert long == {(0.0, "all"): 0.5, (0.0, "15"): 0.6, (0.1, "all"): 0.55, (0.1, "15"): None}
    scored = spark.createDataFrame([(5, 1.0, 0.2), (6, 2.0, 0.01)], "item_id long, cpm_avg double, pvalue double")
    assert [tuple(r) for r in TU.lookup_item(scored, 6).collect()] == [(6, 2.0, 0.01)]


def test_offer_csv_null_token_and_run_exports(spark, tmp_path):
    from viewyield.sources.csv_io import export_runs, read_offers_csv, read_runs
    from viewyield.sources.schemas import ITEM_STATS_EXPORT, OFFER_FEATURES

    path = tmp_path / "offers.csv"
    # Made-up offer features; the NULL token marks a missing value.
    header = ",".join(f.name for f in OFFER_FEATURES.fields)
    path.write_text(header + "\n" + "7," + ",".join(["NULL"] + ["0.5"] * 9) + "\n")
    row = read_offers_csv(spark, str(path), OFFER_FEATURES).first()
    assert row["item_id"] == 7 and row["bid_all"] is None and row["fee_fe"] == 0.5

    stats = spark.createDataFrame([(72, 1, 2.0, None, 1), (73, 1, 3.0, 0.5, 4)],
                                  "run_id int, item_id long, cpm_avg double, sd double, n long")
    export_runs(stats, str(tmp_path / "runs"))
    back = read_runs(spark, str(tmp_path / "runs"), ITEM_STATS_EXPORT, run_ids=[72, 73])
    assert sorted(tuple(r) for r in back.collect()) == [(72, 1, 2.0, None, 1), (73, 1, 3.0, 0.5, 4)]


def test_scale_conf_sizes_partitions_from_the_input():
    big = scale_conf(100_000 * INPUT_PER_SHUFFLE_PARTITION, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert big["spark.sql.files.maxPartitionBytes"] == str(SPLIT_BYTES)
    mid = scale_conf(1000 * INPUT_PER_SHUFFLE_PARTITION, cores=100)
    assert int(mid["spark.sql.shuffle.partitions"]) == 1000
    assert mid["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "1000"
    # A tiny input still gives two waves of tasks.
    assert int(scale_conf(10, cores=8)["spark.sql.shuffle.partitions"]) == 16
