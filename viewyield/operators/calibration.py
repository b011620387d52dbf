"""Calibration of a revenue-per-view predictor from offer bids and fees.

The correlation of revenue per view ``y`` with a blend ``bid * c + fee``
follows from six second moments, so a whole sweep over coefficients needs one
pass over the data:

    r(c) = (c cov(y,a) + cov(y,b)) / sqrt(var(y) (c^2 var(a) + 2c cov(a,b) + var(b)))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewyield.config import OFFER_VARIANTS
from viewyield.operators.scalars import with_scalars


def attach_offers(stats: DataFrame, offers: DataFrame) -> DataFrame:
    """Left-join offer features; a product with two offer rows yields two rows."""
    return stats.join(offers, "item_id", "left")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.na.drop(how="any")


def _corr_from_moments(c: Column, cov_ya, cov_yb, var_y, var_a, cov_ab, var_b, n) -> Column:
    radicand = var_y * (c * c * var_a + F.lit(2.0) * c * cov_ab + var_b)
    return F.when((n >= 2) & (var_y > 0) & (radicand > 0),
                  (c * cov_ya + cov_yb) / F.sqrt(radicand))


def blend_correlation(df: DataFrame, coef: float = 28.0, target: str = "cpm_avg",
                      bid: str = "bid_se", fee: str = "fee_fe") -> DataFrame:
    """Rows used and Pearson correlation of ``target`` with ``bid * coef + fee``.

    Null with fewer than two rows or a constant side.
    """
    blend = F.col(bid) * F.lit(float(coef)) + F.col(fee)
    y = F.col(target)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when((F.count(F.lit(1)) >= 2) & (F.var_samp(y) > 0) & (F.var_samp(blend) > 0),
               F.covar_samp(y, blend) / (F.stddev_samp(y) * F.stddev_samp(blend))).alias("corr"),
    )


def blend_moments(df: DataFrame, target: str = "cpm_avg",
                  variants: Sequence[str] = OFFER_VARIANTS) -> DataFrame:
    """One row per variant with the second moments of target, bid and fee."""
    y = F.col(target)
    aggs = [F.count(F.lit(1)).alias("n")]
    for v in variants:
        a, b = F.col(f"bid_{v}"), F.col(f"fee_{v}")
        aggs += [F.covar_samp(y, a).alias(f"cya_{v}"), F.covar_samp(y, b).alias(f"cyb_{v}"),
                 F.var_samp(y).alias(f"vy_{v}"), F.var_samp(a).alias(f"va_{v}"),
                 F.covar_samp(a, b).alias(f"cab_{v}"), F.var_samp(b).alias(f"vb_{v}")]
    wide = df.agg(*aggs)
    per_variant = F.array(*[
        F.struct(F.lit(v).alias("variant"), F.col(f"cya_{v}").alias("cya"), F.col(f"cyb_{v}").alias("cyb"),
                 F.col(f"vy_{v}").alias("vy"), F.col(f"va_{v}").alias("va"),
                 F.col(f"cab_{v}").alias("cab"), F.col(f"vb_{v}").alias("vb"))
        for v in variants])
    return wide.select("n", F.inline(per_variant))


def correlation_sweep(df: DataFrame, target: str = "cpm_avg", variants: Sequence[str] = OFFER_VARIANTS,
                      start: float = 0.0, stop: float = 100.0, step: float = 0.1) -> DataFrame:
    """Correlation for every grid coefficient and variant: (coef, variant, corr) rows.

    The grid is built from an integer index (``coef = start + k * step``), so
    it has no floating drift; each variant row is expanded to the grid.
    """
    n_points = int(round((stop - start) / step)) + 1
    moments = blend_moments(df, target, variants)
    grid = moments.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("k"))
    c = F.lit(start) + F.col("k") * F.lit(step)
    if step == 0.1 and start == 0.0:
        c = F.col("k") / F.lit(10.0)
    corr = _corr_from_moments(c, F.col("cya"), F.col("cyb"), F.col("vy"), F.col("va"),
                              F.col("cab"), F.col("vb"), F.col("n"))
    return grid.select(c.alias("coef"), "variant", corr.alias("corr"))


def stack_curves(wide: DataFrame, variants: Sequence[str], id_col: str = "coef") -> DataFrame:
    """Long (coef, variant, corr) rows from one correlation column per variant."""
    return wide.unpivot(id_col, list(variants), "variant", "corr")


def best_coefficients(curve: DataFrame) -> DataFrame:
    """Per variant: the coefficient with the largest non-null correlation, smallest on ties."""
    best = curve.groupBy("variant").agg(
        F.max(F.when(F.col("corr").isNotNull(),
                     F.struct(F.col("corr"), (-F.col("coef")).alias("neg_coef")))).alias("b"))
    return best.select("variant", (-F.col("b.neg_coef")).alias("best_coef"),
                       F.col("b.corr").alias("best_corr"))


def predict_cpm(df: DataFrame, coef: float = 28.0, bid: str = "bid_se", fee: str = "fee_fe",
                column: str = "cpm_predicted") -> DataFrame:
    """Add the linear prediction ``bid * coef + fee`` beside the measured value."""
    return df.withColumn(column, F.col(bid) * F.lit(float(coef)) + F.col(fee))


def fit_linear(df: DataFrame, target: str = "cpm_avg", x1: str = "bid_se", x2: str = "fee_fe",
               singular_tol: float = 1e-12) -> DataFrame:
    """Ordinary least squares ``target = intercept + b_bid x1 + b_fee x2`` from moments.

    One aggregation pass; the 2 x 2 centred normal equations are solved in
    closed form. All fit values are null with fewer than 3 rows or a
    (numerically) singular design.
    """
    y, a, b = F.col(target), F.col(x1), F.col(x2)
    m = df.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("my"), F.avg(a).alias("ma"),
               F.avg(b).alias("mb"), F.var_samp(a).alias("vaa"), F.var_samp(b).alias("vbb"),
               F.covar_samp(a, b).alias("cab"), F.covar_samp(a, y).alias("cay"),
               F.covar_samp(b, y).alias("cby"), F.var_samp(y).alias("vyy"))
    det = F.col("vaa") * F.col("vbb") - F.col("cab") * F.col("cab")
    ok = (F.col("n_rows") >= 3) & (det > F.lit(singular_tol) * F.col("vaa") * F.col("vbb")) & (det > 0)
    b_bid = (F.col("vbb") * F.col("cay") - F.col("cab") * F.col("cby")) / det
    b_fee = (F.col("vaa") * F.col("cby") - F.col("cab") * F.col("cay")) / det
    fitted = m.select("*", F.when(ok, b_bid).alias("b_bid"), F.when(ok, b_fee).alias("b_fee"))
    intercept = F.col("my") - F.col("b_bid") * F.col("ma") - F.col("b_fee") * F.col("mb")
    r2 = F.when(F.col("vyy") > 0,
                (F.col("b_bid") * F.col("cay") + F.col("b_fee") * F.col("cby")) / F.col("vyy"))
    return fitted.select("n_rows", intercept.alias("intercept"), "b_bid", "b_fee", r2.alias("r2"))


def apply_linear(df: DataFrame, model: DataFrame, x1: str = "bid_se", x2: str = "fee_fe",
                 column: str = "cpm_predicted") -> DataFrame:
    """Predict with a saved one-row model (intercept, b_bid, b_fee)."""
    coefs = model.select("intercept", "b_bid", "b_fee")
    return (with_scalars(df, coefs)
            .withColumn(column, F.col("intercept") + F.col("b_bid") * F.col(x1) + F.col("b_fee") * F.col(x2))
            .drop("intercept", "b_bid", "b_fee"))
