"""Student-t tail probabilities and quantiles as Spark column expressions.

Spark SQL has no t distribution. For an integer number of degrees of freedom
``v`` the two-sided tail has an exact finite series (Abramowitz and Stegun,
26.7.3 and 26.7.4). With ``theta = atan(|t| / sqrt(v))``, ``o = v mod 2`` and
``k = v div 2``, the inner sum ``S`` is 0 for ``k = 0`` and otherwise starts at
1 and runs, for ``j = k-1`` down to 1,

    S = 1 + S * cos(theta)^2 * (2j - 1 + o) / (2j + o)

Then ``p = 1 - sin(theta) * S`` for even ``v`` and
``p = 1 - (2 / pi) * (theta + sin(theta) * cos(theta) * S)`` for odd ``v``.
The series has ``v / 2`` terms, evaluated with ``aggregate`` over a
``sequence``; its accuracy is absolute (about 1e-15), so tails smaller than
that read as 0.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def t_two_sided_pvalue(t, df) -> Column:
    """P(|T| >= |t|) for T with ``df`` (integer, at least 1) degrees of freedom."""
    t = F.abs(_col(t).cast("double"))
    v = _col(df).cast("int")
    theta = F.atan(t / F.sqrt(v.cast("double")))
    cos2 = F.pow(F.cos(theta), 2)
    odd = v % 2
    k = ((v - odd) / 2).cast("int")
    series = (
        F.when(k == 0, F.lit(0.0))
        .when(k == 1, F.lit(1.0))
        .otherwise(F.aggregate(
            F.sequence(k - 1, F.lit(1), F.lit(-1)),
            F.lit(1.0),
            lambda acc, j: F.lit(1.0) + acc * cos2 * (2 * j - 1 + odd) / (2 * j + odd),
        ))
    )
    p_even = F.lit(1.0) - F.sin(theta) * series
    p_odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (theta + F.sin(theta) * F.cos(theta) * series)
    p = F.when(odd == 0, p_even).otherwise(p_odd)
    return F.when(v >= 1, F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def precision_pvalue(mean="cpm_avg", sd="sd", n="n", threshold_pct: float = 10) -> Column:
    """Two-sided p-value of a ``threshold_pct`` percent shift of the mean.

    ``t = (mean * threshold / 100) / (sd / sqrt(n))`` with ``n - 1`` degrees
    of freedom. A p-value under alpha means the confidence interval of the
    mean is narrower than the shift. ``sd = 0`` gives 0 for a non-zero shift;
    0/0, ``n < 2`` and null inputs give null.
    """
    mean, sd, n = _col(mean), _col(sd), _col(n)
    shift = mean * F.lit(float(threshold_pct)) / F.lit(100.0)
    se = sd / F.sqrt(n.cast("double"))
    return (
        F.when(mean.isNull() | sd.isNull() | n.isNull() | (n < 2), F.lit(None).cast("double"))
        .when((se == 0) & (shift == 0), F.lit(None).cast("double"))
        .when(se == 0, F.lit(0.0))
        .otherwise(t_two_sided_pvalue(shift / se, n - 1))
    )


def _expansion_estimate(x: float, v: Column) -> Column:
    """Abramowitz and Stegun 26.7.5: t quantile from the normal quantile ``x``."""
    g1 = (x ** 3 + x) / 4
    g2 = (5 * x ** 5 + 16 * x ** 3 + 3 * x) / 96
    g3 = (3 * x ** 7 + 19 * x ** 5 + 17 * x ** 3 - 15 * x) / 384
    g4 = (79 * x ** 9 + 776 * x ** 7 + 1482 * x ** 5 - 1920 * x ** 3 - 945 * x) / 92160
    return (F.lit(x) + F.lit(g1) / v + F.lit(g2) / F.pow(v, 2) + F.lit(g3) / F.pow(v, 3)
            + F.lit(g4) / F.pow(v, 4))


def t_quantile(prob: float, df, iterations: int = 56) -> Column:
    """Upper ``prob`` quantile (0.5 < prob <= 0.9995) of the t distribution.

    One and two degrees of freedom have closed forms. Otherwise the series
    expansion in the normal quantile gives a start that is refined by
    bisection of the exact tail between the normal quantile (a lower bound)
    and twice the start. Meant for a table of distinct degrees of freedom that
    is joined back to the rows afterwards.
    """
    if not 0.5 < prob <= 0.9995:
        raise ValueError("prob must lie in (0.5, 0.9995]")
    x = NormalDist().inv_cdf(prob)
    target = F.lit(2.0 * (1.0 - prob))
    v = _col(df)
    vd = v.cast("double")
    one_df = F.lit(math.tan(math.pi * (prob - 0.5)))
    two_df = F.lit((2 * prob - 1) / math.sqrt(2 * prob * (1 - prob)))
    est = _expansion_estimate(x, vd)
    start = F.struct(F.lit(x).alias("lo"), (F.lit(2.0) * est + F.lit(1.0)).alias("hi"))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        return F.when(t_two_sided_pvalue(mid, v) > target,
                      F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
            .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    bounds = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    return (F.when(v == 1, one_df).when(v == 2, two_df)
            .when(v >= 3, (bounds["lo"] + bounds["hi"]) / 2))


# Counts up to this one are tried with the exact tail; larger ones follow from the quantile's expansion,
# whose error is below 1e-10 from here on.
EXACT_REPLICATES = 257


def replicates_needed(mean="cpm_avg", sd="sd", threshold_pct: float = 10, alpha: float = 0.10) -> Column:
    """Smallest replicate count at which ``precision_pvalue`` falls below ``alpha``, mean and spread unchanged.

    At least 2, with no upper limit. Null when the mean is 0 or an input is null.
    """
    mean, sd = _col(mean), _col(sd)

    def halve(acc, _i):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2)
        return F.when(precision_pvalue(mean, sd, mid, threshold_pct) < alpha,
                      F.struct(acc["lo"].alias("lo"), mid.alias("hi"))) \
            .otherwise(F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi")))

    start = F.struct(F.lit(2).cast("long").alias("lo"), F.lit(EXACT_REPLICATES + 1).cast("long").alias("hi"))
    steps = F.sequence(F.lit(1), F.lit(math.ceil(math.log2(EXACT_REPLICATES))))
    exact = F.aggregate(steps, start, halve)["hi"]

    # The count k solves k = (q(k - 1) * sd / shift)^2; q hardly depends on k here, so a few steps settle it.
    x = NormalDist().inv_cdf(1 - alpha / 2)
    ratio = sd / F.abs(mean * F.lit(float(threshold_pct)) / F.lit(100.0))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(6)), F.pow(F.lit(x) * ratio, 2) + F.lit(2.0),
                         lambda k, _i: F.pow(_expansion_estimate(x, k - 1) * ratio, 2))
    return F.when((mean != 0) & sd.isNotNull(),
                  F.when(exact <= EXACT_REPLICATES, exact).otherwise(F.floor(solved) + 1))
