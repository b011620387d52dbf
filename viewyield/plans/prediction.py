"""Calibration of revenue per view against offer bids and fees, and prediction with the saved fits.

Trained on every product of the flagship run that has complete offers, precise or
not, so that the fits exist on data in which few single products are precise.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import DEFAULT_RUN, OFFER_VARIANTS, RunConfig
from viewyield.operators import calibration as C
from viewyield.plans.revenue import flagship_stats
from viewyield.session import job_dir, materialize, source_tag
from viewyield.sources.csv_io import read_offers_csv
from viewyield.sources.schemas import SCHEMAS
from viewyield.sources.tables import load_table, table_version

# The variant that prediction uses: the columns bid_se and fee_fe.
PREDICTOR = "se_fe"

FIT_SCHEMA = ("variant string, n_rows long, best_coef double, best_corr double, "
              "intercept double, b_bid double, b_fee double, r2 double")


def _calibration_dir(spark: SparkSession, data_dir: str, config: RunConfig) -> str:
    version = table_version(spark, data_dir, "page_views", "cpc_clicks", "cpa_clicks", "offer_features")
    return job_dir(spark, "offer_calibration", source_tag(data_dir, config, version))


def flagship_offer_calibration(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                               offers_csv: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per offer variant: the best blend of bid and fee, and the least-squares fit on both.

    Offers come from the ``offer_features`` table, or from a CSV file in which
    ``NULL`` means missing. Writes the correlation curves to ``curve`` and the
    fits to ``fits`` below ``out_dir``. A fit that isn't unique is null.
    """
    offers = (read_offers_csv(spark, offers_csv, SCHEMAS["offer_features"]) if offers_csv
              else load_table(spark, data_dir, "offer_features"))
    stats = flagship_stats(spark, data_dir, config).select("item_id", "cpm_avg")
    joined = stats.join(C.drop_incomplete(offers), "item_id")
    # One row per product and offer row; read once per variant below.
    rows = materialize(joined.withColumnsRenamed({"bid_se": f"bid_{PREDICTOR}", "fee_fe": f"fee_{PREDICTOR}"}))

    out = out_dir or _calibration_dir(spark, data_dir, config)
    variants = [*OFFER_VARIANTS, PREDICTOR]
    curve = C.correlation_sweep(rows, "cpm_avg", variants)
    curve.write.mode("overwrite").parquet(os.path.join(out, "curve"))
    best = C.best_coefficients(spark.read.schema(curve.schema).parquet(os.path.join(out, "curve")))

    fits = reduce(DataFrame.unionByName, [
        C.fit_linear(rows, "cpm_avg", f"bid_{v}", f"fee_{v}").withColumn("variant", F.lit(v)) for v in variants])
    fitted = fits.join(best, "variant").select(
        "variant", "n_rows", "best_coef", "best_corr", "intercept", "b_bid", "b_fee", "r2")
    fitted.write.mode("overwrite").json(os.path.join(out, "fits"))
    return load_fits(spark, out)


def load_fits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fits that a calibration saved, one row per variant."""
    return spark.read.schema(FIT_SCHEMA).json(os.path.join(out_dir, "fits"))


def predict_revenue_per_view(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN,
                             fits_dir: str | None = None) -> DataFrame:
    """Predicted revenue per view of every product with a bid and a fee, beside the measured value if any.

    Uses the fit saved by ``flagship_offer_calibration`` in ``fits_dir``. Without
    that argument it takes the one saved for these tables as they are now, and
    calibrates first if there is none.
    """
    try:
        fits = load_fits(spark, fits_dir or _calibration_dir(spark, data_dir, config))
    except AnalysisException as error:
        if fits_dir or error.getCondition() != "PATH_NOT_FOUND":
            raise
        fits = flagship_offer_calibration(spark, data_dir, config)
    offers = load_table(spark, data_dir, "offer_features").where("bid_se is not null and fee_fe is not null")
    predicted = C.apply_linear(offers.select("item_id", "bid_se", "fee_fe"), fits.where(F.col("variant") == PREDICTOR))
    measured = flagship_stats(spark, data_dir, config).select("item_id", "cpm_avg")
    return predicted.join(measured, "item_id", "left").select(
        "item_id", "bid_se", "fee_fe", "cpm_predicted", "cpm_avg")
