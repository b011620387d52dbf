"""Jobs over exported per-run statistics: scoring, counts and run tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.config import PROBE_ITEM
from viewyield.operators import tuning as TU
from viewyield.operators.reliability import filter_reliable, precision_halfwidth, score_precision
from viewyield.session import job_dir, source_tag
from viewyield.sources.csv_io import export_runs, read_runs, read_stats_csv, write_csv
from viewyield.sources.schemas import ITEM_STATS_EXPORT, RUN_EXPORTS
from viewyield.sources.tables import load_table

# Runs 72-89 form the 6 x 3 grid of date ranges by bucket counts.
GRID_RUNS = range(72, 90)


def _scored_exports(spark: SparkSession, data_dir: str, threshold_pct: float = 10) -> DataFrame:
    return score_precision(load_table(spark, data_dir, "run_exports"), threshold_pct)


def score_run_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported item statistic with its precision p-value at 10%."""
    return _scored_exports(spark, data_dir).select("run_id", "item_id", "cpm_avg", "sd", "n", "pvalue")


def reliable_run_exports(spark: SparkSession, data_dir: str, min_n: int = 30) -> DataFrame:
    """Exported items with ``n > 30`` reliable at 10%, p-value rounded to 4 digits."""
    exports = load_table(spark, data_dir, "run_exports").where(F.col("n") > F.lit(min_n))
    scored = score_precision(exports, 10)
    return filter_reliable(scored, alpha=0.10, digits=4).select(
        "run_id", "item_id", "cpm_avg", "sd", "n", "pvalue")


def reliable_count_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported items and items reliable at 5% per run."""
    return TU.count_reliable(_scored_exports(spark, data_dir), alpha=0.05)


def _grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_params").where(
        F.col("run_id").between(min(GRID_RUNS), max(GRID_RUNS)))


def run_comparison_summary(spark: SparkSession, data_dir: str, probe_item: int = PROBE_ITEM,
                           exports_dir: str | None = None) -> DataFrame:
    """Per grid run: items reliable at 5% and the probe's mean and p-value.

    The statistics travel as one CSV export per run, as analysts download
    them; they are read back tagged with the run id of each export.
    """
    path = exports_dir or job_dir(spark, "run_exports_csv", source_tag(data_dir))
    export_runs(load_table(spark, data_dir, "run_exports"), path)
    exports = read_runs(spark, path, ITEM_STATS_EXPORT, run_ids=list(GRID_RUNS))
    scored = score_precision(exports, 10)
    return TU.summarize_runs(scored, _grid_runs(spark, data_dir), probe_item, alpha=0.05)


def _probe_per_grid_run(spark: SparkSession, data_dir: str, probe_item: int) -> DataFrame:
    scored = _scored_exports(spark, data_dir).where(F.col("item_id") == F.lit(probe_item))
    return _grid_runs(spark, data_dir).select("run_id").join(
        scored.select("run_id", "cpm_avg", "pvalue"), "run_id", "left")


def run_pvalue_matrix(spark: SparkSession, data_dir: str, probe_item: int = PROBE_ITEM,
                      out_dir: str | None = None) -> DataFrame:
    """The probe's p-value per grid run as a 6 x 3 table (column by column), 4 digits."""
    table = TU.pivot_runs(_probe_per_grid_run(spark, data_dir, probe_item), "pvalue", digits=4)
    path = out_dir or job_dir(spark, "run_matrix", "pvalue", source_tag(data_dir, probe_item))
    write_csv(table, path)
    return read_stats_csv(spark, path, table.schema).orderBy("row")


def run_cpm_matrix(spark: SparkSession, data_dir: str, probe_item: int = PROBE_ITEM,
                   out_dir: str | None = None) -> DataFrame:
    """The probe's mean revenue per view per grid run as a 6 x 3 table, 2 digits."""
    table = TU.pivot_runs(_probe_per_grid_run(spark, data_dir, probe_item), "cpm_avg", digits=2)
    path = out_dir or job_dir(spark, "run_matrix", "cpm_avg", source_tag(data_dir, probe_item))
    write_csv(table, path)
    return read_stats_csv(spark, path, table.schema).orderBy("row")


def probe_item_by_run(spark: SparkSession, data_dir: str, probe_item: int = PROBE_ITEM) -> DataFrame:
    """Every run's parameters with the probe's mean, bucket count and p-value."""
    scored = _scored_exports(spark, data_dir).where(F.col("item_id") == F.lit(probe_item))
    runs = load_table(spark, data_dir, "run_params")
    return runs.join(scored.select("run_id", "cpm_avg", "n", "pvalue"), "run_id", "left").select(
        "run_id", "start_date", "end_date", "n_groups", "cpm_avg", "n", "pvalue")


def shortest_reliable_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (product, bucket count): the shortest run range reliable at 5%."""
    return TU.shortest_reliable_range(_scored_exports(spark, data_dir),
                                      load_table(spark, data_dir, "run_params"), alpha=0.05)


def item_precision_halfwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported item: the smallest shift (percent of mean) resolved at 95% confidence."""
    return precision_halfwidth(load_table(spark, data_dir, "run_exports"), 0.95).select(
        "run_id", "item_id", "halfwidth_pct")


def stats_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export run statistics to CSV with a header and read them back with the schema."""
    path = out_dir or job_dir(spark, "stats_csv", source_tag(data_dir))
    write_csv(load_table(spark, data_dir, "run_exports"), path, null_token="NULL")
    return read_stats_csv(spark, path, RUN_EXPORTS, null_token="NULL")
