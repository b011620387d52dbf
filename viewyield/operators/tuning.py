"""Comparison of analysis runs that differ in date range and bucket count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewyield.operators.reliability import is_reliable


def count_reliable(scored_runs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Rows and reliable rows (``pvalue < alpha``; null is not) per run."""
    return scored_runs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(is_reliable(alpha)).alias("n_reliable"))


def lookup_item(scored: DataFrame, item_id: int, columns: Sequence[str] = ("cpm_avg", "pvalue")) -> DataFrame:
    """The rows of one probe product."""
    return scored.where(F.col("item_id") == F.lit(item_id)).select("item_id", *columns)


def summarize_runs(scored_runs: DataFrame, runs: DataFrame, probe_item: int,
                   alpha: float = 0.05) -> DataFrame:
    """One row per run of ``runs``: reliable count and the probe's mean and p-value.

    Runs with no rows still appear, with a count of 0 and null probe values.
    """
    is_probe = F.col("item_id") == F.lit(probe_item)
    per_run = scored_runs.groupBy("run_id").agg(
        F.count_if(is_reliable(alpha)).alias("n_reliable"),
        F.max(F.when(is_probe, F.col("cpm_avg"))).alias("cpm_avg"),
        F.max(F.when(is_probe, F.col("pvalue"))).alias("pvalue"),
    )
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.lit(probe_item).cast("long").alias("item_id"),
                    F.coalesce("n_reliable", F.lit(0)).cast("long").alias("n_reliable"),
                    "cpm_avg", "pvalue"))


def pivot_runs(values: DataFrame, value: str, n_rows: int = 6, n_cols: int = 3,
               digits: int | None = None) -> DataFrame:
    """Lay one value per run out as an ``n_rows`` x ``n_cols`` table, column by column.

    Runs are ordered by id; the run at zero-based position i goes to row
    ``i % n_rows + 1`` and column ``V(i div n_rows + 1)``. The input is the
    short list of runs (one row each), so ordering it in one task is cheap.
    """
    pos = F.row_number().over(Window.orderBy("run_id")) - 1
    placed = values.select(
        (pos % n_rows + 1).cast("int").alias("row"),
        F.concat(F.lit("V"), (F.floor(pos / n_rows) + 1).cast("string")).alias("col"),
        (F.round(value, digits) if digits is not None else F.col(value)).alias("v"))
    labels = [f"V{i + 1}" for i in range(n_cols)]
    grid = placed.groupBy("row").pivot("col", labels).agg(F.first("v"))
    return grid.select(F.col("row"), *[F.col(c).cast("double") for c in labels]).orderBy("row")


def shortest_reliable_range(scored_runs: DataFrame, runs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per (product, bucket count): the shortest range of a run making it reliable.

    Ties on length go to the smallest run id.
    """
    days = (F.datediff("end_date", "start_date") + 1).cast("int")
    run_days = runs.select("run_id", "n_groups", days.alias("days"))
    ranged = scored_runs.where(F.col("pvalue") < F.lit(alpha)).join(run_days, "run_id")
    best = ranged.groupBy("item_id", "n_groups").agg(F.min(F.struct("days", "run_id")).alias("b"))
    return best.select("item_id", "n_groups", F.col("b.days").alias("min_days"),
                       F.col("b.run_id").alias("run_id"))
