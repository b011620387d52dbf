"""Input loading shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewyield.config import RunConfig
from viewyield.operators.cleaning import clean_cpa, clean_cpc, clean_views
from viewyield.sources.tables import load_table


@dataclass(frozen=True)
class CleanLogs:
    views: DataFrame
    cpc: DataFrame
    cpa: DataFrame


def clean_logs(spark: SparkSession, data_dir: str, config: RunConfig | None,
               check: bool = False) -> CleanLogs:
    """The three logs over the run's day range, cleaned and priced."""
    return CleanLogs(
        views=clean_views(load_table(spark, data_dir, "page_views", check), config),
        cpc=clean_cpc(load_table(spark, data_dir, "cpc_clicks", check), config),
        cpa=clean_cpa(load_table(spark, data_dir, "cpa_clicks", check), config),
    )
