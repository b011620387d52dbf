"""Running jobs by name and writing their results."""

import pytest

from tests.compare import assert_same_rows
from viewyield import cli
from viewyield.plans import audits, revenue
from viewyield.sources.csv_io import read_stats_csv


@pytest.mark.parametrize("name", ["revenue_per_view_by_buckets", "revenue.no_such_job",
                                  "no_module.daily_traffic_summary", "reliability._scored_flagship",
                                  "revenue.load_table"])
def test_unknown_or_private_names_are_refused(name):
    with pytest.raises(ValueError):
        cli.resolve(name)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_run_writes_the_result(spark, sf001, tmp_path, fmt):
    out = str(tmp_path / "traffic")
    result = cli.run(spark, "audits.daily_traffic_summary", sf001, out, fmt)
    written = (spark.read.parquet(out) if fmt == "parquet"
               else read_stats_csv(spark, out, result.schema))
    assert_same_rows(written, result.toPandas(), rel=1e-12, abs_=1e-12)
