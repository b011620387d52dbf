import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from viewyield.plans import reliability
from viewyield.plans import reference_sql as R


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_revenue_per_view_by_days(spark, dataset):
    path = data_dir(dataset)
    assert_matches_sql(reliability.revenue_per_view_by_days(spark, path), R.REVENUE_PER_VIEW_BY_DAYS_SQL, path,
                       rel=1e-8, abs_=1e-9)
