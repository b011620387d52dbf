import pytest

from tests.compare import assert_matches_sql
from viewyield.plans import reference_sql as R
from viewyield.plans import revenue

CASES = [
    ("request_paths", revenue.request_paths, R.REQUEST_PATHS_SQL),
    ("clean_item_views", revenue.clean_item_views, R.CLEAN_ITEM_VIEWS_SQL),
    ("views_per_user_item", revenue.views_per_user_item, R.VIEWS_PER_USER_ITEM_SQL),
    ("user_buckets", revenue.user_buckets, R.USER_BUCKETS_SQL),
    ("cpc_revenue_per_user_item", revenue.cpc_revenue_per_user_item, R.CPC_REVENUE_PER_USER_ITEM_SQL),
    ("cpa_revenue_per_user_item", revenue.cpa_revenue_per_user_item, R.CPA_REVENUE_PER_USER_ITEM_SQL),
    ("merged_click_revenue", revenue.merged_click_revenue, R.MERGED_CLICK_REVENUE_SQL),
    ("attributed_views", revenue.attributed_views, R.ATTRIBUTED_VIEWS_SQL),
    ("bucket_cpm", revenue.bucket_cpm, R.BUCKET_CPM_SQL),
    ("item_bucket_stats", revenue.item_bucket_stats, R.ITEM_BUCKET_STATS_SQL),
    ("revenue_per_view_by_buckets", revenue.revenue_per_view_by_buckets, R.REVENUE_PER_VIEW_BY_BUCKETS_SQL),
    ("revenue_conservation_check", revenue.revenue_conservation_check, R.REVENUE_CONSERVATION_CHECK_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, job, sql, request):
    from tests.conftest import data_dir

    path = data_dir(dataset)
    assert_matches_sql(job(spark, path), sql, path, rel=1e-9, abs_=1e-9)
