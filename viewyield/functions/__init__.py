"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from viewyield.functions.columns import (
    bucket_of,
    cpa_click_kept,
    cpa_revenue,
    cpc_click_kept,
    cpc_revenue,
    is_numeric_key,
    product_id,
    request_path,
    utc_date,
    utc_hour_start,
    valid_user,
    view_kept,
)
from viewyield.functions.tdist import t_quantile, t_two_sided_pvalue, precision_pvalue

__all__ = [
    "bucket_of", "cpa_click_kept", "cpa_revenue", "cpc_click_kept", "cpc_revenue",
    "is_numeric_key", "product_id", "request_path", "utc_date", "utc_hour_start",
    "valid_user", "view_kept", "t_quantile", "t_two_sided_pvalue", "precision_pvalue",
]
