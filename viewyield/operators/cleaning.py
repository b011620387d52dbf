"""Cleaning of the access log and the two click logs.

The access log keeps successful desktop requests of valid users for product
pages; the click logs keep clean clicks of known users on product-page
placements and price them in currency. Rows are never deduplicated: repeated
views and re-delivered clicks count each time, as in the source jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewyield.config import ACCEPTED_PLACEMENTS, DESKTOP_HOST_PREFIX, OK_STATUS, RunConfig
from viewyield.functions.columns import (
    cpa_click_kept,
    cpa_revenue,
    cpc_click_kept,
    cpc_revenue,
    product_id,
    request_path,
    request_product_id,
    valid_user,
    view_kept,
)
from viewyield.sources.tables import scan_date_range


def extract_paths(access: DataFrame) -> DataFrame:
    """Add ``path``: the request without query string and fragment."""
    return access.withColumn("path", request_path("request"))


def extract_item_ids(access: DataFrame) -> DataFrame:
    """Add ``item_id`` from ``path``: the last digit run after a '/' of a /product path."""
    return access.withColumn("item_id", product_id("path"))


def filter_valid_users(access: DataFrame) -> DataFrame:
    """Drop null, empty and non-numeric user keys."""
    return access.where(valid_user("user_key"))


def filter_desktop_views(access: DataFrame, host_prefix: str = DESKTOP_HOST_PREFIX,
                         status: str = OK_STATUS) -> DataFrame:
    """Keep successful requests whose host starts with the desktop prefix; null hosts fail."""
    return access.where((F.col("status") == F.lit(status)) & F.col("vhost").startswith(host_prefix))


def filter_item_pages(access: DataFrame) -> DataFrame:
    """Keep rows whose extracted product id is above 0."""
    return access.where(F.col("item_id") > 0)


def clean_views(access: DataFrame, config: RunConfig | None = None,
                columns=("day", "hour", "ts", "user_key", "path", "item_id")) -> DataFrame:
    """Clean product views of the run's day range, one row per kept request.

    When ``config`` is None the whole log is used.
    """
    if config is not None:
        access = scan_date_range(access, config.start, config.end)
        host, status = config.host_prefix, config.status
    else:
        host, status = DESKTOP_HOST_PREFIX, OK_STATUS
    kept = access.where(view_kept(host, status))
    return kept.select(*[_view_column(c).alias(c) for c in columns])


def _view_column(name: str):
    if name == "path":
        return request_path("request")
    if name == "item_id":
        return request_product_id("request")
    return F.col(name)


def filter_cpc_clicks(cpc: DataFrame, placements=ACCEPTED_PLACEMENTS) -> DataFrame:
    """Keep clean paid clicks (fraud flag null or 0, state 1, user, item > 0, placement)."""
    return cpc.where(cpc_click_kept(placements))


def filter_cpa_clicks(cpa: DataFrame, placements=ACCEPTED_PLACEMENTS) -> DataFrame:
    """Keep clean action clicks: the paid-click rules plus type_id null or 0."""
    return cpa.where(cpa_click_kept(placements))


def price_cpc_clicks(cpc: DataFrame) -> DataFrame:
    """Add ``revenue`` = price * 30 / 100."""
    return cpc.withColumn("revenue", cpc_revenue("price"))


def price_cpa_clicks(cpa: DataFrame) -> DataFrame:
    """Add ``revenue`` = offer_price * fee * 0.05."""
    return cpa.withColumn("revenue", cpa_revenue("offer_price", "fee"))


def clean_cpc(cpc: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Priced clean paid clicks of the run's day range."""
    if config is not None:
        cpc = scan_date_range(cpc, config.start, config.end)
        placements = config.placements
    else:
        placements = ACCEPTED_PLACEMENTS
    return price_cpc_clicks(filter_cpc_clicks(cpc, placements))


def clean_cpa(cpa: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Priced clean action clicks of the run's day range."""
    if config is not None:
        cpa = scan_date_range(cpa, config.start, config.end)
        placements = config.placements
    else:
        placements = ACCEPTED_PLACEMENTS
    return price_cpa_clicks(filter_cpa_clicks(cpa, placements))
