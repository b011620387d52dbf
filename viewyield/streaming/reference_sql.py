"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A streaming job, once all input has arrived, must equal the batch answer over
the whole tables, whatever the micro-batch boundaries were.
"""

from viewyield.plans.reference_sql import _ALL_DAYS, bucket_sql, clean_clicks_ctes, clean_views_cte

STREAM_VIEW_COUNTS_SQL = f"""WITH {clean_views_cte(_ALL_DAYS)}
SELECT user_key, item_id, COUNT(*) AS n_views, max(ts) AS last_ts FROM clean_views GROUP BY user_key, item_id"""

STREAM_ITEM_REVENUE_TOTALS_SQL = f"""WITH {clean_clicks_ctes(_ALL_DAYS)}, rows_ AS (
  SELECT item_id, revenue AS cpc, NULL::DOUBLE AS cpa FROM cpc
  UNION ALL SELECT item_id, NULL, revenue FROM cpa
)
SELECT item_id, coalesce(SUM(cpc), 0) AS cpc_revenue, coalesce(SUM(cpa), 0) AS cpa_revenue,
       COUNT(*) AS n_clicks
FROM rows_ GROUP BY item_id"""

STREAM_CLICK_DEDUP_SQL = "SELECT DISTINCT * FROM cpc_clicks"

STREAM_HOURLY_ITEM_VIEWS_SQL = f"""WITH {clean_views_cte(_ALL_DAYS)}
SELECT item_id, date_trunc('hour', ts) AS hour_start, COUNT(*) AS n_views, COUNT(DISTINCT user_key) AS n_users
FROM clean_views GROUP BY 1, 2"""

STREAM_ORPHAN_PAIRS_SQL = f"""WITH {clean_views_cte(_ALL_DAYS)}, {clean_clicks_ctes(_ALL_DAYS)}
SELECT m.user_key, m.item_id, coalesce(m.cpc_revenue, 0) + coalesce(m.cpa_revenue, 0) AS revenue
FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM clean_views v WHERE v.user_key = m.user_key AND v.item_id = m.item_id)"""

STREAM_BUCKET_USER_COUNTS_SQL = f"""SELECT {bucket_sql('user_key', 90)} AS bucket, COUNT(*) AS n_users
FROM (SELECT DISTINCT user_key FROM page_views WHERE status = '200' AND user_key IS NOT NULL) GROUP BY 1"""

STREAM_LATE_ROW_SHARE_SQL = """SELECT day, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE CAST(ts AS DATE) < day) AS late_rows,
  max((epoch_us(CAST(day AS TIMESTAMP)) + hour * 3600000000 - epoch_us(ts)) / 3600000000.0)
    FILTER (WHERE CAST(ts AS DATE) < day) AS max_delay_hours
FROM page_views GROUP BY day"""
