"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``*_SQL`` constant is a self-contained query over the input tables
registered as views under their names (``page_views``, ``cpc_clicks``, ...).
The tests run them in DuckDB and compare with the Spark jobs. They are plain,
unoptimised statements of the rules; the Spark jobs plan differently.
"""

from __future__ import annotations

import math

SPAN = "DATE '2025-09-01' AND DATE '2025-11-30'"
PLACEMENTS = "(6, 13, 21, 26, 27, 61, 62, 63, 64, 144, 200, 201, 205, 206, 207, 208, 209, 210, 211)"
NUMERIC = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def bucket_sql(key: str, n_groups) -> str:
    """User bucket: first 7 characters as an integer, modulo the group count."""
    return (f"(TRY_CAST(NULLIF(regexp_extract(substring({key}, 1, 7), "
            rf"'^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) % {n_groups})")


def item_sql(request: str) -> str:
    """Product id of a request: last digit run after '/' of a /product path."""
    return (f"TRY_CAST(NULLIF(regexp_extract(regexp_extract({request}, '^([^?#]*)', 1), "
            f"'(?s)^/product.*/([0-9]+)', 1), '') AS BIGINT)")


def pvalue_sql(mean: str, sd: str, n: str, threshold: float = 10) -> str:
    """Two-sided Student-t p-value of a threshold-percent shift (finite series)."""
    t = f"abs(({mean} * {threshold} / 100.0) / ({sd} / sqrt({n})))"
    v = f"({n} - 1)"
    theta = f"atan({t} / sqrt({v}))"
    k = f"({v} // 2)"
    o = f"({v} % 2)"
    series = (f"(CASE WHEN {k} = 0 THEN 0.0 WHEN {k} = 1 THEN 1.0 ELSE "
              f"list_reduce(generate_series({k} - 1, 1, -1), "
              f"lambda acc, j: 1.0 + acc * cos({theta}) ^ 2 * (2 * j - 1 + {o}) / (2 * j + {o}), 1.0) END)")
    p = (f"(CASE WHEN {o} = 0 THEN 1.0 - sin({theta}) * {series} "
         f"ELSE 1.0 - {2.0 / math.pi!r} * ({theta} + sin({theta}) * cos({theta}) * {series}) END)")
    return (f"(CASE WHEN {mean} IS NULL OR {sd} IS NULL OR {n} IS NULL OR {n} < 2 THEN NULL "
            f"WHEN {sd} = 0 AND {mean} = 0 THEN NULL WHEN {sd} = 0 THEN 0.0 "
            f"ELSE greatest(0.0, least(1.0, {p})) END)")


def clean_views_cte(span: str = SPAN) -> str:
    return f"""clean_views AS (
  SELECT day, hour, ts, user_key, item_id FROM (
    SELECT day, hour, ts, user_key, {item_sql('request')} AS item_id
    FROM page_views
    WHERE day BETWEEN {span}
      AND user_key IS NOT NULL AND user_key <> '' AND regexp_matches(user_key, {NUMERIC})
      AND status = '200' AND starts_with(vhost, 'shop.example.')
  ) WHERE item_id > 0
)"""


def clean_clicks_ctes(span: str = SPAN) -> str:
    return f"""cpc AS (
  SELECT day, user_key, item_id, price * 30 / 100 AS revenue FROM cpc_clicks
  WHERE day BETWEEN {span} AND coalesce(fraud_flag, 0) = 0 AND state = 1
    AND user_key IS NOT NULL AND user_key <> '' AND item_id > 0 AND placement IN {PLACEMENTS}
), cpa AS (
  SELECT day, user_key, item_id, offer_price * fee * 0.05 AS revenue FROM cpa_clicks
  WHERE day BETWEEN {span} AND coalesce(fraud_flag, 0) = 0 AND state = 1
    AND coalesce(type_id, 0) = 0
    AND user_key IS NOT NULL AND user_key <> '' AND item_id > 0 AND placement IN {PLACEMENTS}
), cpc_pairs AS (
  SELECT user_key, item_id, SUM(revenue) AS cpc_revenue, COUNT(*) AS n_clicks
  FROM cpc GROUP BY user_key, item_id
), cpa_pairs AS (
  SELECT user_key, item_id, SUM(revenue) AS cpa_revenue, COUNT(*) AS n_clicks
  FROM cpa GROUP BY user_key, item_id
), merged AS (
  SELECT user_key, item_id, cpc_revenue, cpa_revenue
  FROM cpc_pairs FULL OUTER JOIN cpa_pairs USING (user_key, item_id)
)"""


def attribution_ctes(n_groups: int = 100, span: str = SPAN) -> str:
    return f"""{clean_views_cte(span)}, {clean_clicks_ctes(span)}, view_pairs AS (
  SELECT user_key, item_id, {bucket_sql('user_key', n_groups)} AS bucket, COUNT(*) AS n_views
  FROM clean_views GROUP BY user_key, item_id
), attributed AS (
  SELECT v.user_key, v.item_id, v.bucket, v.n_views, m.cpc_revenue, m.cpa_revenue
  FROM view_pairs v LEFT JOIN merged m ON v.user_key = m.user_key AND v.item_id = m.item_id
), buckets AS (
  SELECT item_id, bucket, COUNT(*) AS n_users, SUM(n_views) AS views,
         (SUM(coalesce(cpa_revenue, 0)) + SUM(coalesce(cpc_revenue, 0))) / SUM(n_views) AS cpm
  FROM attributed GROUP BY item_id, bucket
), item_stats AS (
  SELECT item_id, AVG(cpm) AS cpm_avg, COUNT(*) AS n, STDDEV_SAMP(cpm) AS sd,
         list_sort(list(cpm)) AS cpm_array
  FROM buckets GROUP BY item_id
)"""


REQUEST_PATHS_SQL = "SELECT day, user_key, regexp_extract(request, '^([^?#]*)', 1) AS path FROM page_views"

CLEAN_ITEM_VIEWS_SQL = f"WITH {clean_views_cte()} SELECT day, hour, user_key, item_id FROM clean_views"

VIEWS_PER_USER_ITEM_SQL = f"""WITH {clean_views_cte()}
SELECT user_key, item_id, {bucket_sql('user_key', 100)} AS bucket, COUNT(*) AS n_views
FROM clean_views GROUP BY user_key, item_id"""

USER_BUCKETS_SQL = f"""SELECT DISTINCT user_key, {bucket_sql('user_key', 100)} AS bucket FROM page_views
WHERE day BETWEEN {SPAN} AND user_key IS NOT NULL AND user_key <> ''
  AND regexp_matches(user_key, {NUMERIC}) AND status = '200' AND starts_with(vhost, 'shop.example.')"""

CPC_REVENUE_PER_USER_ITEM_SQL = f"WITH {clean_clicks_ctes()} SELECT * FROM cpc_pairs"

CPA_REVENUE_PER_USER_ITEM_SQL = f"WITH {clean_clicks_ctes()} SELECT * FROM cpa_pairs"

MERGED_CLICK_REVENUE_SQL = f"WITH {clean_clicks_ctes()} SELECT * FROM merged"

ATTRIBUTED_VIEWS_SQL = f"WITH {attribution_ctes()} SELECT * FROM attributed"

BUCKET_CPM_SQL = f"WITH {attribution_ctes()} SELECT * FROM buckets"

ITEM_BUCKET_STATS_SQL = f"WITH {attribution_ctes()} SELECT item_id, cpm_avg, n, sd, cpm_array FROM item_stats"

REVENUE_PER_VIEW_BY_BUCKETS_SQL = f"""WITH {attribution_ctes()}
SELECT DATE '2025-09-01' AS start_date, DATE '2025-11-30' AS end_date, item_id, cpm_avg, n, sd, cpm_array
FROM item_stats WHERE cpm_avg > 0 AND n > 30"""

REVENUE_CONSERVATION_CHECK_SQL = f"""WITH {attribution_ctes()}, parts AS (
  SELECT coalesce(SUM(coalesce(m.cpc_revenue, 0) + coalesce(m.cpa_revenue, 0)), 0) AS total_revenue,
         coalesce(SUM(CASE WHEN v.user_key IS NOT NULL
                           THEN coalesce(m.cpc_revenue, 0) + coalesce(m.cpa_revenue, 0) END), 0) AS attributed_revenue,
         coalesce(SUM(CASE WHEN v.user_key IS NULL
                           THEN coalesce(m.cpc_revenue, 0) + coalesce(m.cpa_revenue, 0) END), 0) AS orphan_revenue
  FROM merged m LEFT JOIN view_pairs v ON v.user_key = m.user_key AND v.item_id = m.item_id
)
SELECT *, abs(total_revenue - attributed_revenue - orphan_revenue) <= 1e-6 * greatest(1, total_revenue) AS balanced
FROM parts"""


REVENUE_PER_VIEW_SCORED = f"""{attribution_ctes()}, flagship AS (
  SELECT item_id, cpm_avg, sd, n FROM item_stats WHERE cpm_avg > 0 AND n > 30
)"""


def reliable_items_report_sql(threshold: float = 10) -> str:
    return f"""WITH {REVENUE_PER_VIEW_SCORED}, scored AS (
  SELECT *, {pvalue_sql('cpm_avg', 'sd', 'n', threshold)} AS pvalue FROM flagship
)
SELECT item_id, cpm_avg, sd, n, round(pvalue, 4) AS pvalue FROM scored WHERE pvalue < 0.10"""


def reliable_items_enriched_sql(threshold: float = 10) -> str:
    return f"""WITH r AS ({reliable_items_report_sql(threshold)})
SELECT r.item_id, i.name, i.category_id, r.cpm_avg, r.sd, r.n, r.pvalue
FROM r LEFT JOIN item_dict i ON r.item_id = i.id"""


DAILY_CPM_ENRICHED_SQL = """SELECT d.item_id, d.day, d.cpm, i.name, i.category_id
FROM daily_cpm d LEFT JOIN item_dict i ON d.item_id = i.id"""


def daily_ctes(threshold: float = 10) -> str:
    offers = ", ".join(f"o.{k}_{v}" for v in ("all", "15", "30", "45") for k in ("bid", "fee"))
    not_null = " AND ".join(
        f"{c} IS NOT NULL" for c in ["r.name", "r.category_id", "r.cpm_avg", "r.sd", "r.n", "r.pvalue"]
        + [f"o.{k}_{v}" for v in ("all", "15", "30", "45") for k in ("bid", "fee")]
        + ["o.bid_se", "o.fee_fe", "o.item_id"])
    return f"""daily_stats AS (
  SELECT d.item_id, i.name, i.category_id, AVG(d.cpm) AS cpm_avg, STDDEV_SAMP(d.cpm) AS sd,
         COUNT(*) AS n, list_sort(list(d.cpm) FILTER (WHERE d.cpm IS NOT NULL)) AS cpm_array
  FROM daily_cpm d LEFT JOIN item_dict i ON d.item_id = i.id
  GROUP BY d.item_id, i.name, i.category_id
  HAVING COUNT(*) = 21 AND AVG(d.cpm) > 0
), daily_scored AS (
  SELECT *, {pvalue_sql('cpm_avg', 'sd', 'n', threshold)} AS pvalue FROM daily_stats
), daily_rel AS (
  SELECT item_id, name, category_id, cpm_avg, sd, n, round(pvalue, 4) AS pvalue
  FROM daily_scored WHERE pvalue < 0.10
), counts AS (
  SELECT category_id, COUNT(*) AS n_items FROM daily_rel
  WHERE name IS NOT NULL AND category_id IS NOT NULL GROUP BY category_id
), cut AS (
  SELECT quantile_cont(n_items, 0.85) AS q FROM counts
), top_items AS (
  SELECT item_id, name, category_id, cpm_avg, pvalue FROM daily_rel
  WHERE category_id IN (SELECT c.category_id FROM counts c, cut WHERE c.n_items > cut.q)
), with_offers AS (
  SELECT r.item_id, r.name, r.category_id, r.cpm_avg, r.sd, r.n, r.pvalue, {offers}, o.bid_se, o.fee_fe
  FROM daily_rel r LEFT JOIN offer_features o ON r.item_id = o.item_id
  WHERE {not_null}
)"""


DAILY_ITEM_STATS_SQL = f"WITH {daily_ctes()} SELECT item_id, name, category_id, cpm_avg, sd, n, cpm_array FROM daily_stats"


def daily_reliable_items_sql(threshold: float = 10) -> str:
    return f"WITH {daily_ctes(threshold)} SELECT * FROM daily_rel"


def reliable_items_per_category_sql(threshold: float = 10) -> str:
    return f"WITH {daily_ctes(threshold)} SELECT * FROM counts"


def top_category_items_sql(threshold: float = 10) -> str:
    return f"WITH {daily_ctes(threshold)} SELECT * FROM top_items"


def category_cpm_density_sql(threshold: float = 10) -> str:
    return f"""WITH {daily_ctes(threshold)}, vals AS (
  SELECT category_id AS g, cpm_avg AS v FROM top_items
), grp AS (
  SELECT g, COUNT(*) AS m, stddev_samp(v) AS sd,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, any_value(v) AS first_v
  FROM vals GROUP BY g HAVING COUNT(*) >= 2
), bw AS (
  SELECT g, m, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                           WHEN sd > 0 THEN sd WHEN abs(first_v) > 0 THEN abs(first_v) ELSE 1.0 END)
               * pow(m, -0.2) AS h
  FROM grp
), kept AS (
  SELECT vals.g, vals.v, bw.m, bw.h FROM vals JOIN bw USING (g)
), bounds AS (
  SELECT min(v) AS lo, max(v) AS hi FROM kept
), grid AS (
  SELECT k AS point, lo + k * (CASE WHEN hi > lo THEN (hi - lo) / 511 ELSE 0 END) AS x
  FROM range(0, 512) t(k), bounds
)
SELECT kept.g AS category_id, CAST(grid.point AS INTEGER) AS point, grid.x,
       sum(exp(-0.5 * ((grid.x - kept.v) / kept.h) ^ 2) / sqrt(2 * pi()) / kept.h) / max(kept.m) AS density
FROM kept, grid GROUP BY kept.g, grid.point, grid.x"""


def reliable_items_with_offers_sql(threshold: float = 10) -> str:
    return f"WITH {daily_ctes(threshold)} SELECT * FROM with_offers"


def _long_offers() -> str:
    return " UNION ALL ".join(
        f"SELECT cpm_avg, '{v}' AS variant, bid_{v} AS bid, fee_{v} AS fee FROM with_offers"
        for v in ("all", "15", "30", "45"))


def offer_blend_correlation_curve_sql(threshold: float = 10) -> str:
    return f"""WITH {daily_ctes(threshold)}, long AS ({_long_offers()}),
grid AS (SELECT k / 10.0 AS coef FROM range(0, 1001) t(k)),
variants AS (SELECT * FROM (VALUES ('all'), ('15'), ('30'), ('45')) v(variant))
SELECT g.coef, v.variant,
       CASE WHEN COUNT(l.cpm_avg) >= 2 AND var_samp(l.cpm_avg) > 0 AND var_samp(l.bid * g.coef + l.fee) > 0
            THEN corr(l.cpm_avg, l.bid * g.coef + l.fee) END AS corr
FROM grid g CROSS JOIN variants v LEFT JOIN long l ON l.variant = v.variant
GROUP BY g.coef, v.variant"""


def best_blend_coefficient_sql(threshold: float = 10) -> str:
    return f"""WITH curve AS ({offer_blend_correlation_curve_sql(threshold)}),
ranked AS (
  SELECT variant, coef, corr, row_number() OVER (PARTITION BY variant ORDER BY corr DESC, coef) AS rn
  FROM curve WHERE corr IS NOT NULL
)
SELECT v.variant, r.coef AS best_coef, r.corr AS best_corr
FROM (SELECT DISTINCT variant FROM curve) v LEFT JOIN ranked r ON r.variant = v.variant AND r.rn = 1"""


def blend_correlation_sql(threshold: float = 10) -> str:
    return f"""WITH {daily_ctes(threshold)}
SELECT COUNT(*) AS n_rows,
       CASE WHEN COUNT(*) >= 2 AND var_samp(cpm_avg) > 0 AND var_samp(bid_se * 28 + fee_fe) > 0
            THEN corr(cpm_avg, bid_se * 28 + fee_fe) END AS corr
FROM with_offers"""


def cpm_prediction_scatter_sql(threshold: float = 10) -> str:
    return f"""WITH {daily_ctes(threshold)}
SELECT item_id, cpm_avg, bid_se, fee_fe, bid_se * 28 + fee_fe AS cpm_predicted FROM with_offers"""


SCORED_EXPORTS = f"scored AS (SELECT *, {pvalue_sql('cpm_avg', 'sd', 'n', 10)} AS pvalue FROM run_exports)"

SCORE_RUN_EXPORTS_SQL = f"WITH {SCORED_EXPORTS} SELECT run_id, item_id, cpm_avg, sd, n, pvalue FROM scored"

RELIABLE_RUN_EXPORTS_SQL = f"""WITH {SCORED_EXPORTS}
SELECT run_id, item_id, cpm_avg, sd, n, round(pvalue, 4) AS pvalue FROM scored
WHERE n > 30 AND pvalue < 0.10"""

RELIABLE_COUNT_PER_RUN_SQL = f"""WITH {SCORED_EXPORTS}
SELECT run_id, COUNT(*) AS n_items, COUNT(*) FILTER (WHERE pvalue < 0.05) AS n_reliable
FROM scored GROUP BY run_id"""

RUN_COMPARISON_SUMMARY_SQL = f"""WITH {SCORED_EXPORTS}
SELECT r.run_id, CAST(10000777 AS BIGINT) AS item_id, coalesce(s.n_rel, 0) AS n_reliable, p.cpm_avg, p.pvalue
FROM run_params r
LEFT JOIN (SELECT run_id, COUNT(*) FILTER (WHERE pvalue < 0.05) AS n_rel FROM scored GROUP BY run_id) s
  ON s.run_id = r.run_id
LEFT JOIN (SELECT run_id, cpm_avg, pvalue FROM scored WHERE item_id = 10000777) p ON p.run_id = r.run_id
WHERE r.run_id BETWEEN 72 AND 89"""

PROBE_ITEM_BY_RUN_SQL = f"""WITH {SCORED_EXPORTS}
SELECT r.run_id, r.start_date, r.end_date, r.n_groups, p.cpm_avg, p.n, p.pvalue
FROM run_params r LEFT JOIN (SELECT * FROM scored WHERE item_id = 10000777) p ON p.run_id = r.run_id"""

SHORTEST_RELIABLE_RANGE_SQL = f"""WITH {SCORED_EXPORTS}, ranked AS (
  SELECT s.item_id, r.n_groups, CAST(r.end_date - r.start_date + 1 AS INTEGER) AS min_days, s.run_id,
         row_number() OVER (PARTITION BY s.item_id, r.n_groups
                            ORDER BY r.end_date - r.start_date, s.run_id) AS rn
  FROM scored s JOIN run_params r ON s.run_id = r.run_id WHERE s.pvalue < 0.05
)
SELECT item_id, n_groups, min_days, run_id FROM ranked WHERE rn = 1"""


def run_matrix_sql(value: str, digits: int) -> str:
    cols = ", ".join(f"max(CASE WHEN pos // 6 = {j} THEN round(v, {digits}) END) AS V{j + 1}" for j in range(3))
    return f"""WITH {SCORED_EXPORTS}, probe AS (
  SELECT r.run_id, s.{value} AS v, row_number() OVER (ORDER BY r.run_id) - 1 AS pos
  FROM run_params r LEFT JOIN scored s ON s.run_id = r.run_id AND s.item_id = 10000777
  WHERE r.run_id BETWEEN 72 AND 89
)
SELECT CAST(pos % 6 + 1 AS INTEGER) AS "row", {cols} FROM probe GROUP BY 1 ORDER BY 1"""


RUN_PVALUE_MATRIX_SQL = run_matrix_sql("pvalue", 4)

RUN_CPM_MATRIX_SQL = run_matrix_sql("cpm_avg", 2)

STATS_CSV_ROUNDTRIP_SQL = "SELECT run_id, item_id, cpm_avg, sd, n FROM run_exports"

RELIABLE_ITEMS_REPORT_SQL = reliable_items_report_sql()
RELIABLE_ITEMS_ENRICHED_SQL = reliable_items_enriched_sql()
DAILY_RELIABLE_ITEMS_SQL = daily_reliable_items_sql()
RELIABLE_ITEMS_PER_CATEGORY_SQL = reliable_items_per_category_sql()
TOP_CATEGORY_ITEMS_SQL = top_category_items_sql()
CATEGORY_CPM_DENSITY_SQL = category_cpm_density_sql()
RELIABLE_ITEMS_WITH_OFFERS_SQL = reliable_items_with_offers_sql()
OFFER_BLEND_CORRELATION_CURVE_SQL = offer_blend_correlation_curve_sql()
BEST_BLEND_COEFFICIENT_SQL = best_blend_coefficient_sql()
BLEND_CORRELATION_SQL = blend_correlation_sql()
CPM_PREDICTION_SCATTER_SQL = cpm_prediction_scatter_sql()


def view_clean_flag(span: str | None = None) -> str:
    cond = (f"user_key IS NOT NULL AND user_key <> '' AND regexp_matches(user_key, {NUMERIC}) "
            f"AND status = '200' AND starts_with(vhost, 'shop.example.') AND {item_sql('request')} > 0")
    return f"coalesce({cond}, false)"


def click_kept_flag(action: bool) -> str:
    cond = ("coalesce(fraud_flag, 0) = 0 AND state = 1 AND user_key IS NOT NULL AND user_key <> '' "
            f"AND item_id > 0 AND placement IN {PLACEMENTS}")
    if action:
        cond += " AND coalesce(type_id, 0) = 0"
    return f"coalesce({cond}, false)"


HOURLY_VIEW_SLICE_SQL = "SELECT * FROM page_views WHERE day = DATE '2025-11-10' AND hour = 3"

DISTINCT_SUCCESSFUL_USERS_SQL = """SELECT DISTINCT user_key FROM page_views
WHERE day = DATE '2025-11-10' AND hour = 3 AND status = '200' AND user_key IS NOT NULL"""

BUCKET_BALANCE_AUDIT_SQL = f"""SELECT {bucket_sql('user_key', 90)} AS bucket, COUNT(*) AS n_users
FROM ({DISTINCT_SUCCESSFUL_USERS_SQL}) GROUP BY 1"""

ORPHAN_USER_TRACE_SQL = """SELECT * FROM page_views
WHERE day = DATE '2025-11-15' AND user_key = '1000000011600000000'"""

_ORPHAN_DAY = "DATE '2025-11-15' AND DATE '2025-11-15'"

ORPHAN_CLICK_AUDIT_SQL = f"""WITH {clean_views_cte(_ORPHAN_DAY)}, {clean_clicks_ctes(_ORPHAN_DAY)}
SELECT m.user_key, m.item_id, m.cpc_revenue, m.cpa_revenue FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM clean_views v WHERE v.user_key = m.user_key AND v.item_id = m.item_id)"""

ORPHAN_REVENUE_SHARE_SQL = f"""WITH {attribution_ctes()}, flagged AS (
  SELECT m.*, v.user_key IS NULL AS orphan FROM merged m
  LEFT JOIN view_pairs v ON v.user_key = m.user_key AND v.item_id = m.item_id
)
SELECT COUNT(*) AS revenue_pairs, COUNT(*) FILTER (WHERE orphan) AS orphan_pairs,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE orphan) / COUNT(*) END AS orphan_share,
       coalesce(SUM(CASE WHEN orphan THEN coalesce(cpc_revenue, 0) + coalesce(cpa_revenue, 0) END), 0)
         AS orphan_revenue
FROM flagged"""

ORPHAN_PAIRS_BY_REASON_SQL = f"""WITH {attribution_ctes()}, orphans AS (
  SELECT m.* FROM merged m
  WHERE NOT EXISTS (SELECT 1 FROM view_pairs v WHERE v.user_key = m.user_key AND v.item_id = m.item_id)
), users AS (
  SELECT user_key, bool_or({view_clean_flag()}) AS has_clean FROM page_views
  WHERE day BETWEEN {SPAN} GROUP BY user_key
)
SELECT reason, COUNT(*) AS pairs, SUM(revenue) AS revenue FROM (
  SELECT CASE WHEN NOT coalesce(regexp_matches(o.user_key, {NUMERIC}), false) THEN 'user_not_numeric'
              WHEN u.user_key IS NULL THEN 'user_no_rows'
              WHEN NOT u.has_clean THEN 'user_no_clean_view'
              ELSE 'other_items_only' END AS reason,
         coalesce(o.cpc_revenue, 0) + coalesce(o.cpa_revenue, 0) AS revenue
  FROM orphans o LEFT JOIN users u ON u.user_key = o.user_key
) GROUP BY reason"""

ITEM_DAILY_VIEWS_REVENUE_SQL = f"""WITH {clean_views_cte()}, {clean_clicks_ctes()}, rows_ AS (
  SELECT item_id, day, 1 AS v, NULL::DOUBLE AS r FROM clean_views
  UNION ALL SELECT item_id, day, 0, revenue FROM cpc
  UNION ALL SELECT item_id, day, 0, revenue FROM cpa
)
SELECT item_id, day, CAST(SUM(v) AS BIGINT) AS views, coalesce(SUM(r), 0) AS revenue
FROM rows_ GROUP BY item_id, day"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""WITH {clean_views_cte()}, {clean_clicks_ctes()},
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-09-01', DATE '2025-11-30', INTERVAL 1 DAY) t(d)),
v AS (SELECT day, COUNT(*) AS n FROM clean_views GROUP BY day),
c AS (SELECT day, COUNT(*) AS n, SUM(revenue) AS r FROM cpc GROUP BY day),
a AS (SELECT day, COUNT(*) AS n, SUM(revenue) AS r FROM cpa GROUP BY day)
SELECT cal.day, coalesce(v.n, 0) AS views, coalesce(c.n, 0) AS cpc_clicks, coalesce(a.n, 0) AS cpa_clicks,
       coalesce(c.r, 0) AS cpc_revenue, coalesce(a.r, 0) AS cpa_revenue
FROM cal LEFT JOIN v USING (day) LEFT JOIN c USING (day) LEFT JOIN a USING (day)"""

LOG_QUALITY_REPORT_SQL = f"""SELECT 'page_views' AS log, day, COUNT(*) AS "rows",
  COUNT(*) FILTER (WHERE user_key IS NULL OR user_key = '' OR NOT regexp_matches(user_key, {NUMERIC})) AS bad_user,
  COUNT(*) FILTER (WHERE NOT coalesce({item_sql('request')} > 0, false)) AS bad_item,
  COUNT(*) FILTER (WHERE NOT {view_clean_flag()}) AS rejected
FROM page_views GROUP BY day
UNION ALL
SELECT 'cpc_clicks', day, COUNT(*),
  COUNT(*) FILTER (WHERE user_key IS NULL OR user_key = ''),
  COUNT(*) FILTER (WHERE item_id IS NULL OR item_id <= 0),
  COUNT(*) FILTER (WHERE NOT {click_kept_flag(False)})
FROM cpc_clicks GROUP BY day
UNION ALL
SELECT 'cpa_clicks', day, COUNT(*),
  COUNT(*) FILTER (WHERE user_key IS NULL OR user_key = ''),
  COUNT(*) FILTER (WHERE item_id IS NULL OR item_id <= 0),
  COUNT(*) FILTER (WHERE NOT {click_kept_flag(True)})
FROM cpa_clicks GROUP BY day"""


def sweep_ctes(min_n: int = 5) -> str:
    everything = "DATE '1900-01-01' AND DATE '2999-12-31'"
    return f"""{clean_views_cte(everything)}, {clean_clicks_ctes(everything)},
vp AS (
  SELECT r.run_id, v.user_key, v.item_id, {bucket_sql('v.user_key', 'r.n_groups')} AS bucket, COUNT(*) AS n_views
  FROM run_params r JOIN clean_views v ON v.day BETWEEN r.start_date AND r.end_date
  GROUP BY r.run_id, v.user_key, v.item_id, r.n_groups
), cp AS (
  SELECT r.run_id, c.user_key, c.item_id, SUM(c.revenue) AS cpc_revenue
  FROM run_params r JOIN cpc c ON c.day BETWEEN r.start_date AND r.end_date
  GROUP BY r.run_id, c.user_key, c.item_id
), ap AS (
  SELECT r.run_id, a.user_key, a.item_id, SUM(a.revenue) AS cpa_revenue
  FROM run_params r JOIN cpa a ON a.day BETWEEN r.start_date AND r.end_date
  GROUP BY r.run_id, a.user_key, a.item_id
), rb AS (
  SELECT vp.run_id, vp.item_id, vp.bucket,
         (SUM(coalesce(ap.cpa_revenue, 0)) + SUM(coalesce(cp.cpc_revenue, 0))) / SUM(vp.n_views) AS cpm
  FROM vp
  LEFT JOIN cp ON cp.run_id = vp.run_id AND cp.user_key = vp.user_key AND cp.item_id = vp.item_id
  LEFT JOIN ap ON ap.run_id = vp.run_id AND ap.user_key = vp.user_key AND ap.item_id = vp.item_id
  GROUP BY vp.run_id, vp.item_id, vp.bucket
), sweep AS (
  SELECT rb.run_id, r.start_date, r.end_date, rb.item_id, AVG(cpm) AS cpm_avg, COUNT(*) AS n,
         STDDEV_SAMP(cpm) AS sd
  FROM rb JOIN run_params r ON r.run_id = rb.run_id
  GROUP BY rb.run_id, r.start_date, r.end_date, rb.item_id
  HAVING AVG(cpm) > 0 AND COUNT(*) > {min_n}
), sweep_scored AS (
  SELECT *, {pvalue_sql('cpm_avg', 'sd', 'n', 10)} AS pvalue FROM sweep
)"""


PARAMETER_SWEEP_STATS_SQL = f"WITH {sweep_ctes()} SELECT run_id, start_date, end_date, item_id, cpm_avg, n, sd FROM sweep"

SWEEP_RELIABLE_COUNTS_SQL = f"""WITH {sweep_ctes()}
SELECT r.run_id, r.start_date, r.end_date, r.n_groups,
       CAST(coalesce(s.n_items, 0) AS BIGINT) AS n_items, CAST(coalesce(s.n_reliable, 0) AS BIGINT) AS n_reliable
FROM run_params r LEFT JOIN (
  SELECT run_id, COUNT(*) AS n_items, COUNT(*) FILTER (WHERE pvalue < 0.05) AS n_reliable
  FROM sweep_scored GROUP BY run_id
) s ON s.run_id = r.run_id"""

SWEEP_PROBE_SUMMARY_SQL = f"""WITH {sweep_ctes()}
SELECT r.run_id, p.cpm_avg, p.n, p.sd, p.pvalue
FROM run_params r LEFT JOIN (SELECT * FROM sweep_scored WHERE item_id = 10000777) p ON p.run_id = r.run_id"""


_ALL_DAYS = "DATE '1900-01-01' AND DATE '2999-12-31'"

VIEW_LOG_INGEST_SQL = f"""SELECT day, hour, ts, user_key, regexp_extract(request, '^([^?#]*)', 1) AS path,
       {item_sql('request')} AS item_id
FROM page_views WHERE {view_clean_flag()}"""

CLICK_LOG_INGEST_SQL = f"""SELECT 'cpc' AS channel, click_id, day, ts, user_key, item_id, price * 30 / 100 AS revenue
FROM cpc_clicks WHERE {click_kept_flag(False)}
UNION ALL
SELECT 'cpa', click_id, day, ts, user_key, item_id, offer_price * fee * 0.05
FROM cpa_clicks WHERE {click_kept_flag(True)}"""

DAILY_CPM_FROM_LOGS_SQL = f"""WITH {clean_views_cte()}, {clean_clicks_ctes()},
vp AS (SELECT day, user_key, item_id, COUNT(*) AS n_views FROM clean_views GROUP BY ALL),
cp AS (SELECT day, user_key, item_id, SUM(revenue) AS r FROM cpc GROUP BY ALL),
ap AS (SELECT day, user_key, item_id, SUM(revenue) AS r FROM cpa GROUP BY ALL)
SELECT vp.item_id, vp.day,
       (SUM(coalesce(ap.r, 0)) + SUM(coalesce(cp.r, 0))) / SUM(vp.n_views) AS cpm,
       SUM(vp.n_views) AS views, SUM(coalesce(ap.r, 0)) + SUM(coalesce(cp.r, 0)) AS revenue
FROM vp LEFT JOIN cp USING (day, user_key, item_id) LEFT JOIN ap USING (day, user_key, item_id)
GROUP BY vp.item_id, vp.day"""


def _offer_avgs(col: str, alias: str, kept: str) -> str:
    parts = [f"AVG({col}) AS {alias}_all"]
    for n in (15, 30, 45):
        parts.append(f"AVG(CASE WHEN day > DATE '2025-11-30' - INTERVAL {n} DAY THEN {col} END) AS {alias}_{n}")
    parts.append(f"AVG(CASE WHEN {kept} THEN {col} END) AS {alias}_kept")
    return ", ".join(parts)


OFFER_FEATURES_BUILD_SQL = f"""WITH c AS (
  SELECT item_id, {_offer_avgs('price * 30 / 100', 'bid', click_kept_flag(False))}
  FROM cpc_clicks WHERE day BETWEEN {SPAN} AND item_id > 0 GROUP BY item_id
), a AS (
  SELECT item_id, {_offer_avgs('fee', 'fee', click_kept_flag(True))}
  FROM cpa_clicks WHERE day BETWEEN {SPAN} AND item_id > 0 GROUP BY item_id
)
SELECT item_id, bid_all, fee_all, bid_15, fee_15, bid_30, fee_30, bid_45, fee_45,
       bid_kept AS bid_se, fee_kept AS fee_fe
FROM c FULL OUTER JOIN a USING (item_id)"""


REVENUE_PER_VIEW_BY_DAYS_SQL = f"""WITH d AS ({DAILY_CPM_FROM_LOGS_SQL}), s AS (
  SELECT item_id, AVG(cpm) AS cpm_avg, COUNT(*) AS n, STDDEV_SAMP(cpm) AS sd FROM d GROUP BY item_id
  HAVING COUNT(*) > 30 AND AVG(cpm) > 0
)
SELECT item_id, cpm_avg, n, sd, {pvalue_sql('cpm_avg', 'sd', 'n', 10)} AS pvalue FROM s"""

CATEGORY_REVENUE_PER_VIEW_SQL = f"""WITH {attribution_ctes()}, per_item AS (
  SELECT item_id, SUM(n_views) AS views, SUM(coalesce(cpc_revenue, 0) + coalesce(cpa_revenue, 0)) AS revenue
  FROM attributed GROUP BY item_id
)
SELECT i.category_id, COUNT(*) AS n_items, SUM(p.views) AS views, SUM(p.revenue) AS revenue,
       SUM(p.revenue) / SUM(p.views) AS cpm
FROM per_item p LEFT JOIN item_dict i ON p.item_id = i.id GROUP BY i.category_id"""


def _period_buckets(span: str) -> str:
    return f"(WITH {attribution_ctes(span=span)} SELECT item_id, bucket, cpm FROM buckets)"


REVENUE_PER_VIEW_CHANGE_SQL = f"""WITH stats AS (
  SELECT b.item_id, COUNT(*) AS n, AVG(b.cpm) AS cpm_before, AVG(a.cpm) AS cpm_after, STDDEV_SAMP(a.cpm - b.cpm) AS sd
  FROM {_period_buckets("DATE '2025-10-01' AND DATE '2025-10-31'")} b
  JOIN {_period_buckets("DATE '2025-11-01' AND DATE '2025-11-30'")} a
    ON a.item_id = b.item_id AND a.bucket IS NOT DISTINCT FROM b.bucket
  GROUP BY b.item_id HAVING COUNT(*) > 30
), changed AS (SELECT *, cpm_after - cpm_before AS change FROM stats)
SELECT item_id, n, cpm_before, cpm_after, change, sd, {pvalue_sql('change', 'sd', 'n', 100)} AS pvalue FROM changed"""

STAFF_TRAFFIC_EFFECT_SQL = f"""WITH {attribution_ctes()}, staff AS (
  SELECT user_key FROM cpc_clicks WHERE state = 0 AND user_key <> ''
  UNION SELECT user_key FROM cpa_clicks WHERE state = 0 AND user_key <> ''
), without AS (
  SELECT item_id, AVG(cpm) AS cpm_avg_no_staff FROM (
    SELECT item_id, bucket, (SUM(coalesce(cpa_revenue, 0)) + SUM(coalesce(cpc_revenue, 0))) / SUM(n_views) AS cpm
    FROM attributed WHERE user_key NOT IN (SELECT user_key FROM staff) GROUP BY item_id, bucket)
  GROUP BY item_id
), counts AS (
  SELECT item_id, SUM(n_views) AS views,
         coalesce(SUM(n_views) FILTER (user_key IN (SELECT user_key FROM staff)), 0) AS staff_views
  FROM attributed GROUP BY item_id
)
SELECT s.item_id, c.views, c.staff_views, s.cpm_avg, w.cpm_avg_no_staff
FROM item_stats s JOIN counts c USING (item_id) LEFT JOIN without w USING (item_id)
WHERE s.cpm_avg > 0 AND s.n > 30"""

ATTRIBUTION_LAG_PROFILE_SQL = f"""WITH views AS ({VIEW_LOG_INGEST_SQL}), clicks AS (
  SELECT row_number() OVER () AS id, user_key, item_id, ts, revenue FROM ({CLICK_LOG_INGEST_SQL})
), seen AS (
  SELECT c.id, MAX(v.ts) FILTER (v.ts <= c.ts) AS latest, COUNT(v.ts) AS n_views
  FROM clicks c LEFT JOIN views v ON v.user_key = c.user_key AND v.item_id = c.item_id GROUP BY c.id
), lags AS (
  SELECT CASE WHEN latest IS NOT NULL THEN 'before' WHEN n_views > 0 THEN 'after' ELSE 'none' END AS match,
         (epoch_us(c.ts) - epoch_us(latest)) // 86400000000 AS lag_days, coalesce(revenue, 0) AS revenue
  FROM clicks c JOIN seen USING (id)
)
SELECT match, lag_days, COUNT(*) AS clicks, SUM(revenue) AS revenue FROM lags GROUP BY ALL"""


FALSE_DISCOVERY_RELIABLE_ITEMS_SQL = f"""WITH {attribution_ctes()}, scored AS (
  SELECT item_id, cpm_avg, {pvalue_sql('cpm_avg', 'sd', 'n')} AS pvalue FROM item_stats WHERE cpm_avg > 0 AND n > 30),
ranked AS (SELECT *, AVG(pvalue) OVER (ORDER BY pvalue) AS expected_off FROM scored)
SELECT item_id, cpm_avg, pvalue, expected_off, expected_off < 0.10 AS selected FROM ranked"""

SHRUNKEN_REVENUE_PER_VIEW_SQL = """WITH r AS (
  SELECT run_id, SUM(n) AS t, COUNT(*) AS k, SUM(n * cpm_avg) / SUM(n) AS m,
         SUM((n - 1) * sd * sd) FILTER (WHERE n >= 2 AND sd IS NOT NULL) / SUM(n - 1) FILTER (WHERE n >= 2 AND sd IS NOT NULL) AS w
  FROM run_exports GROUP BY run_id),
b AS (SELECT run_id, CASE WHEN any_value(k) = 1 THEN 0 ELSE greatest(0,
         (SUM(n * (cpm_avg - m) ^ 2) - (any_value(k) - 1) * any_value(w)) / (any_value(t) - SUM(n * n) / any_value(t))) END AS b
  FROM run_exports JOIN r USING (run_id) GROUP BY run_id),
x AS (SELECT e.*, m, CASE WHEN w IS NULL THEN NULL WHEN b = 0 THEN 0 ELSE n * b / (n * b + w) END AS weight
  FROM run_exports e JOIN r USING (run_id) JOIN b USING (run_id)),
c AS (SELECT run_id, CASE WHEN SUM(weight) > 0 THEN SUM(weight * cpm_avg) / SUM(weight) ELSE any_value(m) END AS c FROM x GROUP BY run_id)
SELECT run_id, item_id, n, cpm_avg, CAST(weight AS DOUBLE) AS weight, weight * cpm_avg + (1 - weight) * c AS cpm_shrunk
FROM x JOIN c USING (run_id)"""

VIEW_SESSIONS_SQL = f"""WITH e AS (
  SELECT user_key, ts, item_id, NULL AS revenue FROM ({VIEW_LOG_INGEST_SQL})
  UNION ALL SELECT user_key, ts, NULL, coalesce(revenue, 0) FROM ({CLICK_LOG_INGEST_SQL})),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_key ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first FROM e),
v AS (SELECT *, SUM(first) OVER (PARTITION BY user_key ORDER BY ts) AS visit FROM g)
SELECT user_key, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(item_id) AS views, COUNT(DISTINCT item_id) AS items,
       COUNT(revenue) AS clicks, coalesce(SUM(revenue), 0) AS revenue
FROM v GROUP BY user_key, visit"""

SPLIT_HALF_FALSE_ALARMS_SQL = f"""WITH {attribution_ctes()},
h AS (SELECT item_id, COUNT(*) FILTER (WHERE bucket % 2 = 0) AS a, COUNT(*) FILTER (WHERE bucket % 2 <> 0) AS b,
         AVG(cpm) FILTER (WHERE bucket % 2 = 0) - AVG(cpm) FILTER (WHERE bucket % 2 <> 0) AS d,
         var_samp(cpm) FILTER (WHERE bucket % 2 = 0) AS va, var_samp(cpm) FILTER (WHERE bucket % 2 <> 0) AS vb
  FROM buckets WHERE bucket IS NOT NULL AND item_id IN (SELECT item_id FROM item_stats WHERE cpm_avg > 0 AND n > 30)
  GROUP BY item_id),
s AS (SELECT d, a + b - 1 AS n, sqrt(((a - 1) * va + (b - 1) * vb) / (a + b - 2) * (1.0 / a + 1.0 / b) * (a + b - 1)) AS sd
  FROM h WHERE a >= 2 AND b >= 2),
p AS (SELECT CASE WHEN sd = 0 AND d = 0 THEN 1.0 ELSE {pvalue_sql('d', 'sd', 'n', 100)} END AS p FROM s)
SELECT CAST(alpha AS INTEGER) AS alpha_pct, COUNT(p) AS products, COUNT(*) FILTER (WHERE p < alpha / 100.0) AS alarms,
       COUNT(*) FILTER (WHERE p < alpha / 100.0) / nullif(COUNT(p), 0) AS share
FROM (VALUES (1), (5), (10)) AS levels(alpha) LEFT JOIN p ON true GROUP BY alpha"""
