"""Property tests: the flagship equals a brute-force computation on random small logs.

The logs are made up for the tests, with odd rows: null, empty and junk keys,
repeated rows, clicks on unviewed products, null amounts and rejected rows.
"""

import math
import statistics
from collections import defaultdict
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewyield.config import ACCEPTED_PLACEMENTS, DEFAULT_RUN
from viewyield.plans.revenue import revenue_per_view
from viewyield.sources.schemas import CPA_CLICKS, CPC_CLICKS, PAGE_VIEWS

KEYS = ["10000021700000000", "10000031700000000", "10000041700000000", "12000051700000000",
        " 10000061700000000", "1e5", "", None, "junk"]
REQUESTS = ["/product/7", "/product/8?x=/9", "/product--a/9/spec", "/product/7/reviews/3", "/search", "/product0"]
DAYS = [date(2025, 9, 1), date(2025, 10, 1), date(2025, 12, 5)]

views_st = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(REQUESTS), st.sampled_from(DAYS),
                              st.sampled_from(["200", "404"])), max_size=40)
cpc_st = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from([7, 8, 9, 3, 0]), st.sampled_from(DAYS),
                            st.one_of(st.none(), st.integers(1, 50).map(float)),
                            st.sampled_from([0, None, 1]), st.sampled_from([6, 999])), max_size=15)
cpa_st = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from([7, 8, 9]), st.sampled_from(DAYS),
                            st.integers(100, 2000).map(float), st.sampled_from([0.01, 0.02]),
                            st.sampled_from([0, None, 2])), max_size=10)


def _numeric(key):
    if key is None or key == "":
        return False
    try:
        float(key.strip())
        return key.strip().lstrip("+-").replace(".", "", 1).replace("e", "", 1).replace("E", "", 1).isdigit()
    except ValueError:
        return False


def _item(request):
    path = request.split("?")[0].split("#")[0]
    if not path.startswith("/product"):
        return None
    best = None
    for i in range(8, len(path)):
        if path[i] == "/" and i + 1 < len(path) and path[i + 1].isdigit():
            j = i + 1
            while j < len(path) and path[j].isdigit():
                j += 1
            best = int(path[i + 1:j])
    return best


def _bucket(key, n):
    prefix = key[:7].strip()
    body = prefix.lstrip("+-")
    return int(prefix) % n if body.isdigit() and len(prefix) - len(body) <= 1 else None


def brute_force(views, cpc, cpa, n_groups, min_n):
    start, end = DEFAULT_RUN.start, DEFAULT_RUN.end
    n_views = defaultdict(int)
    for key, req, day, status in views:
        item = _item(req)
        if start <= day <= end and status == "200" and _numeric(key) and item and item > 0:
            n_views[(key, item)] += 1
    revenue = defaultdict(float)
    for key, item, day, price, fraud, placement in cpc:
        if (start <= day <= end and (fraud or 0) == 0 and key and item > 0 and placement in ACCEPTED_PLACEMENTS
                and price is not None):
            revenue[(key, item)] += price * 30 / 100
    for key, item, day, offer, fee, type_id in cpa:
        if start <= day <= end and key and item > 0 and (type_id or 0) == 0:
            revenue[(key, item)] += offer * fee * 0.05
    buckets = defaultdict(lambda: [0.0, 0])
    for (key, item), v in n_views.items():
        b = buckets[(item, _bucket(key, n_groups))]
        b[0] += revenue.get((key, item), 0.0)
        b[1] += v
    per_item = defaultdict(list)
    for (item, _), (rev, v) in buckets.items():
        per_item[item].append(rev / v)
    out = {}
    for item, values in per_item.items():
        mean = sum(values) / len(values)
        if mean > 0 and len(values) > min_n:
            sd = statistics.stdev(values) if len(values) > 1 else None
            out[item] = (mean, len(values), sd, sorted(values))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(views=views_st, cpc=cpc_st, cpa=cpa_st)
def test_flagship_equals_brute_force(spark, views, cpc, cpa):
    config = DEFAULT_RUN.with_(n_groups=3, min_n=0)
    access = spark.createDataFrame([(d, 1, None, k, r, s, "shop.example.com") for k, r, d, s in views], PAGE_VIEWS)
    cpc_df = spark.createDataFrame([(i, d, None, k, it, p, f, 1, pl) for i, (k, it, d, p, f, pl) in enumerate(cpc)],
                                   CPC_CLICKS)
    cpa_df = spark.createDataFrame([(i, d, None, k, it, o, fe, 0, 1, t, 6) for i, (k, it, d, o, fe, t) in enumerate(cpa)],
                                   CPA_CLICKS)
    got = {r["item_id"]: r for r in revenue_per_view(access, cpc_df, cpa_df, config).collect()}
    want = brute_force(views, cpc, cpa, 3, 0)
    assert set(got) == set(want)
    for item, (mean, n, sd, values) in want.items():
        row = got[item]
        assert math.isclose(row["cpm_avg"], mean, rel_tol=1e-9, abs_tol=1e-12)
        assert row["n"] == n
        assert (row["sd"] is None and sd is None) or math.isclose(row["sd"], sd, rel_tol=1e-9, abs_tol=1e-12)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(row["cpm_array"], values))
