"""Audits of the logs and of attribution: bucket balance, orphan clicks, log quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewyield.config import ACCEPTED_PLACEMENTS, DESKTOP_HOST_PREFIX, OK_STATUS
from viewyield.functions.columns import bucket_of, is_numeric_key, request_product_id
from viewyield.operators.attribution import PAIR


def distinct_users(access: DataFrame, status: str = OK_STATUS) -> DataFrame:
    """Distinct non-null user keys of successful requests; empty and junk keys stay."""
    return (access.where((F.col("status") == F.lit(status)) & F.col("user_key").isNotNull())
            .select("user_key").distinct())


def bucket_distribution(users: DataFrame, n_groups: int = 90) -> DataFrame:
    """Distinct users per bucket, the null bucket included."""
    return (users.select(bucket_of("user_key", n_groups).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_users")))


def approx_bucket_distribution(access: DataFrame, n_groups: int = 90, log2_registers: int = 15,
                               status: str = OK_STATUS, merge_groups: int = 64) -> DataFrame:
    """Distinct users per bucket estimated with HyperLogLog sketches.

    No shuffle of user keys: each scan task sends one sketch per bucket. They are
    merged in ``merge_groups`` groups of tasks first, so no task merges all sketches
    of a bucket. 2^15 registers keep the standard error at 0.6%.
    """
    rows = access.where((F.col("status") == F.lit(status)) & F.col("user_key").isNotNull())
    # Keys are hashed first because sketches skip empty strings.
    hashed = rows.select(bucket_of("user_key", n_groups).alias("bucket"), F.xxhash64("user_key").alias("user"),
                         (F.spark_partition_id() % merge_groups).alias("part"))
    sketches = hashed.groupBy("bucket", "part").agg(F.hll_sketch_agg("user", log2_registers).alias("sketch"))
    return sketches.groupBy("bucket").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users"))


def lookup_user(access: DataFrame, day, user_key: str) -> DataFrame:
    """All raw rows of one user on one day, compared exactly."""
    return access.where((F.col("day") == F.lit(day).cast("date")) & (F.col("user_key") == F.lit(user_key)))


def orphan_clicks(view_pairs: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue pairs with no clean view."""
    return revenue.join(view_pairs.select(*PAIR), PAIR, "left_anti")


def orphan_reason(user_numeric: Column, user_has_rows: Column, user_has_clean_view: Column) -> Column:
    """Why an orphan pair has no view, tested in order."""
    return (F.when(~F.coalesce(user_numeric, F.lit(False)), F.lit("user_not_numeric"))
            .when(~F.coalesce(user_has_rows, F.lit(False)), F.lit("user_no_rows"))
            .when(~F.coalesce(user_has_clean_view, F.lit(False)), F.lit("user_no_clean_view"))
            .otherwise(F.lit("other_items_only")))


def view_rule_failures(host_prefix: str = DESKTOP_HOST_PREFIX, status: str = OK_STATUS) -> Column:
    """Array of the cleaning rules an access-log row fails (empty when clean)."""
    k = F.col("user_key")
    item = request_product_id("request")
    rules = [
        ("user_key", k.isNull() | (k == "") | ~is_numeric_key(k)),
        ("status", ~F.coalesce(F.col("status") == F.lit(status), F.lit(False))),
        ("vhost", ~F.coalesce(F.col("vhost").startswith(host_prefix), F.lit(False))),
        ("item_id", ~F.coalesce(item > 0, F.lit(False))),
    ]
    return _failures(rules)


def click_rule_failures(action: bool, placements=ACCEPTED_PLACEMENTS) -> Column:
    """Array of the cleaning rules a click row fails (empty when clean)."""
    k = F.col("user_key")
    rules = [
        ("user_key", k.isNull() | (k == "")),
        ("item_id", ~F.coalesce(F.col("item_id") > 0, F.lit(False))),
        ("fraud_flag", F.coalesce(F.col("fraud_flag"), F.lit(0)) != 0),
        ("state", ~F.coalesce(F.col("state") == 1, F.lit(False))),
        ("placement", ~F.coalesce(F.col("placement").isin(list(placements)), F.lit(False))),
    ]
    if action:
        rules.append(("type_id", F.coalesce(F.col("type_id"), F.lit(0)) != 0))
    return _failures(rules)


def _failures(rules: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())
