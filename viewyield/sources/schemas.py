"""Declared schemas of the analysis inputs.

Every column is nullable; the jobs never rely on a column being filled except
where the producers guarantee it (day partitions and click ids).
"""

from pyspark.sql import types as T

PAGE_VIEWS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("vhost", T.StringType()),
])

CPC_CLICKS = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("fraud_flag", T.IntegerType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("placement", T.IntegerType()),
])

CPA_CLICKS = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("offer_price", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("fraud_flag", T.IntegerType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("placement", T.IntegerType()),
])

ITEM_DICT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category_id", T.LongType()),
])

DAILY_CPM = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("cpm", T.DoubleType()),
])

OFFER_FEATURES = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(f"{kind}_{variant}", T.DoubleType())
       for variant in ("all", "15", "30", "45") for kind in ("bid", "fee")]
    + [T.StructField("bid_se", T.DoubleType()), T.StructField("fee_fe", T.DoubleType())]
)

RUN_PARAMS = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("n_groups", T.IntegerType()),
])

RUN_EXPORTS = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cpm_avg", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

# Exported statistics of one run, without the run id (it lives in the file name).
ITEM_STATS_EXPORT = T.StructType([f for f in RUN_EXPORTS.fields if f.name != "run_id"])

SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "cpc_clicks": CPC_CLICKS,
    "cpa_clicks": CPA_CLICKS,
    "item_dict": ITEM_DICT,
    "daily_cpm": DAILY_CPM,
    "offer_features": OFFER_FEATURES,
    "run_params": RUN_PARAMS,
    "run_exports": RUN_EXPORTS,
}
