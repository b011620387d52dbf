"""Jobs over visits: what a user views and clicks without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewyield.operators.ingest import split_clicks, split_views
from viewyield.sources.tables import load_table

# A longer break between two events ends a visit.
BREAK_MINUTES = 30


def _after_break(order: Window) -> F.Column:
    """True for the first row of a window, and where the row before ended too long ago."""
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    return F.coalesce(gap > BREAK_MINUTES * 60 * 1_000_000, F.lit(True))


def view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clean product views and clicks, grouped into visits with their revenue.

    Events are first grouped within each day of a user, so that the events of a
    very active one are spread over many tasks. Parts of visits that meet at
    midnight are then put together; there are at most a few dozen parts a day.
    """
    none = F.lit(None)
    views, _ = split_views(load_table(spark, data_dir, "page_views"))
    events = views.select("user_key", "ts", F.col("item_id").alias("viewed"), none.cast("double").alias("revenue"))
    for log, channel in (("cpc_clicks", "cpc"), ("cpa_clicks", "cpa")):
        clicks, _ = split_clicks(load_table(spark, data_dir, log), channel)
        events = events.unionByName(clicks.select("user_key", "ts", none.cast("long").alias("viewed"),
                                                  F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    part = ["user_key", "date", "part"]
    in_day = Window.partitionBy("user_key", "date").orderBy("start")
    # Equal times can be in any order: no break lies between them.
    rows = (events.withColumns({"date": F.unix_date(F.to_date("ts")), "start": F.col("ts"), "end": F.col("ts")})
            .withColumn("new", _after_break(in_day).cast("int"))
            .withColumn("part", F.sum("new").over(in_day))
            .groupBy(*part, "viewed").agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("events"),
                                          F.sum("revenue").alias("revenue")))
    of_user = Window.partitionBy("user_key").orderBy("start")
    visits = (rows.groupBy(*part).agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .withColumn("visit_start", F.when(_after_break(of_user), F.col("start")))
              .select(*part, F.last("visit_start", ignorenulls=True).over(of_user).alias("visit_start")))
    is_view = F.col("viewed").isNotNull()
    return (rows.join(visits, part).groupBy("user_key", "visit_start", "viewed")
            .agg(F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))
            .groupBy("user_key", "visit_start")
            .agg(F.max("end").alias("visit_end"), F.coalesce(F.sum(F.when(is_view, F.col("events"))), F.lit(0)).alias("views"),
                 F.count("viewed").alias("items"), F.coalesce(F.sum(F.when(~is_view, F.col("events"))), F.lit(0)).alias("clicks"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
