"""Forecasts of hourly spend from the same hour of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents
from spendflow.functions.times import utc_date, utc_hour


def hourly_forecast(records: DataFrame, days_back: int = 7) -> DataFrame:
    """Each city's spend per UTC hour of arrival with a forecast from the days before, and a forecast for the next day.

    The forecast is the median of the same hour on up to ``days_back`` days, which
    single large purchases don't move.  Hours without rows count as 0.  The first
    day has no forecast and no row; ``actual`` is null for the day after the last.
    """
    spend = records.groupBy("city", utc_hour(F.col("arrived_at")).alias("at")).agg(
        F.coalesce(F.sum(cents(F.col("amount"))), F.lit(0)).alias("cents"))
    hour = (F.floor(F.unix_seconds("at") / 3600) % 24).cast("int")
    spend = spend.select("city", utc_date(F.col("at")).alias("day"), hour.alias("hour"), "cents")
    span = spend.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.sequence("first", F.date_add("last", 1))).scalar()
    last = span.select("last").scalar()
    hours = spend.where("city is not null").select("city").distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("day", F.explode(days))
    filled = hours.join(spend, ["city", "day", "hour"], "left").select(
        "day", "city", "hour", F.when(F.col("day") <= last, F.coalesce("cents", F.lit(0))).alias("cents"))
    before = Window.partitionBy("city", "hour").orderBy("day").rowsBetween(-days_back, -1)
    seen = filled.withColumn("seen", F.array_sort(F.collect_list("cents").over(before))).where(F.size("seen") > 0)
    middle = F.expr("(get(seen, int((size(seen) - 1) div 2)) + get(seen, int(size(seen) div 2))) / 2")
    return seen.select("day", "city", "hour", (middle / 100).alias("forecast"), from_cents(F.col("cents")).alias("actual"))
