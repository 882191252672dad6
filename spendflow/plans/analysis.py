"""Jobs: extra analyses of the same traffic.

* ``arrival_lateness`` -- how far event times trail arrival, per arrival
  hour: the evidence for how late rows may come.
* ``city_payment_mix`` -- spend per city and payment method with each
  method's share of the city.
* ``top_spenders`` -- the users with the largest total spend.
* ``batch_size_profile`` -- per producer: batches, gaps in the numbering
  (lost batches), redelivered batches and batch-size extremes.
* ``hourly_active_users`` -- exact distinct shoppers per arrival hour.
* ``repeat_shoppers`` -- per day, shoppers seen before and their spend.
* ``spend_forecast`` -- each city's spend per hour of the next day.
* ``payment_shift`` -- users whose preferred payment method changed in a week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendflow.functions.money import sum_money
from spendflow.functions.times import utc_hour
from spendflow.operators.forecast import hourly_forecast
from spendflow.operators.spend import producer_of
from spendflow.schema import TOTAL
from spendflow.sources.tables import transactions

LATE_AFTER_SECONDS = 60
"""A record whose event time trails its arrival by more than this is late."""


def arrival_lateness(spark: SparkSession, base_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour of arrival: rows, timed rows, late and early rows, worst lateness.

    Lateness is whole seconds from event time to arrival; ``early_rows``
    have an event time after their arrival.
    """
    records = transactions(spark, base_dir)
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return records.groupBy(utc_hour(F.col("arrived_at")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ts").alias("timed_rows"),
        F.count(F.when(lag > late_after, 1)).alias("late_rows"),
        F.count(F.when(lag < 0, 1)).alias("early_rows"),
        F.max(lag).alias("max_lateness_seconds"),
    )


def city_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and rows per (city, payment) with the payment's share of the city's spend."""
    mix = transactions(spark, base_dir).groupBy("city", "payment").agg(
        sum_money(F.col("amount")).alias("total_amount"), F.count(F.lit(1)).alias("count")
    )
    city_total = F.sum("total_amount").over(Window.partitionBy("city"))
    share = F.when(
        city_total != 0, F.lit(100.0) * F.col("total_amount").cast("double") / city_total.cast("double")
    )
    return mix.withColumn("share_pct", share)


def top_spenders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the largest total spend (ties by user id), ranked.

    Each task keeps only its own best ``n`` users before they are merged.
    """
    per_user = transactions(spark, base_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        sum_money(F.col("amount")).alias("total_amount"), F.count(F.lit(1)).alias("count")
    )
    order = [F.col("total_amount").desc_nulls_last(), F.col("user_id")]
    top = per_user.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "total_amount", "count")


def batch_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer: batches seen, numbering gaps, redeliveries and batch sizes.

    A batch is redelivered when some (batch_id, seq) occurs more than once.
    ``missing_batches`` counts numbers between the producer's first and last
    batch that never arrived.  Sizes count distinct records per batch.
    """
    records = transactions(spark, base_dir)
    per_record = records.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_record.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_records"), F.max("_copies").alias("_copies")
    )
    producer = producer_of()
    return per_batch.groupBy(producer.alias("producer")).agg(
        F.count(F.lit(1)).alias("batches"),
        (F.max("batch_id") - F.min("batch_id") + 1 - F.count(F.lit(1))).alias("missing_batches"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("redelivered_batches"),
        F.sum("_records").alias("records"),
        F.min("_records").alias("min_records"),
        F.max("_records").alias("max_records"),
        F.count(F.when(F.col("_records") > 500, 1)).alias("batches_over_500"),
    )


def hourly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC arrival hour: rows and exact distinct non-null users."""
    records = transactions(spark, base_dir)
    return records.groupBy(utc_hour(F.col("arrived_at")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


DAY_SECONDS = 86_400


def _utc_day(seconds: Column) -> Column:
    """Days since 1970-01-01 UTC."""
    return F.floor(seconds / DAY_SECONDS).cast("int")


def _date(days: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def repeat_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: shoppers, those seen on an earlier day, and the latter's share of the spend."""
    day = _utc_day(F.unix_seconds("arrived_at"))
    daily = transactions(spark, base_dir).groupBy("user_id", day.alias("_day")).agg(
        sum_money(F.col("amount")).alias("amount"))
    first = daily.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("_day").alias("_first"))
    again = F.coalesce(F.col("_first") < F.col("_day"), F.lit(False))
    totals = daily.join(first, "user_id", "left").groupBy("_day").agg(
        F.count("user_id").alias("shoppers"),
        F.count_if(again).alias("repeat_shoppers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_amount"),
        F.coalesce(F.sum(F.when(again, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("repeat_amount"),
    )
    share = F.when(F.col("total_amount") != 0, F.col("repeat_amount").cast("double") / F.col("total_amount").cast("double"))
    return totals.select(_date(F.col("_day")).alias("day"), "shoppers", "repeat_shoppers", "total_amount",
                         "repeat_amount", share.alias("repeat_share"))


def payment_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and week: the payment method with the most spend in each half, and whether it changed.

    Weeks start on Monday, second halves on Thursday noon, in UTC.
    """
    seconds = F.unix_seconds("arrived_at")
    monday = _utc_day(seconds) - F.pmod(_utc_day(seconds) + 3, F.lit(7))
    late = seconds - monday.cast("long") * DAY_SECONDS >= F.lit(7 * DAY_SECONDS // 2)
    sums = (
        transactions(spark, base_dir).where("user_id IS NOT NULL AND payment IS NOT NULL")
        .groupBy("user_id", monday.alias("_week"), late.alias("_late"), "payment")
        .agg(sum_money(F.col("amount")).alias("amount"))
    )
    order = F.struct(F.col("amount").isNull().alias("none"), (-F.col("amount")).alias("spend"), F.col("payment"))
    halves = sums.groupBy("user_id", "_week").agg(
        F.min(F.when(~F.col("_late"), order))["payment"].alias("first_payment"),
        F.min(F.when(F.col("_late"), order))["payment"].alias("second_payment"),
    )
    return halves.select("user_id", _date(F.col("_week")).alias("week"), "first_payment", "second_payment",
                         (F.col("first_payment") != F.col("second_payment")).alias("changed"))


def spend_forecast(spark: SparkSession, base_dir: str, days_back: int = 7) -> DataFrame:
    """Each city's spend for every hour of the next day, and what such forecasts would have been on past days."""
    return hourly_forecast(transactions(spark, base_dir), days_back)
