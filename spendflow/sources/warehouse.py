"""The warehouse zone: every batch of raw traffic once, wherever and however often it was delivered.

A batch is known by a digest of its records in order, so neither spelling nor
source makes it another one.  Each load adds a numbered folder of records; a
load that was cut short is replaced by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.rows import keep_if
from spendflow.session import path_exists
from spendflow.sources import archive as arc
from spendflow.sources import messages as msg

TIME_KEYS = ("timestamp", "consume_time", "time")


def known_batches(parsed: DataFrame, readable: Column, time: str, place: Column) -> DataFrame:
    """``batch`` (its digest), ``delivered_at``, ``place`` and ``records`` of the readable rows of ``parsed``."""
    def record(e: Column) -> Column:
        texts = F.struct(*[F.try_variant_get(e, f"$.{key}", "string").alias(key) for key in TIME_KEYS])
        return F.struct(*msg.bind_record(e, F.col(time)), texts.alias("time_text"))

    records = parsed.select(
        F.col(time).alias("delivered_at"), place.alias("place"), readable.alias("_fits"),
        F.transform("_elements", record).alias("records"))
    said = F.to_json(F.transform("records", lambda r: r.dropFields("ts")), {"ignoreNullFields": "false"})
    return records.select(keep_if(F.col("_fits"), F.sha2(said, 256).alias("batch"), "delivered_at", "place", "records"))


def topic_batches(messages: DataFrame) -> DataFrame:
    place = F.concat_ws("/", "topic", "partition", "offset")
    return known_batches(msg.parsed(messages), F.col("_kind") == "records", "timestamp", place)


def archived_batches(files: DataFrame) -> DataFrame:
    return known_batches(arc.parsed_raw_files(files), F.col("_readable"), "modified_at", F.col("path"))


def finished_loads(spark: SparkSession, folder: str) -> int:
    """How many loads are complete; one that brought nothing doesn't count, so the next takes its place."""
    n = 0
    while path_exists(spark, f"{folder}/load={n}/_SUCCESS"):
        n += 1
    return n - 1 if n and spark.read.parquet(f"{folder}/load={n - 1}").isEmpty() else n


def stored(spark: SparkSession, folder: str, loads: int) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(*[f"{folder}/load={n}" for n in range(loads)])


def load_batches(batches: DataFrame, folder: str) -> None:
    """Add the batches that the warehouse doesn't hold yet.

    Of several copies the one delivered first counts.  If a later load brings an
    earlier copy, which matters for records that name only the time of day, it
    replaces the stored one.
    """
    spark = batches.sparkSession
    first = F.struct("delivered_at", "place")
    new = batches.groupBy("batch").agg(F.min("delivered_at").alias("delivered_at"), F.min_by("records", first).alias("records"))
    loads = finished_loads(spark, folder)
    if loads:
        held = stored(spark, folder, loads).groupBy("batch").agg(F.min("delivered_at").alias("held_since"))
        new = new.join(held, "batch", "left").where("held_since is null or delivered_at < held_since")
        new = new.withColumn("replaces", F.col("held_since").isNotNull())
    else:
        new = new.withColumn("replaces", F.lit(False))
    # An empty batch keeps one row without a place in it, so that it is known too.
    rows = new.select("batch", "delivered_at", "replaces", F.posexplode_outer("records").alias("seq", "record"))
    rows.select("batch", "delivered_at", "replaces", F.col("seq").cast("long").alias("seq"), "record.*").drop(
        "time_text").write.mode("overwrite").parquet(f"{folder}/load={loads}")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the warehouse."""
    loads = finished_loads(spark, folder)
    rows = stored(spark, folder, max(loads, 1))
    later = rows.where("replaces").select(F.col("batch").alias("again"), F.col("load").alias("in")).distinct()
    return rows.join(later, (F.col("batch") == F.col("again")) & (F.col("load") < F.col("in")), "left_anti").where(
        "seq is not null").drop("replaces", "load")
