"""Jobs: the warehouse of all raw traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.money import sum_money
from spendflow.functions.times import utc_date
from spendflow.session import run_folder
from spendflow.sources import archive as arc
from spendflow.sources import messages as msg
from spendflow.sources import warehouse
from spendflow.sources.tables import archive_files, messages


def warehouse_load(spark: SparkSession, base_dir: str, archive_root: str | None = None) -> DataFrame:
    """Load all traffic of topic and archive once; total it per day, city, goods type and payment method.

    Unreadable messages and files are set aside with their position or path,
    beside the warehouse zone of ``archive_root``.
    """
    root = archive_root or run_folder(spark, "archive")
    folder = f"{arc.zone_path(root, 'warehouse')}/records"
    raw, files = messages(spark, base_dir), archive_files(spark, base_dir)
    msg.bad_messages(raw).write.mode("overwrite").parquet(f"{root}/unreadable/messages")
    arc.unreadable_raw_files(files).write.mode("overwrite").parquet(f"{root}/unreadable/files")
    warehouse.load_batches(warehouse.topic_batches(raw).unionByName(warehouse.archived_batches(files)), folder)
    return warehouse.read_records(spark, folder).groupBy(
        utc_date(F.col("ts")).alias("day"), "city", "goods_type", "payment"
    ).agg(sum_money(F.col("amount")).alias("total_amount"), F.count("*").alias("count"))
