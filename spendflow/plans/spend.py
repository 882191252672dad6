"""Jobs: spend vectors per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators import spend
from spendflow.operators.layouts import read_layout
from spendflow.sources.tables import slot_layouts, transactions


def spend_vector(spark: SparkSession, base_dir: str, layout: str = "full20") -> DataFrame:
    """Per batch and slot of the 20-slot layout: zero-filled spend."""
    slots = read_layout(slot_layouts(spark, base_dir), layout)
    return spend.spend_vector(transactions(spark, base_dir), slots)


def spend_vector_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16-slot (four-city) spend vector per batch."""
    return spend_vector(spark, base_dir, layout="compact16")


def spend_vector_gap_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20-slot vector with missing batch numbers shown as all-zero batches."""
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    return spend.gap_filled_spend_vector(transactions(spark, base_dir), slots)


def member_spend(spark: SparkSession, base_dir: str, dimension: str = "gender", member: str = "女") -> DataFrame:
    """Per batch, spend of one dimension member (default: female shoppers)."""
    return spend.member_spend(transactions(spark, base_dir), dimension, member)


def densify_members(spark: SparkSession, base_dir: str, layout: str = "full20") -> DataFrame:
    """Every listed member per batch, zero if unseen."""
    slots = read_layout(slot_layouts(spark, base_dir), layout)
    return spend.densify_members(transactions(spark, base_dir), slots)


def batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch's total over its six goods-type slots."""
    return spend.batch_totals(transactions(spark, base_dir))


def event_time_window_spend(spark: SparkSession, base_dir: str, width: str = "1 hour") -> DataFrame:
    """Spend and matching rows per full20 slot and hour of event time.

    Late records count in the hour they happened; rows without a time are
    left out.
    """
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    timed = transactions(spark, base_dir).where(F.col("ts").isNotNull())
    return spend.slot_sums(timed, [F.window("ts", width).start.alias("window_start")], slots, with_rows=True)
