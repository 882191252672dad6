"""Jobs: dashboard measures over per-batch spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.operators import measures as ms
from spendflow.operators.layouts import read_layout
from spendflow.sources.tables import city_coords, slot_layouts, transactions


def _full20(spark: SparkSession, base_dir: str):
    return read_layout(slot_layouts(spark, base_dir), "full20")


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative goods spend, batches and rows after each batch."""
    return ms.running_totals(transactions(spark, base_dir))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard cards after each batch."""
    return ms.kpi_cards(transactions(spark, base_dir))


def trailing_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest up-to-20 values per batch and slot, oldest first."""
    return ms.trailing_series(transactions(spark, base_dir), _full20(spark, base_dir), 20)


def trailing_series_padded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly ten trailing values per batch and slot, zero-padded, with clock labels."""
    return ms.trailing_series_padded(transactions(spark, base_dir), _full20(spark, base_dir), 10)


def tick_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch vectors numbered in arrival order with a clock label and payload."""
    return ms.tick_feed(transactions(spark, base_dir), _full20(spark, base_dir))


def goods_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each goods type's share of its batch's goods spend."""
    return ms.goods_share(transactions(spark, base_dir), _full20(spark, base_dir))


def city_ranking(spark: SparkSession, base_dir: str, ascending: bool = True) -> DataFrame:
    """The eight listed cities ranked by batch spend, smallest first by default."""
    return ms.city_ranking(transactions(spark, base_dir), _full20(spark, base_dir), ascending)


def city_geo_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mapped city's spend per batch with its coordinates."""
    return ms.city_geo_spend(transactions(spark, base_dir), city_coords(spark, base_dir))


def bubble_sizes(spark: SparkSession, base_dir: str, divisor: float = 1000.0) -> DataFrame:
    """Map bubble size per batch and mapped city."""
    return ms.bubble_sizes(transactions(spark, base_dir), city_coords(spark, base_dir), divisor)


def map_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map page feed: spend, coordinates, bubble size and rank per batch city."""
    return ms.map_feed(
        transactions(spark, base_dir), _full20(spark, base_dir), city_coords(spark, base_dir)
    )


def uptime_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elapsed time since the first batch as HH:MM:SS."""
    return ms.uptime_labels(transactions(spark, base_dir))


def time_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full, clock, stamp and asctime text of every distinct event time."""
    return ms.time_labels(transactions(spark, base_dir))


def money_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city spend with a whole-yuan label."""
    return ms.money_labels(transactions(spark, base_dir))
