"""Jobs: single shoppers over time, and spend by every combination of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.times import utc_date
from spendflow.operators import cube, shoppers
from spendflow.sources.tables import city_coords, transactions


def shopper_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which gender, age group, city and device each shopper had, and from when to when."""
    return shoppers.attribute_history(transactions(spark, base_dir))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per goods type, how many shoppers go from view through click, add_cart and purchase to pay."""
    return shoppers.funnel(transactions(spark, base_dir))


def shopper_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each shopper's visits: length, spend, and whether they end in payment or an abandoned cart."""
    return shoppers.visits(transactions(spark, base_dir), gap_minutes)


def impossible_travel(spark: SparkSession, base_dir: str, km_per_hour: float = 1000) -> DataFrame:
    """Shoppers seen in two cities within less time than anyone needs to travel between them."""
    return shoppers.impossible_travel(transactions(spark, base_dir), city_coords(spark, base_dir), km_per_hour)


def spend_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and distinct shoppers by day, city, gender, payment and goods type, with all subtotals."""
    dimensions = {"day": utc_date(F.col("arrived_at"))} | {name: F.col(name) for name in ("city", "gender", "payment", "goods_type")}
    return cube.cube(transactions(spark, base_dir), dimensions)
