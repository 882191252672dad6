"""Jobs: the transactions table, breakdowns, overviews and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.money import sum_money
from spendflow.functions.times import utc_date
from spendflow.operators import quality
from spendflow.operators import report as rep
from spendflow.operators.layouts import read_layout
from spendflow.schema import (
    ACTION_MEMBERS,
    AGE_MEMBERS,
    DEVICE_MEMBERS,
    MEAN_MONEY,
    REPORTING_COLUMNS,
)
from spendflow.session import run_folder
from spendflow.sources.tables import slot_layouts, transactions


def reporting_table(records: DataFrame, view: str = "transactions") -> DataFrame:
    """The nine reporting columns (amount as double), registered as ``view``."""
    table = records.select(*[F.col(c).cast("double") if c == "amount" else F.col(c) for c in REPORTING_COLUMNS])
    table.createOrReplaceTempView(view)
    return table


def transactions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load flat records under the nine-column reporting schema as ``transactions``."""
    return reporting_table(transactions(spark, base_dir))


def city_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and rows per city, largest total first (with position)."""
    return rep.ranked_breakdown(transactions(spark, base_dir), "city")


def gender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and rows per gender."""
    return rep.breakdown(transactions(spark, base_dir), "gender")


def payment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and rows per payment method, largest total first."""
    return rep.ranked_breakdown(transactions(spark, base_dir), "payment")


def goods_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and rows per goods type, largest total first."""
    return rep.ranked_breakdown(transactions(spark, base_dir), "goods_type")


def age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean spend and rows per age group."""
    return rep.mean_breakdown(transactions(spark, base_dir), "age_group")


def device_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per device."""
    return rep.count_breakdown(transactions(spark, base_dir), "device")


def action_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per action (a plain count, not a funnel)."""
    return rep.count_breakdown(transactions(spark, base_dir), "action")


def ranked_breakdown(spark: SparkSession, base_dir: str, dimension: str = "goods_type") -> DataFrame:
    """Any one-dimension breakdown with its spend position, as ``member, ...``."""
    ranked = rep.ranked_breakdown(transactions(spark, base_dir), dimension)
    return ranked.withColumnRenamed(dimension, "member")


def overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, total, rounded mean, exact distinct users and cities."""
    return rep.overview(transactions(spark, base_dir))


def approx_overview(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """The overview with HyperLogLog++ estimates for the distinct counts.

    Exact distinct counts shuffle every distinct id; the sketches merge a
    few kilobytes per task instead.  ``rsd`` is the target relative
    standard deviation; 0.02 keeps about 95% of estimates within 4%.
    """
    records = transactions(spark, base_dir)
    total = sum_money(F.col("amount"))
    return records.agg(
        F.count(F.lit(1)).alias("total_count"),
        total.alias("total_amount"),
        rep.rounded_mean(total, F.count("amount")).cast(MEAN_MONEY).alias("avg_amount"),
        F.approx_count_distinct("user_id", rsd).alias("unique_users"),
        F.approx_count_distinct("city", rsd).alias("active_cities"),
    )


def full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven breakdowns and the overview over the whole table, long form."""
    return rep.report(transactions(spark, base_dir)).select(*rep.REPORT_COLUMNS)


def lenient_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forgiving report: unknowns filled, never failing on empty input."""
    return rep.lenient_report(transactions(spark, base_dir))


def fill_unknowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing dimensions become '未知' and missing amounts 0.00."""
    dims = ["user_id", "gender", "age_group", "city", "device", "goods_type", "payment", "action"]
    filled = rep.fill_unknowns(transactions(spark, base_dir), dims)
    return filled.select("batch_id", "seq", *dims, "amount", "ts", "arrived_at")


def recent_records(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` rows by arrival: the dashboard's history window."""
    return rep.recent_records(transactions(spark, base_dir), n)


def dedupe_replayed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (batch_id, seq) with how many copies were delivered."""
    return quality.dedupe_records(transactions(spark, base_dir))


def daily_city_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, rows and distinct shoppers per arrival day and city."""
    records = transactions(spark, base_dir)
    return records.groupBy(utc_date(F.col("arrived_at")).alias("day"), "city").agg(
        sum_money(F.col("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("user_id").alias("users"),
    )


def listed_domains(layouts: DataFrame) -> dict[str, list[str]]:
    """Listed members per column: spend dimensions from the layout, the rest fixed."""
    domains: dict[str, list[str]] = {}
    for s in read_layout(layouts, "full20"):
        domains.setdefault(s.dimension, []).append(s.member)
    domains.update(age_group=AGE_MEMBERS, device=DEVICE_MEMBERS, action=ACTION_MEMBERS)
    return domains


def domain_violations(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Counts of out-of-domain and missing values; offending rows quarantined.

    The offending rows are written as Parquet to ``quarantine_dir`` (a new
    folder under the checkpoint root by default).
    """
    records = transactions(spark, base_dir)
    domains = listed_domains(slot_layouts(spark, base_dir))
    target = quarantine_dir or run_folder(spark, "quarantine")
    quality.offending_rows(records, domains).write.mode("overwrite").parquet(target)
    # Every violation sits in an offending row, so the counts read the
    # (much smaller) quarantine table instead of scanning the input again.
    return quality.domain_violations(spark.read.parquet(target), domains)
