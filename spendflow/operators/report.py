"""Breakdown reports: one-dimension sums and counts plus an overview.

A report is seven one-dimension breakdowns (city, gender, payment and
goods type with total and count; age group with mean and count; device
and action with count) and an overview (row count, total, rounded mean and
exact distinct users and cities).

``report`` first groups the rows by all seven dimensions at once, which
leaves one row per combination that occurs.  Only those are unpivoted into
(section, member) pairs and grouped again, so no input row is multiplied.
Distinct users are counted by an aggregate of their own over one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents, sum_money
from spendflow.functions.rows import keep_if
from spendflow.schema import MEAN_MONEY, REPORT_DIMENSIONS, TOTAL, UNKNOWN

TOTAL_SECTIONS = ("city", "gender", "payment", "goods_type")
MEAN_SECTIONS = ("age_group",)
COUNT_SECTIONS = ("device", "action")

REPORT_COLUMNS = ["section", "member", "total_amount", "avg_amount", "count", "users", "cities"]


def rounded_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half up to cents; null when ``n`` is 0."""
    return F.round(F.try_divide(total, n), 2).cast(MEAN_MONEY)


def exact_mean(total: Column, n: Column) -> Column:
    """Unrounded mean as double; null when ``n`` is 0."""
    return F.try_divide(total.cast("double"), n.cast("double"))


def breakdown(records: DataFrame, dimension: str) -> DataFrame:
    """Per stored value of ``dimension`` (null is a group): total and rows."""
    return records.groupBy(dimension).agg(
        sum_money(F.col("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("count"),
    )


def mean_breakdown(records: DataFrame, dimension: str) -> DataFrame:
    """Per stored value of ``dimension``: unrounded mean of non-null amounts, rows."""
    return records.groupBy(dimension).agg(
        exact_mean(sum_money(F.col("amount")), F.count("amount")).alias("avg_amount"),
        F.count(F.lit(1)).alias("count"),
    )


def count_breakdown(records: DataFrame, dimension: str) -> DataFrame:
    """Per stored value of ``dimension``: rows."""
    return records.groupBy(dimension).agg(F.count(F.lit(1)).alias("count"))


def spend_order(member: str) -> list[Column]:
    """Largest total first, null totals last, ties by member (null last)."""
    return [F.col("total_amount").desc_nulls_last(), F.col(member).asc_nulls_last()]


def ranked_breakdown(records: DataFrame, dimension: str) -> DataFrame:
    """``breakdown`` with a 1-based ``position`` by total, descending."""
    position = F.row_number().over(Window.orderBy(*spend_order(dimension))).cast("long")
    return breakdown(records, dimension).withColumn("position", position)


def overview(records: DataFrame) -> DataFrame:
    """One row: total_count, total_amount, avg_amount, unique_users, active_cities."""
    total = sum_money(F.col("amount"))
    return records.agg(
        F.count(F.lit(1)).alias("total_count"),
        total.alias("total_amount"),
        rounded_mean(total, F.count("amount")).alias("avg_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("city").alias("active_cities"),
    )


def _member_groups(records: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """``_total``, ``_priced`` (rows with an amount) and ``count`` per section and member.

    The sections are the dimensions, ``overview`` with a null member, and
    ``_city``, the cities once more for the overview's count.
    """
    combinations = records.groupBy(*dimensions).agg(
        F.sum(cents(F.col("amount"))).alias("_cents"), F.count("amount").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    pairs = [F.struct(F.lit(d).alias("section"), F.col(d).alias("member")) for d in dimensions]
    pairs.append(F.struct(F.lit("overview").alias("section"), F.lit(None).cast("string").alias("member")))
    pairs.append(F.struct(F.lit("_city").alias("section"), F.col("city").alias("member")))
    return (
        combinations.select(F.inline(F.array(*pairs)), "_cents", "_n", "_rows")
        .groupBy("section", "member")
        .agg(from_cents(F.sum("_cents")).alias("_total"), F.sum("_n").alias("_priced"), F.sum("_rows").alias("count"))
    )


def report(records: DataFrame) -> DataFrame:
    """The full report in long form: ``section, member`` and its measures.

    Sections ``city``, ``gender``, ``payment``, ``goods_type`` carry
    total_amount and count; ``age_group`` avg_amount (unrounded) and count;
    ``device`` and ``action`` count; ``overview`` (member null) carries
    count, total_amount, avg_amount rounded half up to cents, and exact
    distinct non-null users and cities.
    """
    groups = _member_groups(records, REPORT_DIMENSIONS)
    users = records.agg(F.count_distinct("user_id")).scalar()
    # Both consumers read ``groups`` through a generator, so neither filter
    # is pushed below the aggregate: the scan and shuffle run once and the
    # second consumer reuses them.
    section = F.col("section")
    helper = section.isin("_city", "overview")
    sections = groups.select(
        keep_if(
            ~helper,
            section,
            F.col("member"),
            F.when(section.isin(*TOTAL_SECTIONS), F.col("_total")).cast(TOTAL).alias("total_amount"),
            F.when(section.isin(*MEAN_SECTIONS), exact_mean(F.col("_total"), F.col("_priced"))).alias("avg_amount"),
            F.col("count"),
            F.lit(None).cast("long").alias("users"),
            F.lit(None).cast("long").alias("cities"),
        )
    )
    helpers = groups.select(keep_if(helper, section, F.col("member"), F.col("_total"), F.col("_priced"), F.col("count")))
    is_overview = section == "overview"
    total = F.sum(F.when(is_overview, F.col("_total")))
    summary = helpers.agg(
        F.lit("overview").alias("section"),
        F.lit(None).cast("string").alias("member"),
        total.cast(TOTAL).alias("total_amount"),
        rounded_mean(total, F.sum(F.when(is_overview, F.col("_priced")))).cast("double").alias("avg_amount"),
        F.coalesce(F.sum(F.when(is_overview, F.col("count"))), F.lit(0)).alias("count"),
        F.count(F.when((section == "_city") & F.col("member").isNotNull(), F.lit(1))).alias("cities"),
    ).withColumn("users", users)
    return sections.unionByName(summary)


def fill_unknowns(records: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Null dimensions become '未知' and a null amount 0.00; all else kept."""
    filled = {d: F.coalesce(F.col(d), F.lit(UNKNOWN)) for d in dimensions if d in records.columns}
    if "amount" in records.columns:
        filled["amount"] = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    return records.withColumns(filled)


LENIENT_SUM_SECTIONS = ("city", "gender", "payment", "goods_type", "age_group")
LENIENT_COUNT_SECTIONS = ("device", "action")


def lenient_report(records: DataFrame) -> DataFrame:
    """The forgiving report over filled records, as ``section, member, value``.

    Unknowns are filled first ('未知', amount 0).  Five sections sum the
    amount, two count rows, and the overview rows (member = measure name)
    never fail: on empty input every overview value is 0.
    """
    dims = list(LENIENT_SUM_SECTIONS + LENIENT_COUNT_SECTIONS)
    filled = fill_unknowns(records, dims + ["user_id"])
    groups = _member_groups(filled, dims)
    users = filled.agg(F.count_distinct("user_id")).scalar()
    section = F.col("section")
    helper = section.isin("_city", "overview")
    value = F.when(section.isin(*LENIENT_SUM_SECTIONS), F.col("_total")).otherwise(F.col("count")).cast(TOTAL)
    sections = groups.select(keep_if(~helper, section, F.col("member"), value.alias("value")))
    helpers = groups.select(keep_if(helper, section, F.col("_total"), F.col("count")))
    is_overview = section == "overview"
    rows = F.coalesce(F.sum(F.when(is_overview, F.col("count"))), F.lit(0))
    total = F.coalesce(F.sum(F.when(is_overview, F.col("_total"))), F.lit(0))
    summary = helpers.agg(
        rows.alias("total_count"),
        total.alias("total_amount"),
        F.coalesce(F.round(F.try_divide(total, rows), 2), F.lit(0)).alias("avg_amount"),
        F.count(F.when(section == "_city", F.lit(1))).alias("active_cities"),
    ).withColumn("unique_users", users)
    measures = ["total_count", "total_amount", "avg_amount", "unique_users", "active_cities"]
    overview_rows = summary.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("overview").alias("section"),
                        F.lit(m).alias("member"),
                        F.col(m).cast(TOTAL).alias("value"),
                    )
                    for m in measures
                ]
            )
        )
    )
    return sections.unionByName(overview_rows)


ARRIVAL_ORDER = ("arrived_at", "batch_id", "seq")


def newest_first() -> list[Column]:
    return [F.col(c).desc() for c in ARRIVAL_ORDER]


def recent_records(records: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` rows by arrival, with a 1-based ``position``.

    Each task keeps only its own newest ``n`` rows before they are merged.
    """
    top = records.orderBy(*newest_first()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).cast("long").alias("position"), *records.columns)
