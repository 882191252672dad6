"""Data-quality operators: replayed batches and out-of-domain values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.sources.tables import tasks_for

ROWS_PER_TASK = 500_000
"""Whole records that a task groups in memory."""

USER_ID_PATTERN = r"\A[0-9a-f]{8}\z"
"""A well-formed user id: eight lower-case hex characters."""


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record with ``copies``, the times it appeared.

    Repeated deliveries are identical rows, so whole rows are grouped: a hash
    aggregate without any sort.  Nearly all rows differ, so they are dealt out
    before they are grouped, to as many tasks as keep each one's table small.
    """
    dealt = records.repartition(tasks_for(records, ROWS_PER_TASK), "batch_id", "seq")
    return dealt.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))


def _violation(column: str, value: Column, bad: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column"), value.cast("string").alias("value"), bad.alias("bad")
    )


def _domain_checks(domains: Mapping[str, Sequence[str]]) -> list[tuple[str, Column, Column]]:
    """(column, value, offending) for every checked column of a record."""
    checks = []
    for column, members in domains.items():
        c = F.col(column)
        checks.append((column, c, c.isNull() | ~c.isin(*members)))
    uid = F.col("user_id")
    checks.append(("user_id", uid, uid.isNull() | ~uid.rlike(USER_ID_PATTERN)))
    checks.append(("amount", F.lit(None), F.col("amount").isNull()))
    checks.append(("ts", F.lit(None), F.col("ts").isNull()))
    return checks


def offending_rows(records: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows with at least one out-of-domain or missing value."""
    conditions = [bad for _, _, bad in _domain_checks(domains)]
    any_bad = conditions[0]
    for condition in conditions[1:]:
        any_bad = any_bad | condition
    return records.where(any_bad)


def domain_violations(records: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per column and offending value: how many rows hold it.

    Offending means null or not exactly a listed member (case and spaces
    matter); ``user_id`` must be eight lower-case hex characters; ``amount``
    and ``ts`` count their nulls under value null.  Each row is unpivoted
    into one (column, value, offending) triple per check; only offending
    triples reach the aggregate, which is partial map-side.
    """
    checks = F.array(*[_violation(column, value, bad) for column, value, bad in _domain_checks(domains)])
    return (
        records.select(F.inline(checks))
        .where(F.col("bad"))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
