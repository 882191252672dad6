"""Global order without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Dashboard measures need exactly that -- positions in arrival order,
running totals, trailing series -- so they are built here from ranges of
the order instead: the input (already reduced, e.g. one row per batch) is
repartitioned by range and checkpointed with the number of its partition.
Each range then counts and sums its own rows, and the totals of the ranges
before it, one row per range, are added.  The checkpoint keeps ranges the same
for every later pass, even if executors are lost.

Trailing windows (the last N values up to each row) run on buckets
of consecutive positions, each carrying a copy of the previous bucket's
last N-1 rows, so no bucket depends on another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.session import checkpoint_root

_RANGE = "_range"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there on.

    Used for reduced tables (one row per batch, say) that several later
    passes read: the big input is scanned once, and every pass sees the
    same rows even when work is retried.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` in ranges of ``order``, checkpointed, with ``_range`` ascending in that order."""
    count = [ranges] if ranges else []
    return materialize(df.repartitionByRange(*count, *order).withColumn(_RANGE, F.spark_partition_id()))


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (within each ``by`` group).

    Rows tied on the whole order get distinct, arbitrary positions.
    """
    parts = in_ranges(df, order, ranges)
    before = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(*by, _RANGE).agg(F.count("*").alias("_n"))
    offsets = counts.select(*by, _RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*by, _RANGE).orderBy(*order))
    return parts.withColumn("_own", own).join(offsets, [*by, _RANGE]).select(
        *df.columns, (F.col("_before") + F.col("_own")).cast("long").alias(name))


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column],
    position: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` (name -> expression) in ``order``.

    ``order`` should be unique per row; ``position`` optionally names a 1-based
    position column as well.
    """
    sums = {**sums, position: F.lit(1).cast("long")} if position else sums
    parts = in_ranges(df, order, ranges)
    upto = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(_RANGE).agg(*[F.sum(value).alias(f"_all_{name}") for name, value in sums.items()])
    offsets = totals.select(_RANGE, *[
        F.coalesce(F.sum(f"_all_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in sums])
    own = parts.select("*", *[F.sum(value).over(upto).alias(f"_own_{name}") for name, value in sums.items()])
    return own.join(offsets, _RANGE).select(
        *df.columns, *[(F.col(f"_before_{name}") + F.col(f"_own_{name}")).alias(name) for name in sums])


def trailing_lists(
    df: DataFrame,
    position: str,
    by: Sequence[str],
    values: Mapping[str, Column],
    length: int,
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """For each row, lists of ``values`` over the last ``length`` positions.

    ``position`` must be a dense 1-based position shared by all ``by``
    groups (e.g. a batch position, with ``by`` the slot).  The lists hold
    the rows at positions ``p - length + 1 .. p``, oldest first.
    """
    if bucket_size < length:
        raise ValueError("bucket_size must be at least the window length")
    pos = F.col(position)
    bucket = F.floor((pos - 1) / bucket_size).cast("long")
    own = df.withColumn("_pbucket", bucket).withColumn("_halo", F.lit(False))
    tail = (
        df.where(((pos - 1) % bucket_size) >= bucket_size - (length - 1))
        .withColumn("_pbucket", bucket + 1)
        .withColumn("_halo", F.lit(True))
    )
    frame = Window.partitionBy("_pbucket", *by).orderBy(pos).rowsBetween(-(length - 1), Window.currentRow)
    both = own.unionByName(tail) if length > 1 else own
    lists = [F.collect_list(expr).over(frame).alias(name) for name, expr in values.items()]
    return both.select("*", *lists).where(~F.col("_halo")).drop("_pbucket", "_halo")
