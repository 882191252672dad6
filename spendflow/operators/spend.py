"""Spend vectors: zero-filled sums of amount per listed member.

A spend vector holds, for each batch, SUM(amount) for every listed city,
gender, payment method and goods type, zero-filled, in fixed slot order.
It is one hash aggregate: each slot is a conditional sum
``sum(amount) FILTER (WHERE <dimension> = <member>)`` evaluated in the same
pass, so the scan is read once, partial aggregation collapses each batch
map-side, and the shuffle carries one small row per batch and partition.
The wide row is then turned into long form with ``inline`` -- no join to
the layout and no cross product of batches and slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.operators.layouts import Slot
from spendflow.operators.ordering import materialize
from spendflow.functions.money import cents, from_cents
from spendflow.schema import GOODS_MEMBERS, TOTAL

PRODUCER_SPAN = 1_000_000_000
"""``batch_id div PRODUCER_SPAN`` is the producer of a batch."""


def producer_of(column: str = "batch_id") -> Column:
    """The producer of a batch: exact integer division of its number."""
    return F.expr(f"`{column}` div {PRODUCER_SPAN}")


CENTS = "_cents"


def _with_cents(df: DataFrame, measure: str) -> DataFrame:
    """Add the measure in whole cents once, for every slot's sum to share."""
    return df.withColumn(CENTS, cents(F.col(measure)))


def _slot_sum(slot: Slot) -> Column:
    """Cents over rows whose dimension equals the member."""
    return F.sum(F.when(F.col(slot.dimension) == F.lit(slot.member), F.col(CENTS)))


def _slot_rows(slot: Slot) -> Column:
    return F.count(F.when(F.col(slot.dimension) == F.lit(slot.member), F.lit(1)))


def slot_sums(
    df: DataFrame,
    keys: Sequence[str | Column],
    slots: Sequence[Slot],
    measure: str = "amount",
    with_rows: bool = False,
) -> DataFrame:
    """Long-form zero-filled slot sums per group of ``keys``.

    Output: ``keys..., slot, dimension, member, total_amount`` (and ``rows``,
    the number of matching rows, when ``with_rows``).  Member matching is an
    exact string comparison, null amounts add nothing, and a group without
    matching rows gets 0.  Works on streaming DataFrames as well.
    """
    aggs = [_slot_sum(s).alias(f"_sum{i}") for i, s in enumerate(slots)]
    if with_rows:
        aggs += [_slot_rows(s).alias(f"_rows{i}") for i, s in enumerate(slots)]
    wide = _with_cents(df, measure).groupBy(*keys).agg(*aggs)
    key_names = [c for c in wide.columns if not c.startswith("_sum") and not c.startswith("_rows")]
    return wide.select(*key_names, F.inline(_slot_structs(slots, with_rows)))


def _slot_structs(slots: Sequence[Slot], with_rows: bool) -> Column:
    structs = []
    for i, s in enumerate(slots):
        fields = [
            F.lit(s.slot).cast("int").alias("slot"),
            F.lit(s.dimension).alias("dimension"),
            F.lit(s.member).alias("member"),
            from_cents(F.coalesce(F.col(f"_sum{i}"), F.lit(0))).alias("total_amount"),
        ]
        if with_rows:
            fields.append(F.col(f"_rows{i}").cast("long").alias("rows"))
        structs.append(F.struct(*fields))
    return F.array(*structs)


def wide_spend(
    df: DataFrame,
    keys: Sequence[str | Column],
    slots: Sequence[Slot],
    measure: str = "amount",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group of ``keys``: ``vector``, the zero-filled slot sums in slot order.

    ``extra`` aggregates (e.g. the group's arrival time) ride in the same
    hash aggregate.
    """
    aggs = [_slot_sum(s).alias(f"_sum{i}") for i, s in enumerate(slots)] + list(extra)
    wide = _with_cents(df, measure).groupBy(*keys).agg(*aggs)
    vector = F.array(*[from_cents(F.coalesce(F.col(f"_sum{i}"), F.lit(0))) for i in range(len(slots))])
    return wide.select(*[c for c in wide.columns if not c.startswith("_sum")], vector.alias("vector"))


def spend_vector(records: DataFrame, slots: Sequence[Slot], keys: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per batch present and per slot: the zero-filled spend sums."""
    return slot_sums(records, list(keys), slots)


def member_spend(records: DataFrame, dimension: str, member: str, key: str = "batch_id") -> DataFrame:
    """Per batch, spend of the rows whose ``dimension`` equals ``member``; 0 if none."""
    if dimension not in records.columns:
        raise ValueError(f"unknown dimension column {dimension!r}")
    total = F.sum(F.when(F.col(dimension) == F.lit(member), cents(F.col("amount"))))
    return records.groupBy(key).agg(from_cents(F.coalesce(total, F.lit(0))).alias("total_amount"))


def densify_members(records: DataFrame, slots: Sequence[Slot], key: str = "batch_id") -> DataFrame:
    """Every listed (dimension, member) per batch, 0 if unseen; unlisted members dropped."""
    seen = set()
    unique = []
    for s in slots:
        if (s.dimension, s.member) not in seen:
            seen.add((s.dimension, s.member))
            unique.append(s)
    return slot_sums(records, [key], unique).select(key, "dimension", "member", "total_amount")


def batch_totals(records: DataFrame, key: str = "batch_id") -> DataFrame:
    """A batch's total, defined as the sum of its six goods-type slots."""
    in_goods = F.col("goods_type").isin(*GOODS_MEMBERS)
    total = F.sum(F.when(in_goods, cents(F.col("amount"))))
    return records.groupBy(key).agg(from_cents(F.coalesce(total, F.lit(0))).alias("total_amount"))


def producer_batch_ranges(records: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every batch number from each producer's first to its last batch.

    Producers are ``batch_id div PRODUCER_SPAN``.  A producer's range is
    cut into chunks of at most ``chunk`` numbers that are spread over the
    cluster before being expanded, so one busy producer never lands in a
    single task.
    """
    bounds = records.groupBy(producer_of().alias("producer")).agg(
        F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")
    )
    starts = bounds.select(
        "hi", F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(chunk).cast("long"))).alias("start")
    )
    return starts.repartition("start").select(
        F.explode(
            F.sequence(F.col("start"), F.least(F.col("hi"), F.col("start") + F.lit(chunk - 1)))
        ).alias("batch_id")
    )


def _vector_rows(slots: Sequence[Slot]) -> Column:
    """The ``vector`` column of ``wide_spend`` as (slot, dimension, member, total_amount) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(s.slot).cast("int").alias("slot"),
                F.lit(s.dimension).alias("dimension"),
                F.lit(s.member).alias("member"),
                F.col("vector")[i].alias("total_amount"),
            )
            for i, s in enumerate(slots)
        ]
    )


def gap_filled_spend_vector(records: DataFrame, slots: Sequence[Slot]) -> DataFrame:
    """The spend vector with missing batch numbers filled as all-zero batches.

    ``filled`` marks the batches that had no rows.  The per-batch vectors
    are materialized once; the present rows, the producers' ranges and the
    anti-join all read them instead of the raw table.
    """
    wide = materialize(wide_spend(records, ["batch_id"], slots))
    present = wide.select("batch_id", F.inline(_vector_rows(slots)), F.lit(False).alias("filled"))
    missing = producer_batch_ranges(wide).join(wide.select("batch_id"), "batch_id", "left_anti")
    zeros = missing.select(
        "batch_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s.slot).cast("int").alias("slot"),
                        F.lit(s.dimension).alias("dimension"),
                        F.lit(s.member).alias("member"),
                        F.lit(0).cast(TOTAL).alias("total_amount"),
                    )
                    for s in slots
                ]
            )
        ),
        F.lit(True).alias("filled"),
    )
    return present.unionByName(zeros)
