"""Dashboard measures over per-batch spend.

Everything here starts from one row per batch -- its arrival time and its
zero-filled spend vector, computed in a single hash aggregate -- and never
from raw rows again.  Measures that need the global arrival order
(positions, running totals, trailing series) use the range-partitioned
primitives of ``spendflow.operators.ordering``; per-batch measures
(shares, rankings, map bubbles) are array expressions on the batch row
and need no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions import labels
from spendflow.functions.money import cents, from_cents, sum_money
from spendflow.operators.layouts import Slot
from spendflow.operators.ordering import materialize, trailing_lists, with_positions, with_running_sums
from spendflow.operators.spend import wide_spend
from spendflow.schema import GOODS_MEMBERS, TOTAL

BATCH_ORDER = ("arrived_at", "batch_id")


def batch_order() -> list[Column]:
    return [F.col(c) for c in BATCH_ORDER]


def batch_vectors(records: DataFrame, slots: Sequence[Slot]) -> DataFrame:
    """One row per batch: batch_id, arrived_at (first), latest ts, vector."""
    return wide_spend(
        records,
        ["batch_id"],
        slots,
        extra=[F.min("arrived_at").alias("arrived_at"), F.max("ts").alias("latest_ts")],
    )


def positioned_batches(records: DataFrame, slots: Sequence[Slot], name: str = "position") -> DataFrame:
    """``batch_vectors`` with a 1-based position in arrival order."""
    return with_positions(batch_vectors(records, slots), batch_order(), name=name)


def running_totals(records: DataFrame) -> DataFrame:
    """Cumulative goods-slot amount, batch count and row count after each batch."""
    in_goods = F.col("goods_type").isin(*GOODS_MEMBERS)
    per_batch = records.groupBy("batch_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.coalesce(F.sum(F.when(in_goods, cents(F.col("amount")))), F.lit(0)).alias("_amount"),
        F.count(F.lit(1)).alias("_rows"),
    )
    cumulative = with_running_sums(
        per_batch,
        batch_order(),
        {"cumulative_amount": F.col("_amount"), "cumulative_rows": F.col("_rows")},
        position="cumulative_batches",
    )
    return cumulative.select(
        "batch_id",
        from_cents(F.col("cumulative_amount")).alias("cumulative_amount"),
        "cumulative_batches",
        F.col("cumulative_rows").cast("long").alias("cumulative_rows"),
    )


def kpi_cards(records: DataFrame) -> DataFrame:
    """Dashboard cards after each batch; nothing resets.

    cumulative_rows / cumulative_amount over this and earlier batches,
    distinct users and cities in the batch, whole seconds since the first
    batch arrived, and the average row rate since then.
    """
    per_batch = records.groupBy("batch_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.coalesce(F.sum(cents(F.col("amount"))), F.lit(0)).alias("_amount"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("user_id").alias("batch_users"),
        F.count_distinct("city").alias("batch_cities"),
    )
    per_batch = materialize(per_batch)
    first_arrival = per_batch.select(F.min("arrived_at")).scalar()
    cumulative = with_running_sums(
        per_batch,
        batch_order(),
        {"cumulative_amount": F.col("_amount"), "cumulative_rows": F.col("_rows")},
    )
    uptime = F.floor(
        (F.unix_micros(F.col("arrived_at")) - F.unix_micros(first_arrival)) / F.lit(1_000_000)
    ).cast("long")
    return cumulative.select(
        "batch_id",
        F.col("cumulative_rows").cast("long").alias("cumulative_rows"),
        from_cents(F.col("cumulative_amount")).alias("cumulative_amount"),
        "batch_users",
        "batch_cities",
        uptime.alias("uptime_seconds"),
    ).withColumn(
        "rows_per_second",
        F.when(
            F.col("uptime_seconds") != 0,
            F.col("cumulative_rows").cast("double") / F.col("uptime_seconds").cast("double"),
        ),
    )


def _per_slot(slots: Sequence[Slot], column: str, build) -> Column:
    """An array of one struct per slot, built from the slot's 1-based index."""
    return F.array(
        *[
            F.struct(
                F.lit(s.slot).cast("int").alias("slot"),
                F.lit(s.member).alias("member"),
                build(i + 1).alias(column),
            )
            for i, s in enumerate(slots)
        ]
    )


def trailing_series(records: DataFrame, slots: Sequence[Slot], length: int = 20) -> DataFrame:
    """Per batch and slot: the slot's values for the last ``length`` batches, oldest first."""
    ordered = positioned_batches(records, slots, name="_pos")
    hist = trailing_lists(ordered, "_pos", [], {"_hist": F.col("vector")}, length)
    series = _per_slot(slots, "series", lambda i: F.transform("_hist", lambda v: v[i - 1]))
    return hist.select("batch_id", F.inline(series)).select("batch_id", "slot", "member", "series")


def trailing_series_padded(records: DataFrame, slots: Sequence[Slot], length: int = 10) -> DataFrame:
    """Exactly ``length`` trailing values per batch and slot, left-padded with zeros.

    ``labels`` are the batches' arrival clock times, padded with ''.
    """
    ordered = positioned_batches(records, slots, name="_pos")
    hist = trailing_lists(
        ordered, "_pos", [], {"_hist": F.col("vector"), "_labels": labels.clock(F.col("arrived_at"))}, length
    )
    pad = F.lit(length) - F.size("_hist")
    zeros = F.array_repeat(F.lit(0).cast(TOTAL), pad)
    series = _per_slot(slots, "series", lambda i: F.concat(zeros, F.transform("_hist", lambda v: v[i - 1])))
    padded_labels = F.concat(F.array_repeat(F.lit(""), pad), F.col("_labels"))
    return hist.select("batch_id", F.inline(series), padded_labels.alias("labels")).select(
        "batch_id", "slot", "member", "series", "labels"
    )


def tick_feed(records: DataFrame, slots: Sequence[Slot]) -> DataFrame:
    """Per batch: tick number in arrival order, clock label, vector and JSON payload.

    The label is the batch's latest event time as HH:mm:ss; the payload is
    ``{"data":[label,v1,...],"count":tick}`` without spaces, the numbers
    written as exact decimals.
    """
    ordered = positioned_batches(records, slots, name="tick")
    label = labels.clock(F.col("latest_ts"))
    label_json = F.when(label.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), label, F.lit('"')))
    payload = F.concat(
        F.lit('{"data":['),
        label_json,
        F.lit(","),
        F.array_join(F.transform("vector", lambda v: v.cast("string")), ","),
        F.lit('],"count":'),
        F.col("tick").cast("string"),
        F.lit("}"),
    )
    return ordered.select(
        "tick",
        "batch_id",
        label.alias("label"),
        F.transform("vector", lambda v: v.cast("double")).alias("vector"),
        payload.alias("payload"),
    )


def goods_share(records: DataFrame, slots: Sequence[Slot]) -> DataFrame:
    """Each goods type's percentage of its batch's goods spend (null if that is 0)."""
    goods = [(i, s) for i, s in enumerate(slots) if s.dimension == "goods_type"]
    wide = batch_vectors(records, slots)
    goods_total = sum((F.col("vector")[i] for i, _ in goods[1:]), F.col("vector")[goods[0][0]])
    shares = F.array(
        *[
            F.struct(
                F.lit(s.member).alias("member"),
                F.col("vector")[i].alias("total_amount"),
                F.when(
                    F.col("_goods") != 0,
                    F.lit(100.0) * F.col("vector")[i].cast("double") / F.col("_goods").cast("double"),
                ).alias("share_pct"),
            )
            for i, s in goods
        ]
    )
    return wide.withColumn("_goods", goods_total).select("batch_id", F.inline(shares))


def city_ranking(records: DataFrame, slots: Sequence[Slot], ascending: bool = True) -> DataFrame:
    """Rank the layout's cities by batch spend (ties by slot), within each batch row."""
    cities = [(i, s) for i, s in enumerate(slots) if s.dimension == "city"]
    wide = batch_vectors(records, slots)
    sign = 1 if ascending else -1
    entries = F.array(
        *[
            F.struct(
                (F.lit(sign) * F.col("vector")[i]).alias("_key"),
                F.lit(s.slot).alias("_slot"),
                F.lit(s.member).alias("city"),
                F.col("vector")[i].alias("total_amount"),
            )
            for i, s in cities
        ]
    )
    ranked = wide.select("batch_id", F.posexplode(F.array_sort(entries)).alias("_rank", "_e"))
    return ranked.select(
        "batch_id",
        F.col("_e.city").alias("city"),
        F.col("_e.total_amount").alias("total_amount"),
        (F.col("_rank") + 1).cast("int").alias("rank"),
    )


def uptime_labels(records: DataFrame) -> DataFrame:
    """Per batch: whole seconds since the table's first arrival, and HH:MM:SS."""
    per_batch = records.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    first_arrival = records.select(F.min("arrived_at")).scalar()
    seconds = F.floor(
        (F.unix_micros(F.col("arrived_at")) - F.unix_micros(first_arrival)) / F.lit(1_000_000)
    ).cast("long")
    return per_batch.select("batch_id", seconds.alias("seconds")).withColumn(
        "label", labels.uptime_label(F.col("seconds"))
    )


def time_labels(records: DataFrame) -> DataFrame:
    """Per distinct event time: full, clock, stamp and asctime text (UTC)."""
    ts = F.col("ts")
    return (
        records.where(ts.isNotNull())
        .select("ts")
        .distinct()
        .select(
            "ts",
            labels.full_time(ts).alias("full"),
            labels.clock(ts).alias("clock"),
            labels.stamp(ts).alias("stamp"),
            labels.asctime(ts).alias("asctime"),
        )
    )


def money_labels(records: DataFrame) -> DataFrame:
    """Per non-null city with a priced row: total (cents) and a whole-yuan label."""
    totals = (
        records.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(sum_money(F.col("amount")).alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    return totals.withColumn("label", labels.yuan_label(F.col("total_amount")))


def mapped_cities(coords: DataFrame) -> DataFrame:
    """The cities whose place on the map is known."""
    return coords.where("city is not null and lon is not null and lat is not null").select("city", "lon", "lat")


def city_spend(records: DataFrame) -> DataFrame:
    """Per batch and stored city: spend, 0 if no amount is known."""
    return records.where(F.col("city").isNotNull()).groupBy("batch_id", "city").agg(
        F.coalesce(sum_money(F.col("amount")), F.lit(0).cast(TOTAL)).alias("total_amount"))


def city_geo_spend(records: DataFrame, coords: DataFrame) -> DataFrame:
    """Per batch and mapped city seen in it: coordinates and spend (0 if unpriced)."""
    return city_spend(records).join(mapped_cities(coords), "city").select("batch_id", "city", "lon", "lat", "total_amount")


def bubble_sizes(records: DataFrame, coords: DataFrame, divisor: float = 1000.0) -> DataFrame:
    """Per batch and mapped city: spend (0 if none) and its clamped bubble size."""
    cities = mapped_cities(coords).agg(F.collect_set("city")).scalar()
    everywhere = records.select("batch_id").distinct().select("batch_id", F.explode(cities).alias("city"))
    total = F.coalesce("total_amount", F.lit(0).cast(TOTAL))
    return everywhere.join(city_spend(records), ["batch_id", "city"], "left").select(
        "batch_id", "city", total.alias("total_amount"), labels.bubble_size(total, divisor).alias("size"))


def map_feed(records: DataFrame, slots: Sequence[Slot], coords: DataFrame, divisor: float = 1000.0) -> DataFrame:
    """Per batch and layout city: spend, coordinates, bubble size and ascending rank."""
    entries = F.array(*[
        F.struct(F.col("vector")[i].alias("total_amount"), F.lit(s.slot).alias("slot"), F.lit(s.member).alias("city"))
        for i, s in enumerate(slots) if s.dimension == "city"])
    ranked = batch_vectors(records, slots).select("batch_id", F.posexplode(F.array_sort(entries)).alias("place", "entry"))
    return ranked.select("batch_id", "entry.city", "entry.total_amount", "place").join(
        coords.select("city", "lon", "lat"), "city", "left").select(
        "batch_id", "city", "total_amount", "lon", "lat", labels.bubble_size(F.col("total_amount"), divisor).alias("size"),
        (F.col("place") + 1).cast("int").alias("rank"))
