"""Streaming jobs.

* Per-message spend vectors are computed inside each micro-batch (a
  plain batch DataFrame), so the stream keeps no state for them.
* Windowed spend, user estimates and running totals are aggregated within each
  micro-batch and stored as partial results that add up on reading, so rows
  count however late or out of order they come, and the stream keeps no state.
  ``spendflow.streaming.parts`` merges them, so their number stays small.
* ``finished_windows`` publishes each window while the stream runs, and sets
  later rows aside.
* Outputs go through ``foreachBatch`` into folders named by micro-batch id,
  which makes replays harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendflow.functions.money import sum_money
from spendflow.functions.times import format_utc, utc_hour
from spendflow.functions.vectors import coerced_vectors
from spendflow.operators import report as rep
from spendflow.operators.layouts import Slot
from spendflow.operators.spend import slot_sums, wide_spend
from spendflow.sources import messages as msg
from spendflow.sources.tables import spread
from spendflow.sources.topics import publish, publish_new
from spendflow.schema import TOTAL
from spendflow.session import path_exists
from spendflow.streaming import parts, sinks

#: Size of the user sketches as a power of two; the error is about 1.6%.
SKETCH_BITS = 12


def message_spend(parsed_messages: DataFrame, slots: Sequence[Slot], with_dimension: bool = True) -> DataFrame:
    """One row per readable message and slot: the message's own spend vector.

    Records are exploded and summed per message with the conditional-sum
    aggregate; a message's records come from one input row, so partial
    aggregation collapses them before the shuffle.  An empty batch still
    yields its zero vector.
    """
    exploded = _exploded_records(parsed_messages, keys=("topic", "partition", "offset"), parsed=True)
    rows = slot_sums(exploded, ["topic", "partition", "offset"], slots)
    return rows if with_dimension else rows.drop("dimension")


def ingest(
    messages: DataFrame,
    slots: Sequence[Slot],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode raw batches as they arrive and fan them out, replay-safely.

    Per micro-batch: the raw message values go to ``raw_data``, decoded
    records to ``history``, per-message 20-slot spend rows to
    ``processed`` and unreadable messages to ``quarantine`` -- each under
    the micro-batch's id.  The topic itself is read once: the others are made
    from ``raw_data``.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        text, raw = Observation(), batch.select("topic", "partition", "offset", "timestamp", "value")
        sinks.write_epoch(raw.observe(text, F.sum(F.octet_length("value")).alias("size")), f"{root}/raw_data", epoch)
        stored = batch.sparkSession.read.schema(raw.schema).parquet(sinks.epoch_path(f"{root}/raw_data", epoch))
        parsed = msg.parsed(spread(stored, text.get["size"] or 0)).persist()
        try:
            sinks.write_epoch(msg.decode_parsed(parsed), f"{root}/history", epoch)
            sinks.write_epoch(message_spend(parsed, slots), f"{root}/processed", epoch)
            sinks.write_epoch(msg.bad_parsed(parsed), f"{root}/quarantine", epoch)
        finally:
            parsed.unpersist()

    return sinks.start(messages, handle, checkpoint, trigger=trigger)


def per_message_spend(
    messages: DataFrame,
    slots: Sequence[Slot],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One tick per readable message: its slot vector as rows; bad messages set aside."""

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = msg.parsed(spread(batch, "value")).persist()
        try:
            rows = message_spend(parsed, slots, with_dimension=False)
            sinks.write_epoch(rows.select("partition", "offset", "slot", "member", "total_amount"), f"{root}/ticks", epoch)
            sinks.write_epoch(msg.bad_parsed(parsed), f"{root}/quarantine", epoch)
        finally:
            parsed.unpersist()

    return sinks.start(messages, handle, checkpoint, trigger=trigger)


def vector_ticks(
    vectors: DataFrame,
    layouts: dict[int, Sequence[Slot]],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One tick per readable result-topic vector, its slots named by layout.

    ``layouts`` maps a vector length to its layout (e.g. 16 and 20).  Vectors
    of other lengths and unreadable text go to ``quarantine``.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        read = coerced_vectors(spread(batch, "value"), keep_unreadable=True).persist()
        try:
            named = F.lit(None)
            for width, slots in layouts.items():
                entries = F.array(
                    *[
                        F.struct(
                            F.lit(s.slot).cast("int").alias("slot"),
                            F.lit(s.member).alias("member"),
                            F.col("vector")[i].cast(TOTAL).alias("total_amount"),
                        )
                        for i, s in enumerate(slots)
                    ]
                )
                named = F.when(F.col("slots") == width, entries).otherwise(named)
            sinks.write_epoch(read.select("partition", "offset", F.inline(named)), f"{root}/ticks", epoch)
            unread = read.where(F.col("slots").isNull() | ~F.col("slots").isin(*layouts))
            sinks.write_epoch(unread.select("partition", "offset", "value"), f"{root}/quarantine", epoch)
        finally:
            read.unpersist()

    return sinks.start(vectors, handle, checkpoint, trigger=trigger)


def _exploded_records(messages: DataFrame, keys: Sequence[str] = ("timestamp",), parsed: bool = False) -> DataFrame:
    """Records of readable messages with ``keys``; an empty batch keeps one all-null record."""
    parsed_messages = messages if parsed else msg.parsed(messages)
    records = msg.spend_records(parsed_messages)
    # An empty batch keeps one all-null record so its message or window still appears.
    padded = F.when(F.size(records) == 0, F.array(F.lit(None).cast(records_type()))).otherwise(records)
    kept = F.when(F.col("_kind") == "records", padded)
    return parsed_messages.select(*keys, F.explode(kept).alias("_r")).select(*keys, "_r.*")


def records_type() -> str:
    return "struct<gender:string,city:string,goods_type:string,payment:string,amount:decimal(18,2)>"


def relay(
    messages: DataFrame,
    slots: Sequence[Slot],
    root: str,
    checkpoint: str,
    width: str = "2 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Spend per tumbling window of message time, kept as partial sums.

    Windows with at least one readable message (an empty batch counts) have
    rows.  ``publish_windows`` sends them.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = slot_sums(_exploded_records(batch), [F.window("timestamp", width).alias("window")], slots)
        parts.write_part(rows.select("window.start", "window.end", "slot", "total_amount"), f"{root}/windows", epoch,
                         sums_of("total_amount"))

    return sinks.start(messages, handle, checkpoint, trigger=trigger)


def sums_of(*amounts: str) -> Callable[[DataFrame], DataFrame]:
    """Merges partial results: adds up ``amounts`` over rows that agree in all other columns."""
    def merge(stored: DataFrame) -> DataFrame:
        keys = [name for name in stored.columns if name not in amounts]
        return stored.groupBy(*keys).agg(*[F.sum(name).cast(stored.schema[name].dataType).alias(name) for name in amounts])
    return merge


def window_vectors(stored: DataFrame) -> DataFrame:
    """Each window's vector as a JSON array, from the partial sums that ``relay`` keeps."""
    sums = sums_of("total_amount")(stored)
    ordered = F.array_sort(F.collect_list(F.struct("slot", "total_amount")))
    return sums.groupBy(F.col("start").alias("window_start"), F.col("end").alias("window_end")).agg(
        F.to_json(F.transform(ordered, lambda s: s["total_amount"])).alias("value")
    )


def publish_windows(windows: DataFrame, root: str, topic: str = "shop.spend",
                    bootstrap_servers: str | None = None) -> None:
    """Send each window that was not sent before, keyed by its start.

    Call it when the windows' input is complete, as after a run over all that
    is available.
    """
    start = format_utc(F.col("window_start"), "yyyy-MM-dd'T'HH:mm:ss")
    publish_new(windows, "window_start", root, topic, key=start, bootstrap_servers=bootstrap_servers)


def tumbling_spend(
    records: DataFrame,
    slots: Sequence[Slot],
    folder: str,
    checkpoint: str,
    width: str = "2 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Slot spend per tumbling window of arrival time, as partial sums of each micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = slot_sums(batch, [F.window("arrived_at", width).alias("window")], slots)
        kept = rows.select(F.col("window.start").alias("window_start"), "slot", "dimension", "member", "total_amount")
        parts.write_part(kept, folder, epoch, sums_of("total_amount"))

    return sinks.start(records, handle, checkpoint, trigger=trigger)


def window_unique_users(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    width: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rows and a mergeable sketch of the users per arrival window and micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = batch.groupBy(F.window("arrived_at", width).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
        parts.write_part(seen, folder, epoch, merged_users)

    return sinks.start(records, handle, checkpoint, trigger=trigger)


def merged_users(stored: DataFrame) -> DataFrame:
    """Rows and users of each window, from the partial results that ``window_unique_users`` keeps."""
    return stored.groupBy("window_start").agg(F.sum("rows").alias("rows"), F.hll_union_agg("users").alias("users"))


def batch_totals_so_far(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rows and amount of every batch id in each micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        totals = batch.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("total_rows"), sum_money(F.col("amount")).alias("total_amount"))
        parts.write_part(totals, folder, epoch, sums_of("total_rows", "total_amount"))

    return sinks.start(records, handle, checkpoint, trigger=trigger)


def recent_window(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    n: int = 1000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the newest ``n`` rows by arrival as batches stream in.

    Each micro-batch merges its rows with the previous window (a top-k,
    so at most ``n`` rows per task move) and stores the result under its
    own id; the newest version is the window to report on.
    """
    spark = records.sparkSession
    columns = records.columns

    def handle(batch: DataFrame, epoch: int) -> None:
        merged = batch.select(*columns)
        if epoch > 0 and path_exists(spark, sinks.epoch_path(folder, epoch - 1)):
            merged = merged.unionByName(spark.read.parquet(sinks.epoch_path(folder, epoch - 1)))
        top = merged.orderBy(*rep.newest_first()).limit(n)
        sinks.write_epoch(top, folder, epoch)

    return sinks.start(records, handle, checkpoint, trigger=trigger)


TOPIC_HEALTH = ("topic string, hour timestamp, messages bigint, bad_messages bigint, records bigint, no_amount bigint, "
                "total_amount decimal(28,2)")


def topic_health(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Messages, unreadable ones, records, missing amounts and spend per topic and hour, as partial sums."""

    def handle(batch: DataFrame, epoch: int) -> None:
        amounts = F.transform(F.when(F.col("_kind") == "records", F.col("_elements")), msg.amount)
        read = msg.parsed(spread(batch)).select(
            "topic", utc_hour(F.col("timestamp")).alias("hour"), (F.col("_kind") != "records").alias("bad"), amounts.alias("amounts"))
        # A message's records are added up before messages are, so no record becomes a row.
        known = F.filter("amounts", lambda amount: amount.isNotNull())
        own = read.select("topic", "hour", "bad", F.coalesce(F.size("amounts"), F.lit(0)).alias("records"),
                          F.coalesce(F.size(known), F.lit(0)).alias("known"),
                          F.aggregate(known, F.lit(0).cast(TOTAL), lambda total, amount: (total + amount).cast(TOTAL)).alias("total"))
        found = own.groupBy("topic", "hour").agg(
            F.count("*").alias("messages"), F.count_if("bad").alias("bad_messages"),
            F.sum(F.greatest("records", F.lit(0))).alias("records"),
            F.sum(F.greatest("records", F.lit(0)) - F.greatest("known", F.lit(0))).alias("no_amount"),
            F.sum(F.when(F.col("known") > 0, F.col("total"))).cast(TOTAL).alias("total_amount"))
        parts.write_part(found, folder, epoch, TOPIC_SUMS)

    return sinks.start(messages, handle, checkpoint, trigger=trigger)


TOPIC_SUMS = sums_of("messages", "bad_messages", "records", "no_amount", "total_amount")


def finished_windows(
    records: DataFrame,
    slots: Sequence[Slot],
    root: str,
    checkpoint: str,
    width_seconds: int = 2,
    delay_seconds: int = 60,
    topic: str = "shop.spend",
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish the vector of each window of event time once, as soon as it is finished.

    A window takes rows that arrive up to ``delay_seconds`` after its end, and is
    finished once a row has arrived after that.  ``records`` come in order of
    arrival.  Later rows, and those without a time, go to ``{root}/late``; they
    never change what was published.  Open windows are kept from one micro-batch
    to the next under ``{root}/open``.  ``{root}/published`` lists what was sent: it
    stands for the topic if there are no ``bootstrap_servers``.  In Kafka a
    micro-batch that is run again after a crash sends its messages again, with the
    same keys and values.
    """
    spark = records.sparkSession
    width, delay = width_seconds * 1_000_000, delay_seconds * 1_000_000
    open_schema = "window_start timestamp, rows bigint, vector array<decimal(28,2)>, newest bigint"

    def handle(batch: DataFrame, epoch: int) -> None:
        before = spark.createDataFrame([], open_schema)
        if epoch:
            before = spark.read.schema(open_schema).parquet(f"{root}/open/slot={(epoch - 1) % 2}")
        reached = before.agg(F.max("newest")).first()[0]
        newest = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        newest = max((at for at in (reached, newest) if at is not None), default=0)
        start = F.floor(F.unix_micros("ts") / F.lit(width)) * width
        closes = start + width + delay
        in_time = F.unix_micros("arrived_at") <= closes
        if reached is not None:
            in_time &= closes >= reached  # else it is published already
        marked = batch.withColumns({"window_start": F.timestamp_micros(start), "_in_time": F.coalesce(in_time, F.lit(False))})
        parts.write_part(marked.where("not _in_time").select(batch.columns), f"{root}/late", epoch, lambda stored: stored)

        fresh = wide_spend(marked.where("_in_time"), ["window_start"], slots, extra=[F.count("*").alias("rows")])
        sums = F.array(*[F.sum(F.get("vector", F.lit(i))).cast(TOTAL) for i in range(len(slots))])
        windows = before.where("window_start is not null").select("window_start", "rows", "vector").unionByName(fresh).groupBy(
            "window_start").agg(F.sum("rows").alias("rows"), sums.alias("vector")).persist()
        try:
            finished = F.unix_micros("window_start") + width + delay < newest
            last = spark.range(1).select(F.lit(newest).alias("newest"))  # kept even if no window is open
            windows.where(~finished).unionByName(last, allowMissingColumns=True).write.mode("overwrite").parquet(
                f"{root}/open/slot={epoch % 2}")
            ready = windows.where(finished).select("window_start", "rows", F.to_json("vector").alias("value"))
            if bootstrap_servers:
                key = format_utc(F.col("window_start"), "yyyy-MM-dd'T'HH:mm:ss")
                publish(ready, topic, key=key, bootstrap_servers=bootstrap_servers)
            parts.write_part(ready, f"{root}/published", epoch, lambda stored: stored)
        finally:
            windows.unpersist()

    return sinks.start(records, handle, checkpoint, trigger=trigger)
