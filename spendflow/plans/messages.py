"""Jobs: raw transaction messages and result-topic vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions import vectors as vec
from spendflow.functions.times import format_utc
from spendflow.operators import spend
from spendflow.operators.layouts import read_layout
from spendflow.operators.ordering import materialize, with_positions
from spendflow.session import path_exists, run_folder
from spendflow.sources import messages as msg
from spendflow.sources.tables import messages, slot_layouts, transactions, vector_messages
from spendflow.sources.topics import publish, publish_new

TRANSACTION_TOPIC = "shop.txn"
RESULT_TOPIC = "shop.spend"
HISTORY_COLUMNS = [
    "user_id", "gender", "age_group", "city", "device", "goods_type", "amount", "payment", "action", "ts",
]


def decode_batches(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every record of every readable raw message, in the canonical schema.

    Messages that are not a batch go, with their topic, partition, offset
    and reason, to ``quarantine_dir`` as Parquet (a new folder under the
    checkpoint root by default).
    """
    raw = messages(spark, base_dir)
    msg.bad_messages(raw).write.mode("overwrite").parquet(quarantine_dir or run_folder(spark, "message-quarantine"))
    return msg.decode_batches(raw)


def conform_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three record shapes of the raw topic bound to one schema by key name."""
    return msg.decode_batches(messages(spark, base_dir))


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw messages that are not a batch of records, with reason."""
    return msg.bad_messages(messages(spark, base_dir))


def project_spend_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four spend dimensions and numeric amount of each decoded record."""
    return msg.project_spend_fields(msg.decode_batches(messages(spark, base_dir)))


def encode_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch of the flat table packed into one JSON-array message."""
    return msg.encode_batches(transactions(spark, base_dir))


def publish_transactions(spark: SparkSession, base_dir: str, root: str | None = None,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each batch of the flat table to the transaction topic, once per ``root``."""
    return publish_new(transactions(spark, base_dir), "batch_id", root or run_folder(spark, "publish"), TRANSACTION_TOPIC,
                       bootstrap_servers=bootstrap_servers, encode=msg.encode_batches)


def append_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Append newly decoded topic records to the transaction history table.

    The history table (Parquet at ``history_dir``, a new folder under the
    checkpoint root by default) starts as a copy of the flat table.  Each call
    adds the records of the messages behind the last offsets it has read, as a
    numbered load; earlier files stay as they are, and a load that was cut short
    is replaced by the next call.  The whole table is read back.
    """
    target = history_dir or run_folder(spark, "history")
    progress = f"{target}/_offsets"
    raw, load = messages(spark, base_dir), 1
    if path_exists(spark, progress):
        read = spark.read.parquet(progress)
        load = read.agg(F.max("load")).first()[0] + 1
        last = read.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
        raw = raw.join(last, ["topic", "partition"], "left").where("last IS NULL OR offset > last").drop("last")
    else:
        table_rows = transactions(spark, base_dir).select(F.lit("table").alias("source"), *HISTORY_COLUMNS)
        table_rows.write.mode("overwrite").parquet(f"{target}/load=0")
    reached = raw.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).persist()
    if not reached.isEmpty():
        topic_rows = msg.decode_batches(raw).select(F.lit("topic").alias("source"), *HISTORY_COLUMNS)
        topic_rows.write.mode("overwrite").parquet(f"{target}/load={load}")
        reached.write.mode("overwrite").parquet(f"{progress}/load={load}")
    reached.unpersist()
    return spark.read.parquet(target).drop("load")


def decode_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elements of every all-numeric result message, positioned."""
    return vec.decode_vectors(vector_messages(spark, base_dir))


def coerce_slots(spark: SparkSession, base_dir: str, width: int = 20) -> DataFrame:
    """Slots 1..width of every result vector as numbers (0 when unreadable)."""
    return vec.coerce_slots(vector_messages(spark, base_dir), width)


READABLE = "coalesce(slots in (16, 20), false)"
"""Result messages of one of the two known lengths."""


def result_tick_feed(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Each readable result vector as a numbered, clock-labelled tick.

    Unreadable messages (partition, offset, value) are written as Parquet
    to ``quarantine_dir`` (a new folder under the checkpoint root by default).
    """
    parsed = vec.coerced_vectors(vector_messages(spark, base_dir), keep_unreadable=True)
    parsed = materialize(parsed.withColumn("value", F.when(~F.expr(READABLE), F.col("value"))))
    readable = parsed.where(READABLE)
    parsed.where(~F.expr(READABLE)).select("partition", "offset", "value").write.mode("overwrite").parquet(quarantine_dir or run_folder(spark, "vector-quarantine"))
    ordered = with_positions(
        readable.select("timestamp", "partition", "offset", "slots", "vector"),
        [F.col("timestamp"), F.col("partition"), F.col("offset")],
        name="tick",
    )
    return ordered.select(
        "tick", format_utc(F.col("timestamp"), "HH:mm:ss").alias("label"), "slots", "vector"
    )


def dimension_panel(spark: SparkSession, base_dir: str, dimension: str = "city") -> DataFrame:
    """One dimension's named series out of each readable result vector.

    Slots are addressed through the layout matching the vector's length
    (20: full20, 16: compact16), never by position guesses.
    """
    layouts = slot_layouts(spark, base_dir)
    panels = {}
    for name, width in (("full20", 20), ("compact16", 16)):
        chosen = [s for s in read_layout(layouts, name) if s.dimension == dimension]
        panels[width] = F.array(
            *[F.struct(F.lit(s.slot).alias("slot"), F.lit(s.member).alias("member")) for s in chosen]
        )
    readable = vec.coerced_vectors(vector_messages(spark, base_dir)).where(READABLE)
    panel = F.when(F.col("slots") == 20, panels[20]).otherwise(panels[16])
    return readable.select("partition", "offset", "timestamp", "vector", F.explode(panel).alias("_p")).select(
        "partition",
        "offset",
        "timestamp",
        F.col("_p.member").alias("member"),
        F.element_at("vector", F.col("_p.slot")).alias("value"),
    )


def encode_vectors(spark: SparkSession, base_dir: str, topic_folder: str | None = None,
                   bootstrap_servers: str | None = None) -> DataFrame:
    """Each batch's 20-slot vector as a JSON array, published to the result topic."""
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    wide = spend.wide_spend(transactions(spark, base_dir), ["batch_id"], slots)
    encoded = materialize(wide.select("batch_id", vec.encode_vector(F.col("vector")).alias("value")))
    publish(
        encoded,
        RESULT_TOPIC,
        key=F.col("batch_id").cast("string"),
        folder=None if bootstrap_servers else (topic_folder or run_folder(spark, "topics")),
        bootstrap_servers=bootstrap_servers,
    )
    return encoded
