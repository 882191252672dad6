"""Jobs: streaming queries run over the tables as streams.

Each job starts its stream with a fresh checkpoint under the checkpoint
root, processes everything available, and returns the stream's final
result as a batch DataFrame.  Pass ``root`` (and keep it) to resume an
earlier run from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators import report as rep
from spendflow.operators.layouts import read_layout
from spendflow.schema import TOTAL
from spendflow.session import path_exists, run_folder
from spendflow.sources.tables import slot_layouts
from spendflow.streaming import jobs, sinks
from spendflow.streaming.parts import read_parts
from spendflow.streaming.sources import stream_table, stream_topic

FULL_TOPIC = "shop.txn"
LEGACY_TOPIC = "shop.txn.legacy"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versions(spark: SparkSession, folder: str, empty_schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], empty_schema + ", epoch int")
    return spark.read.parquet(folder)


def _messages(spark: SparkSession, base_dir: str, topic: str, max_files: int | None,
              bootstrap_servers: str | None = None) -> DataFrame:
    """The raw topic as a stream: from Kafka when servers are given, else the messages table."""
    if bootstrap_servers:
        return stream_topic(spark, bootstrap_servers, topic)
    return stream_table(spark, base_dir, "txn_messages", max_files).where(F.col("topic") == topic)


INGEST_SCHEMA = "topic string, partition int, offset bigint, slot int, dimension string, member string, total_amount decimal(28,2)"


def stream_spend_ingest(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files: int | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Stream the full-shape topic: archive, decode, 20-slot vector per message."""
    root = root or run_folder(spark, "ingest")
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    messages = _messages(spark, base_dir, FULL_TOPIC, max_files, bootstrap_servers)
    _await(jobs.ingest(messages, slots, root, f"{root}/_checkpoint"))
    return _versions(spark, f"{root}/processed", INGEST_SCHEMA).drop(sinks.EPOCH)


def topic_spend_relay(spark: SparkSession, base_dir: str, root: str | None = None,
                      max_files: int | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Stream legacy messages; 16-slot vector per 2-second window, published as JSON.

    With ``bootstrap_servers`` both the input and the result topic are Kafka.
    """
    root = root or run_folder(spark, "relay")
    slots = read_layout(slot_layouts(spark, base_dir), "compact16")
    messages = _messages(spark, base_dir, LEGACY_TOPIC, max_files, bootstrap_servers)
    _await(jobs.relay(messages, slots, root, f"{root}/_checkpoint"))
    windows = jobs.window_vectors(read_parts(
        spark, f"{root}/windows", f"{root}/_checkpoint", "start timestamp, end timestamp, slot int, total_amount decimal(28,2)"))
    jobs.publish_windows(windows, root, bootstrap_servers=bootstrap_servers)
    return windows


def stream_message_spend(spark: SparkSession, base_dir: str, topic: str = LEGACY_TOPIC,
                         root: str | None = None, max_files: int | None = None,
                         bootstrap_servers: str | None = None, payload: str = "records") -> DataFrame:
    """One tick per message of ``topic`` as it arrives.

    ``payload="records"`` (default) aggregates each raw batch into the
    16-slot vector; ``payload="vectors"`` reads ready-made result vectors
    (the result-topic table, or ``topic`` on Kafka) and names their 16 or 20
    slots through the matching layout.
    """
    root = root or run_folder(spark, "message-spend")
    layouts = slot_layouts(spark, base_dir)
    if payload == "vectors":
        by_width = {16: read_layout(layouts, "compact16"), 20: read_layout(layouts, "full20")}
        if bootstrap_servers:
            vectors = stream_topic(spark, bootstrap_servers, topic).select("partition", "offset", "timestamp", "value")
        else:
            vectors = stream_table(spark, base_dir, "vector_messages", max_files)
        _await(jobs.vector_ticks(vectors, by_width, root, f"{root}/_checkpoint"))
    elif payload == "records":
        slots = read_layout(layouts, "compact16")
        messages = _messages(spark, base_dir, topic, max_files, bootstrap_servers)
        _await(jobs.per_message_spend(messages, slots, root, f"{root}/_checkpoint"))
    else:
        raise ValueError(f"payload must be 'records' or 'vectors', not {payload!r}")
    schema = "partition int, offset bigint, slot int, member string, total_amount decimal(28,2)"
    return _versions(spark, f"{root}/ticks", schema).drop(sinks.EPOCH)


def stream_tumbling_spend(spark: SparkSession, base_dir: str, width: str = "2 seconds",
                          root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the flat table; 20-slot spend per tumbling arrival window."""
    root = root or run_folder(spark, "tumbling")
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    records = stream_table(spark, base_dir, "txn_records", max_files)
    _await(jobs.tumbling_spend(records, slots, f"{root}/windows", f"{root}/_checkpoint", width=width))
    schema = "window_start timestamp, slot int, dimension string, member string, total_amount decimal(28,2)"
    return jobs.sums_of("total_amount")(read_parts(spark, f"{root}/windows", f"{root}/_checkpoint", schema))


def stream_window_unique_users(spark: SparkSession, base_dir: str, root: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Stream the flat table; exact rows and estimated distinct users per arrival hour."""
    root = root or run_folder(spark, "unique-users")
    records = stream_table(spark, base_dir, "txn_records", max_files)
    _await(jobs.window_unique_users(records, f"{root}/windows", f"{root}/_checkpoint"))
    merged = jobs.merged_users(read_parts(
        spark, f"{root}/windows", f"{root}/_checkpoint", "window_start timestamp, rows bigint, users binary"))
    return merged.withColumn("users", F.least(F.hll_sketch_estimate("users"), "rows"))


def stream_running_totals(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Stream the flat table; total rows, amount and distinct batches so far."""
    root = root or run_folder(spark, "running-totals")
    records = stream_table(spark, base_dir, "txn_records", max_files)
    _await(jobs.batch_totals_so_far(records, f"{root}/totals", f"{root}/_checkpoint"))
    totals = read_parts(spark, f"{root}/totals", f"{root}/_checkpoint",
                        "batch_id bigint, total_rows bigint, total_amount decimal(28,2)")
    return totals.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        F.count_distinct("batch_id").alias("total_batches"),
    )


def stream_recent_report(spark: SparkSession, base_dir: str, n: int = 1000, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream the flat table; keep the newest ``n`` rows and report on them."""
    root = root or run_folder(spark, "recent")
    records = stream_table(spark, base_dir, "txn_records", max_files)
    _await(jobs.recent_window(records, f"{root}/window", f"{root}/_checkpoint", n=n))
    window = sinks.read_newest(spark, f"{root}/window")
    if window is None:
        window = spark.createDataFrame([], records.schema)
    return rep.report(window).select(*rep.REPORT_COLUMNS)


def stream_topic_health(spark: SparkSession, base_dir: str, root: str | None = None, max_files: int = 1,
                        bootstrap_servers: str | None = None, max_offsets: int = 1_000_000) -> DataFrame:
    """Messages, unreadable ones, records, missing amounts, spend and record rate per topic and hour.

    A backlog is read in portions of ``max_files`` files, or of ``max_offsets``
    messages from Kafka, until none is left.
    """
    root = root or run_folder(spark, "topic-health")
    if bootstrap_servers:
        messages = stream_topic(spark, bootstrap_servers, f"{FULL_TOPIC},{LEGACY_TOPIC},{FULL_TOPIC}.demo", max_offsets=max_offsets)
    else:
        messages = stream_table(spark, base_dir, "txn_messages", max_files)
    _await(jobs.topic_health(messages, f"{root}/hours", f"{root}/_checkpoint"))
    hours = jobs.TOPIC_SUMS(read_parts(spark, f"{root}/hours", f"{root}/_checkpoint", jobs.TOPIC_HEALTH))
    return hours.withColumn("records_per_second", F.col("records") / 3600)


def publish_finished_windows(spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None,
                             width_seconds: int = 2, delay_seconds: int = 60,
                             bootstrap_servers: str | None = None) -> DataFrame:
    """Every finished window's vector, published while the stream of the flat table still runs."""
    root = root or run_folder(spark, "finished-windows")
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    records = stream_table(spark, base_dir, "txn_records", max_files)
    _await(jobs.finished_windows(records, slots, root, f"{root}/_checkpoint", width_seconds, delay_seconds,
                                 bootstrap_servers=bootstrap_servers))
    return read_parts(spark, f"{root}/published", f"{root}/_checkpoint", "window_start timestamp, rows bigint, value string")
