"""Streaming readers for topics and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as a stream of its (new) Parquet files.

    The path is given as a one-name glob so the source resolves both a
    single-file table and a folder of files; the schema comes from the
    table itself, as a file stream requires.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics (names joined by commas); rows are (topic, partition, offset, timestamp, value).

    A micro-batch takes up to ``max_offsets`` messages, else all there are.  Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = spark.readStream.format("kafka")
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    raw = (
        reader
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr("topic", "partition", "offset", "timestamp", "CAST(value AS STRING) AS value")
