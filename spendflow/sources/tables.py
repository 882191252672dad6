"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "txn_records",
    "txn_messages",
    "vector_messages",
    "archive_files",
    "city_coords",
    "slot_layouts",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    The scan is lazy: only the columns and rows a job uses are read, since
    Catalyst prunes the ``ReadSchema`` and pushes filters into Parquet.
    """
    return spark.read.parquet(table_path(base_dir, name))


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_records")


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "txn_messages"))


def vector_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_messages")


def archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "archive_files"))


def city_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_coords")


def slot_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "slot_layouts")


TEXT_PER_TASK = 16 << 20
"""Bytes of message text that one task parses and keeps."""


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """How many tasks to deal ``df`` to, by its number of rows; at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def spread(df: DataFrame, text: str | int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    Parsing JSON messages is heavy per row; a small table stored as one
    row group would otherwise be parsed by a single task.  Large inputs
    (many files or row groups) are returned untouched, so this never adds
    a shuffle where the scan is already parallel.

    Where the parsed messages are kept for several uses, ``text`` names their
    column: its size is summed up first, and each partition gets a bounded share.
    If the size is known, ``text`` is the number of bytes.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if text is not None:
        size = text if isinstance(text, int) else df.agg(F.sum(F.octet_length(text))).first()[0] or 0
        tasks = max(tasks, -(-size // TEXT_PER_TASK))
    if df.rdd.getNumPartitions() >= tasks:
        return df
    return df.repartition(tasks)
