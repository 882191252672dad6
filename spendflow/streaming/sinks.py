"""Replay-safe micro-batch outputs.

``foreachBatch`` may run a micro-batch again after a failure.  Every
output here is written under a folder named by the micro-batch id with
overwrite semantics, so a replay replaces its own earlier attempt and
nothing is counted twice; the stream's checkpoint records which
micro-batches are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def epoch_path(folder: str, epoch: int) -> str:
    return f"{folder.rstrip('/')}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(epoch_path(folder, epoch))


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handler`` (a foreachBatch function) with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes what is available now and stops.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def newest_epoch(spark: SparkSession, folder: str) -> int | None:
    """The highest micro-batch id stored under ``folder`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{EPOCH}=") and name[len(EPOCH) + 1:].isdigit():
            epochs.append(int(name[len(EPOCH) + 1:]))
    return max(epochs) if epochs else None


def read_newest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows stored by the newest micro-batch, reading only its folder."""
    epoch = newest_epoch(spark, folder)
    return None if epoch is None else spark.read.parquet(epoch_path(folder, epoch))
