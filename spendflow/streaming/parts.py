"""Partial results of a stream in a small number of folders, however long it runs.

Every micro-batch writes a part.  Whenever a group of parts is complete they are
merged into one part of the next level, and groups of these again, like the digits
of a counter.  Which parts count follows from the number of micro-batches alone,
as the stream's checkpoint records it; so the checkpoint's commit of a micro-batch
is the moment at which a merged part takes the place of its sources.  A part is
written into a folder that nobody counts at that time, whose old content was
merged long before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

GROUP = 16
"""Parts that are merged into one of the next level."""


def part_path(folder: str, level: int, number: int) -> str:
    """Where a part lies; a folder is used again after two groups, so readers have a group's time to finish."""
    return f"{folder}/level={level}/slot={number % (2 * GROUP)}"


def counting_parts(folder: str, batches: int) -> list[str]:
    """The parts that together hold the first ``batches`` micro-batches."""
    paths, level, merged = [], 0, batches
    while merged:
        paths += [part_path(folder, level, number) for number in range(merged // GROUP * GROUP, merged)]
        merged //= GROUP
        level += 1
    return paths


def write_part(df: DataFrame, folder: str, epoch: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the part of micro-batch ``epoch``, and merge the groups that it completes.

    Running a micro-batch again replaces what its first run wrote.
    """
    df.write.mode("overwrite").parquet(part_path(folder, 0, epoch))
    level, done = 0, epoch + 1
    while done % GROUP == 0:
        group = [part_path(folder, level, number) for number in range(done - GROUP, done)]
        level, done = level + 1, done // GROUP
        merge(df.sparkSession.read.schema(df.schema).parquet(*group)).write.mode("overwrite").parquet(
            part_path(folder, level, done - 1))


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches a stream has finished, by the commits in its checkpoint."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return 1 + max((int(name) for name in names if name.isdigit()), default=-1)


def read_parts(spark: SparkSession, folder: str, checkpoint: str, schema: str) -> DataFrame:
    """All parts of the finished micro-batches; results that belong together may still lie in several of them."""
    paths = counting_parts(folder, committed_batches(spark, checkpoint))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
