"""Publishing to message topics.

With ``bootstrap_servers`` a DataFrame of ``key``/``value`` rows goes to
Kafka through Spark's Kafka sink (the ``spark-sql-kafka`` package must be
on the classpath).  Without one, the topic is a folder of gzipped JSON-lines files
with the same ``key``/``value`` columns -- handy for tests and for
deployments that land topics on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.session import path_exists


def publish(
    df: DataFrame,
    topic: str,
    value: Column | str = "value",
    key: Column | str | None = None,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    part: int | None = None,
) -> None:
    """Append the rows of ``df`` to ``topic`` as (key, value) messages.

    In a folder topic, a numbered ``part`` replaces an earlier attempt of the
    same number.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    out = df.select(key_col.cast("string").alias("key"), value_col.cast("string").alias("value"))
    if bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not folder:
        raise ValueError("either bootstrap_servers or folder is required")
    target = f"{folder.rstrip('/')}/{topic}"
    if part is None:
        out.write.mode("append").json(target, compression="gzip")
    else:
        out.write.mode("overwrite").json(f"{target}/part={part}", compression="gzip")


def publish_new(
    df: DataFrame,
    id_column: str,
    root: str,
    topic: str,
    key: Column | None = None,
    bootstrap_servers: str | None = None,
    encode: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Publish the rows whose id no earlier call with the same ``root`` has sent.

    ``encode`` makes messages, with the same ids, out of the rows of ``df``.  Rows of
    ids sent earlier are left out before it, so only new messages are made for sending.

    What is about to be sent is written down first, under the number of the
    sending; in a folder topic (``root``/topics) a sending that was cut short is
    replaced by the next call.  With Kafka its messages may arrive twice.

    Returns the messages of all rows of ``df``.  Those sent now are read from what
    was written down, not computed again.
    """
    spark = df.sparkSession
    log, done, number, earlier = f"{root}/sendings", f"{root}/sent", 0, None
    if path_exists(spark, done):
        sent = spark.read.parquet(done)
        number = sent.agg(F.max("sending")).first()[0] + 1
        sent = sent.where(F.col("sending") < number).select(id_column)
        earlier = encode(df.join(sent, id_column, "left_semi"))
        df = df.join(sent, id_column, "left_anti")
    df = encode(df)
    df.write.mode("overwrite").parquet(f"{log}/sending={number}")
    sending = spark.read.schema(df.schema).parquet(f"{log}/sending={number}")
    if sending.isEmpty():
        return df if earlier is None else earlier
    publish(
        sending,
        topic,
        key=key,
        folder=None if bootstrap_servers else f"{root}/topics",
        bootstrap_servers=bootstrap_servers,
        part=number,
    )
    sending.select(id_column).write.mode("overwrite").parquet(f"{done}/sending={number}")
    return sending if earlier is None else earlier.unionByName(sending)


def read_topic_folder(spark, folder: str, topic: str) -> DataFrame:
    """Read back a folder-backed topic as (key, value) rows."""
    return spark.read.schema("key string, value string").json(f"{folder.rstrip('/')}/{topic}")
