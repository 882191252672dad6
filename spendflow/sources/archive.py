"""The zoned file archive: raw batches, processed spend, analytics reports.

An archive root holds one folder per zone -- ``raw_data``, ``processed``,
``warehouse``, ``analytics`` and ``checkpoint``.  Spark's writers fill the
zones as Parquet partitioned by arrival date (so date filters prune whole
folders) and a binary-file listing describes them.  Writes are idempotent
per batch (``write_batches``): writing a batch again replaces its earlier
rows, other batches are kept, and a retried task never duplicates rows.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.json import whole_document
from spendflow.functions.rows import keep_if
from spendflow.functions.times import parse_utc, utc_date
from spendflow.session import path_exists
from spendflow.functions.vectors import is_number
from spendflow.sources.messages import is_object
from spendflow.schema import MONEY, RECORD_FIELDS

ZONES = ("raw_data", "processed", "warehouse", "analytics", "checkpoint")
STAT_ZONES = ("raw_data", "processed", "warehouse", "analytics")
"""Zones whose size is reported; checkpoint data is bookkeeping."""

RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BETWEEN_ITEMS = re.compile(r"[\s,]*")
ITEM = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)


def zone_path(root: str, zone: str) -> str:
    return f"{root.rstrip('/')}/{zone}"


def write_batches(df: DataFrame, path: str, key: str = "batch_id", day: str = "arrival_date") -> None:
    """Write rows of whole batches, named by ``key``, into a zone partitioned by their ``day``.

    Idempotent per batch: the days being written are read back (partition
    pruning keeps it to those days), rows of the incoming batches are dropped
    from them, and the days are rewritten with the incoming rows added.  Spark
    stages a dynamic partition overwrite and swaps the days in at commit, so
    readers never see a half-written day and a failed job changes nothing.
    Batches keep their day, so an earlier copy of a batch is always in a day
    being rewritten.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        days = [r[0] for r in df.select(day).distinct().collect()]
        earlier = spark.read.parquet(path).where(F.col(day).isin(days))
        kept = earlier.join(df.select(key).distinct(), key, "left_anti")
        df = kept.unionByName(df.select(*kept.columns))
    # Tasks of even size that each hold few days, so a day gets few files.
    (
        df.hint("rebalance", day).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(path)
    )


def write_raw(records: DataFrame, root: str) -> None:
    """Archive transaction rows to the raw zone, partitioned by arrival date."""
    write_batches(records.withColumn("arrival_date", utc_date(F.col("arrived_at"))), zone_path(root, "raw_data"))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(zone_path(root, "raw_data"))


def write_processed(spend_rows: DataFrame, arrivals: DataFrame, root: str) -> None:
    """Archive per-batch spend rows to the processed zone by the batch's arrival date.

    ``arrivals`` maps each batch_id to its arrived_at.
    """
    dated = spend_rows.join(arrivals.select("batch_id", utc_date(F.col("arrived_at")).alias("arrival_date")), "batch_id")
    write_batches(dated, zone_path(root, "processed"))


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(zone_path(root, "processed"))


def write_report(report_doc: DataFrame, root: str) -> None:
    """Append one JSON report document per row to the analytics zone."""
    report_doc.coalesce(1).write.mode("append").json(zone_path(root, "analytics"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (path, modified_at, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def with_zone(files: DataFrame) -> DataFrame:
    """Add ``zone`` (folder directly above the file) and ``name`` (last path part)."""
    parts = F.split(F.col("path"), "/")
    return files.withColumn("zone", F.element_at(parts, -2)).withColumn("name", F.element_at(parts, -1))


def data_files(files: DataFrame) -> DataFrame:
    """Files that count: in a known zone, non-empty, not hidden ('_' or '.')."""
    named = with_zone(files)
    hidden = F.col("name").startswith("_") | F.col("name").startswith(".")
    return named.where(F.col("zone").isin(*ZONES) & (F.col("length") > 0) & ~hidden)


def size_kb(total_bytes: Column) -> Column:
    """Bytes as kilobytes, rounded half up to 2 decimals."""
    return F.round(total_bytes.cast("decimal(30,0)") / F.lit(1024), 2).cast("decimal(20,2)")


def storage_stats(files: DataFrame, zones=STAT_ZONES) -> DataFrame:
    """File count and size in KB per zone, zeros for an empty zone.

    One conditional aggregate over the listing gives every zone at once, so
    zones without files still appear.
    """
    counted = data_files(files)
    zone = F.col("zone")
    wide = counted.agg(
        *[F.count(F.when(zone == z, 1)).alias(f"files_{z}") for z in zones],
        *[F.coalesce(F.sum(F.when(zone == z, F.col("length"))), F.lit(0)).alias(f"bytes_{z}") for z in zones],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(z).alias("zone"),
                F.col(f"files_{z}").cast("long").alias("files"),
                size_kb(F.col(f"bytes_{z}")).alias("size_kb"),
            )
            for z in zones
        ]
    )
    return wide.select(F.inline(rows))


def _raw_field(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "string")


def is_raw_json() -> Column:
    """Whether a file, by its ``zone`` and ``name``, should hold a raw batch."""
    name = F.col("name")
    return (F.col("zone") == "raw_data") & name.endswith(".json") & ~name.startswith("_") & ~name.startswith(".")


def parsed_raw_files(files: DataFrame) -> DataFrame:
    """Raw-zone JSON files with ``_elements`` (null when unreadable)."""
    raw = with_zone(files).where(is_raw_json())
    doc = whole_document(files, F.col("content").cast("string"))
    elements = F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    all_objects = F.forall(F.col("_elements"), is_object)
    return (
        raw.withColumn("_doc", doc)
        .withColumn("_elements", elements)
        .withColumn("_readable", F.col("_elements").isNotNull() & all_objects)
    )


def load_raw_files(files: DataFrame) -> DataFrame:
    """Records of readable raw-zone files: path, seq and the reporting fields."""
    parsed = parsed_raw_files(files)
    exploded = parsed.select("path", F.posexplode(F.when(F.col("_readable"), F.col("_elements"))).alias("seq", "_e"))
    e = F.col("_e")
    amount = F.when(is_number(F.try_variant_get(e, "$.amount", "variant")), F.try_variant_get(e, "$.amount", "decimal(18,2)"))
    fields = [c for c in RECORD_FIELDS if c not in ("name", "phone")]
    return exploded.select(
        "path",
        F.col("seq").cast("long").alias("seq"),
        *[_raw_field(e, k).alias(k) for k in fields[:6]],
        amount.cast(MONEY).alias("amount"),
        *[_raw_field(e, k).alias(k) for k in fields[6:]],
        parse_utc(_raw_field(e, "timestamp"), RAW_TIME_FORMAT).alias("ts"),
    )


def unreadable_raw_files(files: DataFrame) -> DataFrame:
    """Raw-zone JSON files that are not a JSON array of objects."""
    parsed = parsed_raw_files(files)
    return parsed.select(keep_if(~F.col("_readable"), F.col("path"), F.col("length"), F.col("modified_at")))


def compact_raw_files(files: DataFrame) -> DataFrame:
    """Readable raw files re-serialised as one-line JSON arrays (``value``)."""
    parsed = parsed_raw_files(files)
    return parsed.select(
        keep_if(F.col("_readable"), F.col("path"), F.col("modified_at"), F.to_json(F.col("_doc")).alias("value"))
    )


def compact_raw_zone(files: DataFrame, root: str) -> DataFrame:
    """Rewrite the records of the readable raw files into few files per day, and describe what they hold.

    A file's day is the UTC date of its last change.  Records keep the path and
    place they had; the originals stay.  Files merged by an earlier call are left
    out, and a call that was cut short is made good by the next one, so merging
    again changes nothing.  Spark's advisory partition size sets the size of files.
    Returns ``day``, ``files``, ``records`` (read back) and ``source_bytes``.
    """
    spark, merged, records = files.sparkSession, f"{root}/merged", f"{root}/records"
    new = files
    if path_exists(spark, merged):
        new = files.join(spark.read.parquet(merged).select("path"), "path", "left_anti")
    parsed = parsed_raw_files(new).select(
        keep_if(F.col("_readable"), "path", "length", utc_date(F.col("modified_at")).alias("day")))
    if not parsed.isEmpty():
        days = new.select("path", utc_date(F.col("modified_at")).alias("day"))
        write_batches(load_raw_files(new).join(days, "path"), records, key="path", day="day")
        write_batches(parsed, merged, key="path", day="day")
    if not path_exists(spark, merged):
        return spark.createDataFrame([], "day date, files long, records long, source_bytes long")
    counts = spark.read.parquet(records).groupBy("day").agg(F.count("*").alias("records"))
    return spark.read.parquet(merged).groupBy("day").agg(
        F.count("*").alias("files"), F.sum("length").alias("source_bytes")
    ).join(counts, "day", "left").select("day", "files", F.coalesce("records", F.lit(0)).alias("records"), "source_bytes")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_items(document: bytes, gone: Iterable[int]) -> bytes:
    """A JSON array without the items at the places ``gone``; the others keep their bytes."""
    text, gone = document.decode("utf-8", "surrogateescape"), set(gone)
    at, place, kept = text.index("[") + 1, 0, []
    while text[at := BETWEEN_ITEMS.match(text, at).end()] != "]":
        _, end = ITEM.raw_decode(text, at)
        if place not in gone:
            kept.append(text[at:end])
        at, place = end, place + 1
    return ("[" + ",\n".join(kept) + "]").encode("utf-8", "surrogateescape")


def erase_shopper(files: DataFrame, root: str, user_id: str | None = None) -> DataFrame:
    """Write the archive without one shopper's records to ``root``/files; describe the files that held any.

    Ids compare without regard to ASCII case; by default the shopper with the most
    records goes.  Other records keep their bytes and order, other files all
    of theirs, and every file its time, which orders the archive.  A file left without
    records holds an empty array.  Raw files that cannot be read but name the
    shopper are listed in ``root``/unreadable, for somebody to look at.

    The new archive is complete once this returns; until then the old one is
    untouched.  Its owner deletes the old one, since this never deletes what it was given.
    Returns ``path``, ``removed`` and ``remaining`` records.
    """
    if user_id is None:
        ids = load_raw_files(files).select(ascii_lower(F.col("user_id")).alias("id")).where("id is not null")
        most = ids.groupBy("id").count().orderBy(F.desc("count"), "id").first()
        user_id = most.id if most else None
    wanted = ascii_lower(F.lit(user_id).cast("string"))
    cut = F.udf(lambda document, gone: document and without_items(document, gone), "binary", useArrow=True)
    parsed = parsed_raw_files(files)
    named = F.contains(ascii_lower(F.col("content").cast("string")), wanted)
    parsed.select(keep_if(~F.col("_readable") & named, F.col("path"))).write.parquet(f"{root}/unreadable")

    places = F.transform("_elements", lambda e, at: F.when(ascii_lower(_raw_field(e, "user_id")) == wanted, at))
    raw = parsed.select(
        "path", "modified_at", "content", F.when(F.col("_readable"), F.array_compact(places)).alias("_gone"),
        F.size("_elements").cast("long").alias("_records"))
    raw = raw.withColumn("removed", F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long"))
    raw = raw.withColumn("remaining", F.col("_records") - F.col("removed"))
    rewritten = raw.withColumn("content", F.coalesce(cut(F.when(F.col("removed") > 0, F.col("content")), "_gone"), "content"))
    others = with_zone(files).where(~is_raw_json()).select("path", "modified_at", "content")
    whole = rewritten.drop("_gone", "_records").unionByName(others, allowMissingColumns=True)
    whole.withColumn("length", F.octet_length("content").cast("long")).write.parquet(f"{root}/files")
    return files.sparkSession.read.parquet(f"{root}/files").where("removed > 0").select("path", "removed", "remaining")


FIGURES = ("total_amount", "avg_amount", "count")


def stored_reports(files: DataFrame) -> DataFrame:
    """Reports of the analytics zone as one row per section entry; null ``section`` marks an unreadable file.

    A report is one JSON object; its arrays of objects are sections, and its
    ``overview`` object is a section of one row.
    """
    kept = with_zone(files).where((F.col("zone") == "analytics") & F.col("name").endswith(".json"))
    parsed = kept.select("path", whole_document(files, F.col("content").cast("string")).alias("_doc"))
    keys = F.try_variant_get("_doc", "$", "map<string,variant>")
    stamp = parse_utc(F.try_variant_get("_doc", "$._timestamp", "string"), RAW_TIME_FORMAT)
    sections = parsed.select("path", stamp.alias("reported_at"), keys.isNull().alias("_unread"),
                             F.explode_outer(keys).alias("section", "_v"))
    entries = F.try_variant_get("_v", "$", "array<variant>")
    rows = F.when(F.col("section") == "overview", F.when(is_object(F.col("_v")), F.array("_v"))).when(
        F.forall(entries, is_object), entries)
    listed = F.when(F.col("_unread"), F.array(F.lit(None).cast("variant"))).otherwise(rows)
    e, whole = F.col("_e"), F.col("section") == "overview"
    own = F.map_values(F.map_filter(F.try_variant_get(e, "$", "map<string,string>"), lambda k, v: ~k.isin(*FIGURES)))
    count = F.when(whole, F.try_variant_get(e, "$.total_count", "bigint")).otherwise(F.try_variant_get(e, "$.count", "bigint"))
    return sections.select("path", "reported_at", "section", F.posexplode(listed).alias("_at", "_e")).select(
        "path", "reported_at", "section", (F.col("_at") + 1).cast("long").alias("position"),
        F.when(~whole, F.get(own, F.lit(0))).alias("member"),
        F.try_variant_get(e, "$.total_amount", "decimal(38,10)").cast("decimal(28,2)").alias("total_amount"),
        F.try_variant_get(e, "$.avg_amount", "double").alias("avg_amount"),
        count.alias("count"),
        F.when(whole, F.try_variant_get(e, "$.unique_users", "bigint")).alias("users"),
        F.when(whole, F.try_variant_get(e, "$.active_cities", "bigint")).alias("cities"),
    )
