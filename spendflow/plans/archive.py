"""Jobs: the file archive, storage statistics and stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents
from spendflow.functions.times import format_utc, utc_date
from spendflow.operators import report as rep
from spendflow.operators.layouts import read_layout
from spendflow.operators.ordering import with_positions
from spendflow.operators.spend import wide_spend
from spendflow.schema import MONEY, TOTAL
from spendflow.session import run_folder
from spendflow.sources import archive as arc
from spendflow.sources.tables import archive_files, slot_layouts, transactions
from spendflow.sources.topics import publish

TRANSACTION_TOPIC = "shop.txn"
ZONE_LABELS = (("raw_data", "raw"), ("processed", "processed"), ("analytics", "analytics"), ("warehouse", "warehouse"))
"""Zones reported by the status row, with their column-name prefixes."""


def archive_raw(spark: SparkSession, base_dir: str, archive_root: str | None = None) -> DataFrame:
    """Write every batch to the raw zone by arrival date; describe what was written."""
    root = archive_root or run_folder(spark, "archive")
    arc.write_raw(transactions(spark, base_dir), root)
    written = arc.read_raw(spark, root)
    return written.groupBy("batch_id", F.col("arrival_date").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records")
    )


def archive_processed(spark: SparkSession, base_dir: str, archive_root: str | None = None) -> DataFrame:
    """Write per-batch 20-slot spend rows to the processed zone and read them back."""
    root = archive_root or run_folder(spark, "archive")
    slots = read_layout(slot_layouts(spark, base_dir), "full20")
    wide = wide_spend(transactions(spark, base_dir), ["batch_id"], slots, extra=[F.min("arrived_at").alias("arrived_at")])
    rows = F.array(
        *[
            F.struct(
                F.lit(s.slot).cast("int").alias("slot"),
                F.lit(s.dimension).alias("dimension"),
                F.lit(s.member).alias("member"),
                F.col("vector")[i].alias("total_amount"),
            )
            for i, s in enumerate(slots)
        ]
    )
    dated = wide.select("batch_id", utc_date(F.col("arrived_at")).alias("arrival_date"), F.inline(rows))
    arc.write_batches(dated, arc.zone_path(root, "processed"))
    return arc.read_processed(spark, root).select(
        "batch_id", "slot", "dimension", "member", F.col("total_amount").cast(TOTAL)
    )


def archive_scan_load(spark: SparkSession, base_dir: str, view: str = "transactions",
                      unreadable_dir: str | None = None) -> DataFrame:
    """Records of the readable raw-zone files, registered as ``view``.

    Unreadable raw files (path, length, modified_at) are written as Parquet
    to ``unreadable_dir`` (a new folder under the checkpoint root by default).
    """
    files = archive_files(spark, base_dir)
    arc.unreadable_raw_files(files).write.mode("overwrite").parquet(
        unreadable_dir or run_folder(spark, "unreadable-files")
    )
    loaded = arc.load_raw_files(files)
    loaded.createOrReplaceTempView(view)
    return loaded


def list_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone's data files in name order, with size and time."""
    files = arc.data_files(archive_files(spark, base_dir)).select("zone", "name", "path", "length", "modified_at")
    ranked = with_positions(files, [F.col("name"), F.col("path")], by=["zone"])
    return ranked.select("zone", "name", "length", "modified_at", "position")


def storage_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """File count and KB per zone (checkpoint excluded), zeros when empty."""
    return arc.storage_stats(archive_files(spark, base_dir))


def system_overview(spark: SparkSession, base_dir: str, history: int = 1000) -> DataFrame:
    """One status row: recent-history overview, history size and storage per zone.

    The newest ``history`` rows (a top-k) and the archive listing are
    unioned and reduced by a single global aggregate.
    """
    recent = rep.recent_records(transactions(spark, base_dir), history).select(
        F.lit(True).alias("_txn"), "amount", "user_id", "city",
        F.lit(None).cast("string").alias("zone"), F.lit(None).cast("long").alias("length"),
    )
    files = arc.data_files(archive_files(spark, base_dir)).select(
        F.lit(False).alias("_txn"), F.lit(None).cast(MONEY).alias("amount"),
        F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("city"),
        "zone", "length",
    )
    txn = F.col("_txn")
    total = from_cents(F.sum(F.when(txn, cents(F.col("amount")))))
    zone_cols = []
    for zone, label in ZONE_LABELS:
        in_zone = F.col("zone") == zone
        zone_bytes = F.coalesce(F.sum(F.when(in_zone, F.col("length"))), F.lit(0))
        zone_cols.append(F.count(F.when(in_zone, 1)).alias(f"{label}_files"))
        zone_cols.append(arc.size_kb(zone_bytes).alias(f"{label}_kb"))
    return recent.unionByName(files).agg(
        F.count(F.when(txn, 1)).alias("history_rows"),
        F.count(F.when(txn, 1)).alias("total_count"),
        total.alias("total_amount"),
        rep.rounded_mean(total, F.count(F.when(txn, F.col("amount")))).alias("avg_amount"),
        F.count_distinct(F.when(txn, F.col("user_id"))).alias("unique_users"),
        F.count_distinct(F.when(txn, F.col("city"))).alias("active_cities"),
        *zone_cols,
    )


def report_document(report: DataFrame) -> DataFrame:
    """A long-form report folded into one JSON-ready document row.

    ``sections`` maps each breakdown to its rows, ``overview`` holds the
    totals and ``_timestamp`` the time of writing.  The report covers at
    most the recent-history window, so the document stays small.
    """
    row = F.struct("member", "total_amount", "avg_amount", "count")
    sections = (
        report.where(F.col("section") != "overview")
        .groupBy("section")
        .agg(F.collect_list(row).alias("rows"))
        .select(F.struct("section", "rows").alias("_entry"), F.lit(None).alias("overview"))
    )
    overview = report.where(F.col("section") == "overview").select(
        F.lit(None).alias("_entry"),
        F.struct(
            F.col("count").alias("total_count"), "total_amount", "avg_amount",
            F.col("users").alias("unique_users"), F.col("cities").alias("active_cities"),
        ).alias("overview"),
    )
    return sections.unionByName(overview, allowMissingColumns=True).agg(
        F.map_from_entries(F.collect_list("_entry")).alias("sections"),
        F.first("overview", ignorenulls=True).alias("overview"),
        format_utc(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("_timestamp"),
    )


def recent_analytics_report(spark: SparkSession, base_dir: str, archive_root: str | None = None,
                            history: int = 1000) -> DataFrame:
    """The report over the newest ``history`` rows, appended stamped to the analytics zone."""
    recent = rep.recent_records(transactions(spark, base_dir), history)
    report = rep.report(recent).select(*rep.REPORT_COLUMNS)
    arc.write_report(report_document(report), archive_root or run_folder(spark, "archive"))
    return report


def replay_archive_to_topic(spark: SparkSession, base_dir: str, topic_folder: str | None = None,
                            bootstrap_servers: str | None = None) -> DataFrame:
    """Republish readable raw files, oldest first, as one-line JSON messages.

    Positions are computed on (path, modified_at) alone and the compact
    values joined back by path, so file contents are never copied into the
    checkpoint folder.
    """
    compact = arc.compact_raw_files(archive_files(spark, base_dir))
    positions = with_positions(compact.select("path", "modified_at"), [F.col("modified_at"), F.col("path")])
    ordered = positions.join(compact.select("path", "value"), "path").select("path", "position", "value")
    publish(
        ordered.orderBy("position"),
        TRANSACTION_TOPIC,
        folder=None if bootstrap_servers else (topic_folder or run_folder(spark, "topics")),
        bootstrap_servers=bootstrap_servers,
    )
    return ordered


def stored_reports(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The analytics zone's reports as one table; paths of unreadable ones go to ``quarantine_dir``."""
    rows = arc.stored_reports(archive_files(spark, base_dir))
    rows.where("section IS NULL").select("path").write.mode("overwrite").parquet(
        quarantine_dir or run_folder(spark, "report-quarantine"))
    return rows.where("section IS NOT NULL")


def compact_archive(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the raw archive's one-batch files into few large ones per day; list unreadable ones with their path."""
    root = root or run_folder(spark, "compacted")
    files = archive_files(spark, base_dir)
    arc.unreadable_raw_files(files).write.mode("overwrite").parquet(f"{root}/unreadable")
    return arc.compact_raw_zone(files, root)


def erase_shopper(spark: SparkSession, base_dir: str, user_id: str | None = None, root: str | None = None) -> DataFrame:
    """Write the archive without one shopper's records (by default the one with the most); list the changed files."""
    return arc.erase_shopper(archive_files(spark, base_dir), root or run_folder(spark, "erased"), user_id)
