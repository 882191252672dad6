"""Batches from two sources, and merged archive files.  All messages and files here are made up."""

import datetime as dt
import json
import os

import pytest

from spendflow.plans import archive, warehouse
from spendflow.sources import archive as arc
from spendflow.sources.tables import archive_files
from tests.compare import assert_matches_sql

DAY = dt.datetime(2026, 3, 2, 9)
RECORDS = [{"user_id": "u1", "city": "北京", "amount": 5.5, "timestamp": "2026-03-02 08:59:59"}, {"city": "上海", "amount": None}]


@pytest.fixture
def shop(spark, scratch):
    """Writes the two tables a load reads."""
    def write(messages, files):
        rows = [("shop.txn", 0, i, at, value) for i, (at, value) in enumerate(messages)]
        spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string").write.mode(
            "overwrite").parquet(f"{scratch}/txn_messages.parquet")
        rows = [(f"file:/a/raw_data/{name}.json", at, len(text), text.encode()) for name, at, text in files]
        spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary").write.mode(
            "overwrite").parquet(f"{scratch}/archive_files.parquet")
        return scratch
    return write


def totals(df):
    return {(str(r.day), r.city, str(r.total_amount), r["count"]) for r in df.collect()}


def test_a_batch_counts_once_however_it_is_spelled_or_delivered(spark, shop, scratch):
    spelled = json.dumps([dict(reversed(r.items())) for r in RECORDS], indent=2)
    clock = json.dumps([{"city": "广州", "amount": 1, "time": "10:00:00"}])
    base = shop([(DAY, json.dumps(RECORDS, ensure_ascii=False)), (DAY, "[]"), (DAY, "cut off ["),
                 (DAY + dt.timedelta(days=3), clock)],
                [("one", DAY, spelled), ("again", DAY, spelled), ("other", DAY, json.dumps(RECORDS[::-1])), ("bad", DAY, "{}")])
    root = os.path.join(scratch, "root")
    first = totals(warehouse.warehouse_load(spark, base, root))
    assert first == {("2026-03-02", "北京", "11.00", 2), ("None", "上海", "None", 2), ("2026-03-05", "广州", "1.00", 1)}
    assert totals(warehouse.warehouse_load(spark, base, root)) == first
    assert spark.read.parquet(f"{root}/unreadable/messages").count() == spark.read.parquet(f"{root}/unreadable/files").count() == 1
    # A copy that was delivered earlier sets the day of records that name only the time.
    base = shop([(DAY + dt.timedelta(days=1), clock)], [("more", DAY, json.dumps(RECORDS[:1]))])
    assert totals(warehouse.warehouse_load(spark, base, root)) == {
        ("2026-03-02", "北京", "16.50", 3), ("None", "上海", "None", 2), ("2026-03-03", "广州", "1.00", 1)}


def test_warehouse_matches_reference_sql(spark, sf001):
    assert_matches_sql(warehouse.warehouse_load(spark, sf001), sf001, "warehouse_load")


def test_compacted_files_hold_the_loaded_rows(spark, sf0001, scratch):
    first = sorted(map(tuple, archive.compact_archive(spark, sf0001, scratch).collect()))
    before = sorted(os.listdir(f"{scratch}/records/{sorted(os.listdir(f'{scratch}/records'))[-1]}"))
    assert sorted(map(tuple, archive.compact_archive(spark, sf0001, scratch).collect())) == first
    assert sorted(os.listdir(f"{scratch}/records/{sorted(os.listdir(f'{scratch}/records'))[-1]}")) == before
    loaded = arc.load_raw_files(archive_files(spark, sf0001))
    merged = spark.read.parquet(f"{scratch}/records").select(loaded.columns)
    assert merged.exceptAll(loaded).isEmpty() and loaded.exceptAll(merged).isEmpty()
    assert_matches_sql(archive.compact_archive(spark, sf0001), sf0001, "compact_archive")
