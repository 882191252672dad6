import json

import pytest

from spendflow.plans import archive as jobs
from spendflow.sources import archive as arc
from spendflow.sources.tables import archive_files, transactions
from tests.compare import assert_matches_sql

NAMES = ["list_archive", "storage_stats", "system_overview", "archive_scan_load", "recent_analytics_report",
         "erase_shopper"]


def test_raw_zone_round_trip_and_rewrite(spark, sf0001, scratch):
    described = jobs.archive_raw(spark, sf0001, archive_root=scratch)
    assert_matches_sql(described, sf0001, "archive_raw")
    original = transactions(spark, sf0001)
    back = arc.read_raw(spark, scratch).select(*original.columns)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    jobs.archive_raw(spark, sf0001, archive_root=scratch)
    assert arc.read_raw(spark, scratch).count() == original.count()


def test_processed_zone_round_trip(spark, sf0001, scratch):
    rows = jobs.archive_processed(spark, sf0001, archive_root=scratch)
    assert_matches_sql(rows, sf0001, "archive_processed")
    written = rows.count()
    jobs.archive_processed(spark, sf0001, archive_root=scratch)
    assert arc.read_processed(spark, scratch).count() == written


def test_analytics_document_written(spark, sf0001, scratch):
    jobs.recent_analytics_report(spark, sf0001, archive_root=scratch)
    docs = spark.read.json(arc.zone_path(scratch, "analytics")).collect()
    assert len(docs) == 1 and docs[0]["_timestamp"] and docs[0]["overview"]["total_count"] == 1000


def test_listing_a_real_folder(spark, sf0001, scratch):
    jobs.archive_raw(spark, sf0001, archive_root=scratch)
    listed = arc.storage_stats(arc.list_files(spark, scratch)).collect()
    stats = {r.zone: r for r in listed}
    assert stats["raw_data"].files == 0  # data files sit one level deeper, in date folders
    assert set(stats) == {"raw_data", "processed", "warehouse", "analytics"}


def test_replay_values_parse_like_content(spark, sf001, scratch):
    replayed = jobs.replay_archive_to_topic(spark, sf001, topic_folder=scratch).collect()
    replayed_paths = {r.path for r in replayed}
    files = {r.path: json.loads(bytes(r.content).decode("utf-8")) for r in archive_files(spark, sf001).collect()
             if r.path in replayed_paths}
    assert replayed and [r.position for r in sorted(replayed, key=lambda r: r.position)] == list(range(1, len(replayed) + 1))
    for r in replayed:
        assert "\n" not in r.value
        assert json.loads(r.value) == files[r.path]
    published = spark.read.json(f"{scratch}/shop.txn").count()
    assert published == len(replayed)


def test_scan_load_lists_unreadable_files(spark, sf001, scratch):
    jobs.archive_scan_load(spark, sf001, unreadable_dir=scratch + "/bad")
    bad = {r.path for r in spark.read.parquet(scratch + "/bad").collect()}
    files = archive_files(spark, sf001).collect()
    raw_json = [r for r in files if "/raw_data/" in r.path and r.path.endswith(".json")]
    for r in raw_json:
        try:
            doc = json.loads(bytes(r.content).decode("utf-8"))
            readable = isinstance(doc, list) and all(isinstance(x, dict) for x in doc)
        except ValueError:
            readable = False
        assert (r.path in bad) == (not readable and not r.path.rsplit("/", 1)[1].startswith(("_", ".")))


def test_rewriting_one_batch_replaces_only_that_batch(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    original = transactions(spark, sf0001)
    arc.write_raw(original, scratch)
    one = original.agg(F.min("batch_id")).first()[0]
    changed = original.where(F.col("batch_id") == one).withColumn("name", F.lit("changed"))
    arc.write_raw(changed, scratch)
    back = arc.read_raw(spark, scratch).select(*original.columns)
    expected = original.where(F.col("batch_id") != one).unionByName(changed)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_status_row_on_small_history_and_empty_archive(spark, sf0001, scratch):
    import os

    from pyspark.sql import functions as F

    data = os.path.join(scratch, "data")
    records = transactions(spark, sf0001).orderBy("arrived_at", "batch_id", "seq").limit(120)
    records.write.parquet(os.path.join(data, "txn_records.parquet"))
    archive_files(spark, sf0001).limit(0).write.parquet(os.path.join(data, "archive_files.parquet"))
    row = jobs.system_overview(spark, data).first()
    assert row.history_rows == row.total_count == 120
    assert all(row[f"{z}_files"] == 0 and float(row[f"{z}_kb"]) == 0 for z in ("raw", "processed", "analytics", "warehouse"))
    expected = records.agg(F.sum("amount").alias("t"), F.count_distinct("user_id").alias("u")).first()
    assert (row.total_amount, row.unique_users) == (expected.t, expected.u)


def test_transactions_are_published_once(spark, sf0001, scratch):
    from spendflow.plans import messages as message_jobs
    from spendflow.sources.topics import read_topic_folder

    rows = message_jobs.publish_transactions(spark, sf0001, root=scratch)
    message_jobs.publish_transactions(spark, sf0001, root=scratch)
    topic = read_topic_folder(spark, f"{scratch}/topics", "shop.txn").select("value")
    assert topic.exceptAll(rows.select("value")).count() == 0 and topic.count() == rows.count()


def test_published_batches_are_written_compressed_and_not_computed_again(spark, sf0001, scratch):
    import os

    from pyspark.sql import functions as F

    from spendflow.plans import messages as message_jobs
    from spendflow.sources.topics import read_topic_folder

    whole = transactions(spark, sf0001)
    half = os.path.join(scratch, "half")
    whole.where("batch_id % 2 = 0").write.parquet(os.path.join(half, "txn_records.parquet"))
    first = message_jobs.publish_transactions(spark, half, root=f"{scratch}/out")
    assert first.inputFiles() and all("/sendings/" in file for file in first.inputFiles())
    sizes = [os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(f"{scratch}/out/topics") for name in names]
    assert sum(sizes) < first.agg(F.sum(F.octet_length("value"))).first()[0] / 2

    rows = message_jobs.publish_transactions(spark, sf0001, root=f"{scratch}/out")
    topic = read_topic_folder(spark, f"{scratch}/out/topics", "shop.txn").select("value")
    assert rows.count() == rows.select("batch_id").distinct().count() == whole.select("batch_id").distinct().count()
    assert topic.exceptAll(rows.select("value")).count() == 0 and topic.count() == rows.count()


def test_batches_sent_earlier_are_left_out_before_encoding(spark, sf0001, scratch):
    """With repeated rows, missing texts and rows without a batch, which are sent each time."""
    from pyspark.sql import functions as F

    from spendflow.plans import messages as message_jobs
    from spendflow.sources.topics import read_topic_folder

    whole = transactions(spark, sf0001).withColumn("city", F.when(F.col("seq") % 3 > 0, F.col("city")))
    whole = whole.unionByName(whole.where("seq = 1")).unionByName(whole.limit(3).withColumn("batch_id", F.lit(None).cast("long")))
    whole.write.parquet(f"{scratch}/all/txn_records.parquet")
    whole.where("batch_id % 2 = 0 or batch_id is null").write.parquet(f"{scratch}/some/txn_records.parquet")
    message_jobs.publish_transactions(spark, f"{scratch}/some", root=f"{scratch}/out")
    rows = message_jobs.publish_transactions(spark, f"{scratch}/all", root=f"{scratch}/out")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [batch_id") < plan.index("Join LeftSemi")  # the join runs first

    expected = message_jobs.encode_batches(spark, f"{scratch}/all")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    topic = [row.value for row in read_topic_folder(spark, f"{scratch}/out/topics", "shop.txn").collect()]
    without_batch = [row.value for row in expected.where("batch_id is null").collect()]
    assert sorted(topic) == sorted([row.value for row in expected.collect()] + without_batch)


def test_stored_reports_read_back(spark, scratch):
    """Made-up report files."""
    from spendflow.sources.archive import stored_reports

    texts = {
        "a.json": '{"_timestamp": "2026-03-02 10:00:00", "city_stats": [{"city": "x", "total_amount": 1.005, "count": 2}],'
                  ' "overview": {"total_count": 5, "total_amount": 7, "avg_amount": 1.4, "unique_users": 3, "active_cities": 1}}',
        "b.json": '{"cut": ', "c.json": "[]", "d.json": "{}", "e.tmp": "{}",
    }
    files = spark.createDataFrame([(f"file:/r/n/analytics/{k}", v) for k, v in texts.items()], "path string, text string")
    got = stored_reports(files.selectExpr("path", "now() AS modified_at", "0L AS length", "cast(text AS binary) AS content"))
    rows = {(r.path[-6:], r.section): r for r in got.collect()}
    assert set(rows) == {("a.json", "city_stats"), ("a.json", "overview"), ("b.json", None), ("c.json", None)}
    city, overview = rows["a.json", "city_stats"], rows["a.json", "overview"]
    assert (city.position, city.member, str(city.total_amount), city["count"], city.users) == (1, "x", "1.01", 2, None)
    assert (overview.member, overview["count"], overview.users, overview.cities) == (None, 5, 3, 1)
    assert str(city.reported_at) == "2026-03-02 10:00:00"


def test_erasing_a_shopper_leaves_all_else_as_it_was(spark, scratch):
    """Made-up archive files."""
    from spendflow.sources.archive import erase_shopper

    other = '{"b": 1.50, "a": [1e400, "],{é"],\n "user_id": "Bo", "a": 2}'
    raw = {
        "a.json": f'[\n {{"user_id": "AL", "amount": 1}} , {other},{{"user_id":"al"}}, {{"x": {{"user_id": "al"}}}}]',
        "b.json": '[{"user_id": "Al"}]', "c.json": f"[ {other} ]", "d.json": '[{"user_id": "aL"}, {"cut', "e.json": "[]",
        "f.json": "", "_g.json": '[{"user_id": "al"}]',
    }
    files = {f"file:/r/n/raw_data/{k}": v for k, v in raw.items()} | {"file:/r/n/analytics/h.json": '{"al": 1}'}
    table = spark.createDataFrame(list(files.items()), "path string, text string").selectExpr(
        "path", "timestamp '2026-03-02 10:00:00' AS modified_at", "cast(text AS binary) AS content", "0L AS length")
    rows = {r.path[-6:]: (r.removed, r.remaining) for r in erase_shopper(table, f"{scratch}/one").collect()}
    assert rows == {"a.json": (2, 2), "b.json": (1, 0)}
    assert [r.path[-6:] for r in spark.read.parquet(f"{scratch}/one/unreadable").collect()] == ["d.json"]
    after = spark.read.parquet(f"{scratch}/one/files")
    got = {r.path: bytes(r.content).decode() for r in after.collect()}
    changed = {"file:/r/n/raw_data/a.json": f'[{other},\n{{"x": {{"user_id": "al"}}}}]', "file:/r/n/raw_data/b.json": "[]"}
    assert got == files | changed
    assert erase_shopper(after, f"{scratch}/two", "AL").count() == 0
    again = {r.path: bytes(r.content).decode() for r in spark.read.parquet(f"{scratch}/two/files").collect()}
    assert again == got
    assert erase_shopper(table.where("false"), f"{scratch}/none").count() == 0
