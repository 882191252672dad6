import json
import os

import pytest
from pyspark.sql import functions as F

from spendflow.plans import streaming as jobs
from spendflow.sources.tables import messages, transactions
from tests.compare import assert_matches_sql, duck

NAMES = ["stream_spend_ingest", "stream_message_spend", "stream_running_totals", "stream_recent_report"]


def test_relay_vectors_parse_to_window_sums(spark, sf001):
    got = {r.window_start: json.loads(r.value) for r in jobs.topic_spend_relay(spark, sf001).collect()}
    con = duck(sf001)
    # Per-window spend on the first legacy slot (北京), straight from the messages.
    rows = con.sql("""
        WITH m AS (SELECT "timestamp", CAST(value AS JSON) AS doc FROM txn_messages
                   WHERE topic = 'shop.txn.legacy' AND json_valid(value)),
        a AS (SELECT "timestamp", CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
                     WHEN json_type(doc) = 'ARRAY' THEN CAST(json_extract(doc, '$[*]') AS JSON[]) END AS els FROM m),
        ok AS (SELECT * FROM a WHERE els IS NOT NULL
               AND len(list_filter(els, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0),
        r AS (SELECT time_bucket(INTERVAL 2 SECOND, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
                     unnest(CASE WHEN len(els) = 0 THEN [NULL::JSON] ELSE els END) AS e FROM ok)
        SELECT w, coalesce(sum(TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,2)))
                           FILTER (WHERE json_extract_string(e, '$.city') = '北京'), 0) FROM r GROUP BY w
    """).fetchall()
    expected = {w.replace(tzinfo=None): float(v) for w, v in rows}
    assert set(got) == set(expected)
    for w, vector in got.items():
        assert len(vector) == 16
        assert vector[0] == pytest.approx(expected[w])


def test_window_unique_users_within_tolerance(spark, sf001):
    got = {r.window_start: r for r in jobs.stream_window_unique_users(spark, sf001).collect()}
    exact = transactions(spark, sf001).groupBy(F.window("arrived_at", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")).collect()
    assert len(got) == len(exact)
    close = 0
    for e in exact:
        g = got[e.w]
        assert g.rows == e.rows and g.users <= g.rows
        close += abs(g.users - e.users) <= 0.05 * max(e.users, 1)
    assert close >= 0.95 * len(exact)


def test_restart_continues_without_double_counting(spark, sf0001, scratch):
    records = transactions(spark, sf0001)
    # Split by arrival time: a resumed stream sees later arrivals, as a live topic would.
    cut = records.select(F.percentile_approx(F.unix_micros("arrived_at"), 0.66)).scalar()
    parts = records.withColumn("_part", F.when(F.unix_micros("arrived_at") <= cut, 0).otherwise(2))
    table = os.path.join(scratch, "data", "txn_records.parquet")
    parts.where("_part < 2").drop("_part").repartition(2).write.parquet(table)
    root = os.path.join(scratch, "state")
    first = jobs.stream_running_totals(spark, os.path.join(scratch, "data"), root=root, max_files=1).first()
    parts.where("_part = 2").drop("_part").write.mode("append").parquet(table)
    again = jobs.stream_running_totals(spark, os.path.join(scratch, "data"), root=root, max_files=1).first()
    whole = records.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"),
                        F.count_distinct("batch_id").alias("b")).first()
    assert first.total_rows < whole.n
    assert (again.total_rows, again.total_amount, again.total_batches) == (whole.n, whole.a, whole.b)


def test_ingest_outputs_are_replay_safe(spark, sf0001, scratch):
    rows = jobs.stream_spend_ingest(spark, sf0001, root=scratch, max_files=1)
    n = rows.count()
    assert n == rows.select("topic", "partition", "offset", "slot").distinct().count()
    again = jobs.stream_spend_ingest(spark, sf0001, root=scratch, max_files=1)
    assert again.count() == n
    history = spark.read.parquet(os.path.join(scratch, "history"))
    full = messages(spark, sf0001).where("topic = 'shop.txn'")
    from spendflow.sources.messages import decode_batches
    assert history.count() == decode_batches(full).count()


def test_ingest_reads_the_topic_once(spark, sf0001, scratch):
    from spendflow.operators.layouts import read_layout
    from spendflow.streaming import jobs as streams
    from spendflow.streaming.sources import stream_table

    slots = read_layout(spark.read.parquet(f"{sf0001}/slot_layouts.parquet"), "full20")
    query = streams.ingest(stream_table(spark, sf0001, "txn_messages"), slots, scratch, f"{scratch}/_checkpoint")
    query.awaitTermination()
    # Spark counts a row each time that it is read.
    read = sum(progress["numInputRows"] for progress in query.recentProgress)
    assert read == messages(spark, sf0001).count() == spark.read.parquet(f"{scratch}/raw_data").count()


def test_ingest_of_a_topic_without_messages(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    _copy_lookups(spark, sf0001, data)
    spark.read.parquet(f"{sf0001}/txn_messages.parquet").where("topic != 'shop.txn'").write.parquet(f"{data}/txn_messages.parquet")
    assert jobs.stream_spend_ingest(spark, data, root=f"{scratch}/state").count() == 0


def _split_by_arrival(spark, src, dest, table, time_col, fraction=0.6):
    """Copy ``table`` into ``dest`` as two files split by ``time_col``; return a function adding the second."""
    rows = spark.read.parquet(f"{src}/{table}.parquet")
    cut = rows.select(F.percentile_approx(F.unix_micros(time_col), fraction)).scalar()
    early = rows.where(F.unix_micros(time_col) <= cut)
    late = rows.where(F.unix_micros(time_col) > cut)
    target = os.path.join(dest, f"{table}.parquet")
    early.coalesce(1).write.parquet(target)
    return lambda: late.coalesce(1).write.mode("append").parquet(target)


def _copy_lookups(spark, src, dest):
    for name in ("slot_layouts", "city_coords"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(os.path.join(dest, f"{name}.parquet"))


def test_tumbling_windows_boundary_idle_and_late_rows(spark, sf0001, scratch):
    import datetime as dt

    data = os.path.join(scratch, "data")
    _copy_lookups(spark, sf0001, data)
    table = os.path.join(data, "txn_records.parquet")
    t0 = dt.datetime(2026, 3, 2, 9, 0, 0)
    schema = "batch_id long, seq long, city string, amount string, arrived_at timestamp"

    def write(rows):
        df = spark.createDataFrame(rows, schema).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
        df = df.withColumns({c: F.lit(None).cast("string") for c in ("gender", "payment", "goods_type")})
        df.coalesce(1).write.mode("append").parquet(table)

    # File 1: two rows in the first window, one exactly on the next window's start.
    write([(0, 0, "北京", "1.00", t0), (0, 1, "北京", "2.00", t0 + dt.timedelta(seconds=1.999)),
           (1, 0, "北京", "4.00", t0 + dt.timedelta(seconds=2))])
    # File 2: after an idle gap of three windows.
    write([(2, 0, "上海", "8.00", t0 + dt.timedelta(seconds=10))])
    root = os.path.join(scratch, "state")
    jobs.stream_tumbling_spend(spark, data, root=root, max_files=1).count()
    # File 3, after the restart: a late row for the second window.
    write([(3, 0, "北京", "16.00", t0 + dt.timedelta(seconds=3))])
    got = jobs.stream_tumbling_spend(spark, data, root=root, max_files=1)
    beijing = {r.window_start: float(r.total_amount) for r in got.where("slot = 1").collect()}
    assert beijing == {t0: 3.0, t0 + dt.timedelta(seconds=2): 20.0, t0 + dt.timedelta(seconds=10): 0.0}
    assert got.count() == 3 * 20


def test_vector_payload_ticks_match_the_batch_panel(spark, sf001):
    from spendflow.plans import messages as batch_jobs

    got = jobs.stream_message_spend(spark, sf001, payload="vectors")
    panel = batch_jobs.dimension_panel(spark, sf001, "city")
    streamed = {(r.partition, r.offset, r.member): float(r.total_amount) for r in got.collect()}
    for r in panel.collect():
        assert streamed[(r.partition, r.offset, r.member)] == pytest.approx(round(r.value, 2), abs=0.006)
    widths = {r[0] for r in got.groupBy("partition", "offset").count().select("count").distinct().collect()}
    assert widths <= {16, 20}


def test_relay_rerun_publishes_nothing_new(spark, sf0001, scratch):
    first = jobs.topic_spend_relay(spark, sf0001, root=scratch).count()
    published = spark.read.json(os.path.join(scratch, "topics", "shop.spend"))
    sent = published.count()
    assert sent == first and published.select("key").distinct().count() == first
    jobs.topic_spend_relay(spark, sf0001, root=scratch)
    assert spark.read.json(os.path.join(scratch, "topics", "shop.spend")).count() == sent


def test_message_ticks_set_unreadable_messages_aside(spark, sf001, scratch):
    from spendflow.plans import messages as batch_jobs

    jobs.stream_message_spend(spark, sf001, root=scratch)
    aside = spark.read.parquet(os.path.join(scratch, "quarantine")).select("partition", "offset", "reason")
    expected = batch_jobs.quarantine_bad_messages(spark, sf001).where("topic = 'shop.txn.legacy'").select(
        "partition", "offset", "reason")
    assert aside.exceptAll(expected).count() == 0 and expected.exceptAll(aside).count() == 0


def _newest_first(spark, src, dest, table, time_col, files=4):
    """Copy ``table`` as files that a stream reads from the newest rows to the oldest."""
    rows = spark.read.parquet(f"{src}/{table}.parquet").withColumn("_at", F.unix_micros(time_col))
    cuts = rows.select(F.percentile_approx("_at", [i / files for i in range(1, files)])).scalar()
    cuts = [None, *spark.range(1).select(cuts).first()[0], None]
    for low, high in reversed(list(zip(cuts, cuts[1:]))):
        part = rows
        if low is not None:
            part = part.where(F.col("_at") > low)
        if high is not None:
            part = part.where(F.col("_at") <= high)
        yield lambda part=part: part.drop("_at").coalesce(1).write.mode("append").parquet(f"{dest}/{table}.parquet")


def test_unique_users_count_every_row_in_any_file_order(spark, sf0001, scratch):
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    for add in _newest_first(spark, sf0001, data, "txn_records", "arrived_at"):
        add()
        got = jobs.stream_window_unique_users(spark, data, root=root, max_files=1)
    assert got.agg(F.sum("rows")).first()[0] == transactions(spark, sf0001).count()


def test_relay_sends_a_split_window_once_with_its_whole_sum(spark, sf0001, scratch):
    import datetime as dt

    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    _copy_lookups(spark, sf0001, data)
    t0 = dt.datetime(2026, 3, 2, 9, 0, 0)
    for i, (second, amount) in enumerate([(30, 4), (0, 1), (0.5, 2)]):  # made-up messages, the newest first
        value = f'[{{"city": "北京", "amount": {amount}}}]'
        spark.createDataFrame(
            [("shop.txn.legacy", 0, i, t0 + dt.timedelta(seconds=second), value)],
            "topic string, partition int, offset long, timestamp timestamp, value string",
        ).coalesce(1).write.mode("append").parquet(f"{data}/txn_messages.parquet")
    jobs.topic_spend_relay(spark, data, root=root, max_files=1)
    jobs.topic_spend_relay(spark, data, root=root, max_files=1)
    sent = spark.read.json(os.path.join(root, "topics", "shop.spend")).collect()
    assert sorted((r.key, json.loads(r.value)[0]) for r in sent) == [("2026-03-02T09:00:00", 3.0), ("2026-03-02T09:00:30", 4.0)]


def test_parts_add_up_and_stay_few():
    from spendflow.streaming.parts import GROUP, counting_parts

    for batches in (1, GROUP - 1, GROUP, GROUP + 1, 5000):
        paths = counting_parts("f", batches)
        held = sum(GROUP ** int(path.split("=")[1].split("/")[0]) for path in paths)
        assert held == batches and len(set(paths)) == len(paths) <= 4 * GROUP
    assert counting_parts("f", 0) == []


def test_finished_windows_are_the_same_in_portions_with_a_restart(spark, scratch):
    """Made-up rows in order of arrival, one file for every few."""
    import datetime as dt
    import random

    draw, start = random.Random(2), dt.datetime(2026, 3, 2)
    rows = []
    for i in range(360):
        at = start + dt.timedelta(seconds=i)
        late = draw.choice([0, 1, 5, 61, 64, 300])
        rows.append((i, draw.choice(["北京", "上海", None]), draw.choice([1.0, 2.5, None]),
                     None if i % 50 == 7 else at - dt.timedelta(seconds=late), at))
    expected = {}
    for i, city, amount, ts, at in rows:
        if ts is not None:
            window = ts - dt.timedelta(seconds=ts.second % 2)
            if at <= window + dt.timedelta(seconds=62) < rows[-1][4]:
                n, total = expected.get(window, (0, 0))
                expected[window] = (n + 1, total + (amount or 0) * (city == "北京"))
    os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "slot_layouts.parquet"), f"{scratch}/slot_layouts.parquet")
    schema = "batch_id int, city string, amount double, ts timestamp, arrived_at timestamp"

    def deliver(portions):
        for i in portions:
            frame = spark.createDataFrame(rows[i * 20 : i * 20 + 20], schema).selectExpr(
                "batch_id", "city", "cast(amount as decimal(18,2)) amount", "ts", "arrived_at",
                "string(null) gender", "string(null) payment", "string(null) goods_type")
            frame.coalesce(1).write.mode("append").parquet(f"{scratch}/txn_records.parquet")

    deliver(range(10))
    jobs.publish_finished_windows(spark, scratch, f"{scratch}/state", max_files=1)
    deliver(range(10, 18))
    got = jobs.publish_finished_windows(spark, scratch, f"{scratch}/state", max_files=1).collect()
    assert len(got) == len(expected)
    assert {r.window_start: (r.rows, json.loads(r.value)[0]) for r in got} == expected


@pytest.mark.parametrize("name", ["stream_topic_health"])
def test_topic_health_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, name)
