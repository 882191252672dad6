import json

import pytest
from pyspark.sql import functions as F

from spendflow.functions import vectors as vec
from spendflow.plans import messages as jobs
from spendflow.plans.spend import spend_vector
from spendflow.sources import messages as msg

NAMES = [
    "decode_batches", "conform_records", "project_spend_fields", "quarantine_bad_messages",
    "decode_vectors", "coerce_slots", "result_tick_feed", "dimension_panel",
]


# Hand-written messages covering the awkward cases of the wire format.
MESSAGES = [
    '[{"city":"a}, {b","amount":1.25},{"amount":2}]',
    "[]",
    '[{"city":',
    '{"city":"x","amount":3}',
    '[{"city":"y","amount":"bad"},{"city":"z","amount":4}]',
    '[{"city":"q","amount":"5.5"}]',
    "",
    "[1, 2]",
    '[{"gender":"\\u5973","amount":1.235,"consume_time":"Mon Mar  2 09:30:00 2026","extra":{"n":[1]}}]',
    '[{"time":"09:30:05","amount":7}]',
]


@pytest.fixture
def raw(spark):
    rows = [("t", 0, i, "2026-03-02 23:00:00", v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, value string").withColumn(
        "timestamp", F.to_timestamp("timestamp")
    )


def test_decode_hand_written_messages(raw):
    got = {(r.offset, r.seq): r for r in msg.decode_batches(raw).collect()}
    assert got[(0, 0)].city == "a}, {b" and float(got[(0, 0)].amount) == 1.25
    assert got[(0, 1)].city is None and float(got[(0, 1)].amount) == 2
    assert got[(3, 0)].city == "x"
    assert got[(4, 0)].amount is None and float(got[(4, 1)].amount) == 4
    assert float(got[(5, 0)].amount) == 5.5
    legacy = got[(8, 0)]
    assert legacy.gender == "女" and float(legacy.amount) == 1.24
    assert str(legacy.ts) == "2026-03-02 09:30:00"
    assert str(got[(9, 0)].ts) == "2026-03-02 09:30:05"
    assert {o for o, _ in got} == {0, 3, 4, 5, 8, 9}
    bad = {r.offset: r.reason for r in msg.bad_messages(raw).collect()}
    assert bad == {2: "not_json", 6: "not_json", 7: "not_records"}


def test_encode_then_decode_round_trip(spark, sf0001):
    from spendflow.sources.tables import transactions

    records = transactions(spark, sf0001)
    encoded = msg.encode_batches(records)
    as_messages = encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("batch_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), "value",
    )
    decoded = msg.decode_batches(as_messages).select(
        F.col("offset").alias("batch_id"), "seq", "user_id", "name", "gender", "age_group", "city", "device",
        "goods_type", "amount", "payment", "action", "ts",
    )
    original = records.select(*decoded.columns).distinct()
    assert decoded.exceptAll(original).count() == 0
    assert original.exceptAll(decoded).count() == 0
    one = json.loads(encoded.orderBy("batch_id").first().value)
    assert list(one[0]) == ["user_id", "name", "gender", "age_group", "city", "device", "goods_type", "amount",
                            "payment", "action", "timestamp"]


def test_vector_codecs(spark):
    rows = [(0, 0, "[1.5, null, 2]"), (0, 1, '[1, "2.5", "NaN", {"a": 1}]'), (0, 2, "[1, 2"), (0, 3, "[]")]
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    decoded = sorted((r.offset, r.position, r.value) for r in vec.decode_vectors(df).collect())
    assert decoded == [(0, 1, 1.5), (0, 2, None), (0, 3, 2.0)]
    slots = {(r.offset, r.slot): r.value for r in vec.coerce_slots(df, width=4).collect()}
    assert [slots[(1, i)] for i in range(1, 5)] == [1.0, 2.5, 0.0, 0.0]
    assert [slots[(3, i)] for i in range(1, 5)] == [0.0] * 4
    assert (2, 1) not in slots
    encoded = spark.createDataFrame([([1.5, 20.25],)], "v array<double>").select(vec.encode_vector(F.col("v"))).first()[0]
    assert json.loads(encoded) == [1.5, 20.25]


def test_tick_feed_sets_unreadable_vectors_aside(spark, sf001, scratch):
    ticks = jobs.result_tick_feed(spark, sf001, quarantine_dir=scratch + "/bad").count()
    aside = spark.read.parquet(scratch + "/bad")
    from spendflow.sources.tables import vector_messages

    assert ticks + aside.count() == vector_messages(spark, sf001).count()
    for r in aside.collect():
        try:
            doc = json.loads(r.value)
            assert not (isinstance(doc, list) and len(doc) in (16, 20))
        except ValueError:
            pass


def test_decode_job_sets_bad_messages_aside(spark, sf001, scratch):
    records = jobs.decode_batches(spark, sf001, quarantine_dir=scratch + "/bad")
    bad = spark.read.parquet(scratch + "/bad")
    assert bad.columns == ["topic", "partition", "offset", "timestamp", "value", "reason"]
    decoded_messages = records.select("topic", "partition", "offset").distinct()
    assert decoded_messages.join(bad, ["topic", "partition", "offset"]).count() == 0
    assert bad.count() == jobs.quarantine_bad_messages(spark, sf001).count()


def test_json_is_read_strictly(spark):
    """Made-up broken and odd messages."""
    values = ['[{"city": "x"}] x', '{"city": "x"}} x', '[{"city": "x"}], []', '[{"city": "a", "city": "b"}]',
              '[{"amount": true}]', '[{"amount": " 1.5e1"}]', ' [ ] ', '', '[1,2] x']
    df = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset long, value string").withColumn(
        "timestamp", F.current_timestamp())
    got = {r.offset: r for r in msg.decode_batches(df).collect()}
    assert set(got) == {3, 4, 5} and got[3].city == "b" and got[4].amount is None and float(got[5].amount) == 15
    assert {r.offset: r.reason for r in msg.bad_messages(df).collect()} == dict.fromkeys((0, 1, 2, 7, 8), "not_json")
    vectors = spark.createDataFrame([(0, 0, '["1d", "0x1p3", "2.5", true]'), (0, 1, "[1,2] x")],
                                    "partition int, offset long, value string")
    assert [(r.offset, r.value) for r in vec.coerce_slots(vectors, 4).orderBy("slot").collect()] == [
        (0, 0.0), (0, 0.0), (0, 2.5), (0, 0.0)]


def test_history_appends_only_new_messages(spark, sf0001, scratch):
    import os

    history = os.path.join(scratch, "history")
    first = jobs.append_history(spark, sf0001, history_dir=history)
    from spendflow.sources.tables import messages, transactions

    topic = msg.decode_batches(messages(spark, sf0001)).select(*jobs.HISTORY_COLUMNS)
    assert first.where("source = 'topic'").drop("source").exceptAll(topic).count() == 0
    n = topic.count() + transactions(spark, sf0001).count()
    assert first.count() == n
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(history) for f in fs}
    assert jobs.append_history(spark, sf0001, history_dir=history).count() == n
    assert files == {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(history) for f in fs}


def test_money_sums_are_exact_for_sixteen_digits(spark):
    from spendflow.functions.money import sum_money

    df = spark.sql("SELECT cast(90071992547409.93 AS decimal(18,2)) AS amount UNION ALL SELECT 0.01")
    assert str(df.select(sum_money(F.col("amount"))).first()[0]) == "90071992547409.94"


def test_encoded_vectors_hold_the_spend_of_each_batch(spark, sf0001, scratch):
    sent = {r.batch_id: json.loads(r.value) for r in jobs.encode_vectors(spark, sf0001, scratch).collect()}
    wanted = {}
    for row in spend_vector(spark, sf0001).collect():
        wanted.setdefault(row.batch_id, {})[row.slot] = float(row.total_amount)
    assert sent == {batch: [slots[k] for k in sorted(slots)] for batch, slots in wanted.items()}
