"""Recent-history window and trailing series on 21 generated batches of 50 rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendflow.operators import measures, report
from spendflow.operators.layouts import Slot

SLOTS = [Slot(1, "city", "北京"), Slot(2, "city", "上海"), Slot(3, "gender", "男"), Slot(4, "gender", "女")]


@pytest.fixture(scope="module")
def history(spark):
    start = dt.datetime(2026, 3, 2, 9, 0, 0)
    rows = []
    for b in range(21):
        for s in range(50):
            rows.append((b, s, "北京" if s % 2 else "上海", "男" if s % 3 else "女", f"{b + 1}.00",
                         start + dt.timedelta(seconds=2 * b)))
    return spark.createDataFrame(rows, "batch_id long, seq long, city string, gender string, amount string, arrived_at timestamp").withColumns(
        {"amount": F.col("amount").cast("decimal(18,2)"), "ts": F.col("arrived_at")})


def test_recent_window_drops_exactly_the_first_batch(history):
    recent = report.recent_records(history, 1000)
    assert recent.count() == 1000
    assert {r.batch_id for r in recent.select("batch_id").distinct().collect()} == set(range(1, 21))
    first = recent.where("position = 1").first()
    assert (first.batch_id, first.seq) == (20, 49)


def test_trailing_series_holds_twenty_points(history):
    rows = {(r.batch_id, r.slot): r for r in measures.trailing_series(history, SLOTS, 20).collect()}
    last = rows[(20, 1)]
    assert len(last.series) == 20
    assert [float(x) for x in last.series] == [float(25 * b) for b in range(2, 22)]
    assert len(rows[(0, 1)].series) == 1


def test_padded_series_starts_with_nine_zeros(history):
    rows = {(r.batch_id, r.slot): r for r in measures.trailing_series_padded(history, SLOTS, 10).collect()}
    second = rows[(1, 1)]
    assert [float(x) for x in second.series] == [0.0] * 8 + [25.0, 50.0]
    first = rows[(0, 1)]
    assert [float(x) for x in first.series][:9] == [0.0] * 9
    assert first.labels == [""] * 9 + ["09:00:00"]
    assert all(len(r.series) == 10 and len(r.labels) == 10 for r in rows.values())
