import json

import pytest

from spendflow.plans import measures as jobs

NAMES = [
    "running_totals", "kpi_cards", "trailing_series", "trailing_series_padded", "tick_feed", "goods_share",
    "city_ranking", "map_feed", "city_geo_spend", "bubble_sizes", "uptime_labels", "time_labels", "money_labels",
]


def test_tick_payload_parses(spark, sf0001):
    row = jobs.tick_feed(spark, sf0001).orderBy("tick").first()
    payload = json.loads(row.payload)
    assert payload["count"] == row.tick == 1
    assert payload["data"][0] == row.label
    assert payload["data"][1:] == pytest.approx(row.vector)


def test_trailing_windows_cross_bucket_edges(spark):
    from pyspark.sql import functions as F

    from spendflow.operators.ordering import trailing_lists

    df = spark.range(1, 301).select(F.col("id").alias("pos"), F.col("id").alias("v"))
    got = trailing_lists(df, "pos", [], {"xs": F.col("v")}, 5, bucket_size=7).collect()
    for r in got:
        assert r.xs == list(range(max(1, r.pos - 4), r.pos + 1))
