import pytest
from pyspark.sql import functions as F

from spendflow.operators import report as rep
from spendflow.plans import report as jobs
from tests.test_spend import SEVEN

NAMES = [
    "city_stats", "gender_stats", "payment_stats", "goods_stats", "age_stats", "device_stats",
    "action_stats", "overview", "full_report", "lenient_report", "fill_unknowns", "transactions_table",
    "recent_records", "dedupe_replayed_batches", "daily_city_spend", "domain_violations", "ranked_breakdown",
]


@pytest.fixture
def seven(spark):
    return spark.createDataFrame(
        SEVEN,
        "batch_id long, seq long, user_id string, city string, gender string, goods_type string, payment string, amount string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumns(
        {"age_group": F.lit(None).cast("string"), "device": F.lit("PC"), "action": F.lit("view")}
    )


def test_seven_row_overviews(seven):
    o = rep.overview(seven).first()
    assert (o.total_count, float(o.total_amount), float(o.avg_amount), o.unique_users, o.active_cities) == (
        7, 152.45, 25.41, 4, 4)
    lenient = {r.member: float(r.value) for r in rep.lenient_report(seven).where("section = 'overview'").collect()}
    assert lenient == {"total_count": 7, "total_amount": 152.45, "avg_amount": 21.78, "unique_users": 5, "active_cities": 5}


def test_seven_row_city_ranking(seven):
    rows = rep.ranked_breakdown(seven, "city").orderBy("position").collect()
    assert [(r.city, float(r.total_amount), r["count"]) for r in rows] == [
        ("杭州", 100.0, 1), ("上海", 20.2, 2), ("北京", 20.2, 2), (None, 7.0, 1), ("西安", 5.05, 1)]


def test_empty_input_never_fails(spark, seven):
    empty = seven.limit(0)
    o = rep.overview(empty).first()
    assert (o.total_count, o.total_amount, o.avg_amount, o.unique_users) == (0, None, None, 0)
    lenient = {r.member: float(r.value) for r in rep.lenient_report(empty).collect()}
    assert lenient == {"total_count": 0, "total_amount": 0, "avg_amount": 0, "unique_users": 0, "active_cities": 0}


def test_positions_are_global_across_ranges(spark):
    from spendflow.operators.ordering import with_positions, with_running_sums

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit(1).alias("one"))
    got = with_positions(df, [F.col("k")], ranges=7).select("k", "position").collect()
    assert all(r.position == r.k + 1 for r in got)
    sums = with_running_sums(df, [F.col("k")], {"c": F.col("one")}, position="p", ranges=5).collect()
    assert all(r.c == r.k + 1 == r.p for r in sums)


def test_positions_with_heavy_ties_and_text(spark):
    from spendflow.operators.ordering import with_positions

    # Made-up names: one shared prefix, a third of rows tied on the first field, CJK and empty text.
    rows = [("raw_2026" if i % 3 == 0 else f"raw_2026_{i:05d}", i) for i in range(3000)]
    rows += [("北京", 3000), ("上海", 3001), ("", 3002)]
    df = spark.createDataFrame(rows, "name string, i int")
    got = with_positions(df, [F.col("name"), F.col("i")], ranges=9).collect()
    expected = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert [(r.name, r.i) for r in sorted(got, key=lambda r: r.position)] == expected


def test_approx_overview_is_exact_where_promised_and_close_elsewhere(spark, sf001):
    approx = jobs.approx_overview(spark, sf001).first()
    exact = jobs.overview(spark, sf001).first()
    assert (approx.total_count, approx.total_amount, approx.avg_amount) == (
        exact.total_count, exact.total_amount, exact.avg_amount)
    assert abs(approx.unique_users - exact.unique_users) <= 0.05 * exact.unique_users
    assert abs(approx.active_cities - exact.active_cities) <= max(1, 0.05 * exact.active_cities)


def test_records_are_dealt_out_before_copies_are_counted(spark, sf0001, monkeypatch):
    from spendflow.operators import quality
    from spendflow.sources.tables import transactions

    records = transactions(spark, sf0001)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    found = quality.dedupe_records(records.union(records))
    per_task = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(per_task) == records.select("batch_id", "seq").distinct().count()
    assert len(per_task) >= 2 * records.count() // 100 and max(per_task) <= 200
