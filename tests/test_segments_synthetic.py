import pytest
from pyspark.sql import functions as F

from spendflow.operators import segments as seg
from spendflow.plans import segments as jobs
from spendflow.plans import spend as spend_jobs
from spendflow.plans import synthetic
from spendflow.sources import synthetic as syn
from tests.compare import assert_matches_sql


def test_user_features_match_sql(spark, sf001):
    assert_matches_sql(jobs.user_features(spark, sf001), sf001, "user_features")


def test_event_time_windows_match_sql(spark, sf001):
    assert_matches_sql(spend_jobs.event_time_window_spend(spark, sf001), sf001, "event_time_window_spend")


def test_planted_segments_are_recovered(spark):
    # Three tight, made-up groups of users around (10, 1), (1000, 10) and (9000, 50).
    rows = []
    for g, (a, n) in enumerate([(10.0, 1.0), (1000.0, 10.0), (9000.0, 50.0)]):
        for i in range(30):
            rows.append((f"g{g}u{i}", a + (i % 5) - 2, n + (i % 3) - 1))
    features = spark.createDataFrame(rows, "user_id string, amount double, action_num double").withColumn(
        "features", F.array("amount", "action_num"))
    segments = seg.fit(features, k=3, seed=1)
    assigned = {r.user_id: r.cluster for r in seg.assign(features, segments).collect()}
    for g in range(3):
        assert {assigned[f"g{g}u{i}"] for i in range(30)} == {g}


def test_segments_are_a_fixed_point(spark, sf001):
    users = jobs.user_segments(spark, sf001).collect()
    summary = {r.cluster: r for r in jobs.user_segmentation(spark, sf001).collect()}
    assert sorted(summary) == [0, 1, 2] and all(r.users > 0 and r.status == "success" for r in summary.values())
    assert [summary[c].center_amount for c in range(3)] == sorted(summary[c].center_amount for c in range(3))
    for c in range(3):
        members = [u for u in users if u.cluster == c]
        assert len(members) == summary[c].users
        mean_amount = sum(u.amount for u in members) / len(members)
        assert mean_amount == pytest.approx(summary[c].center_amount, rel=1e-6)
    centers = [(summary[c].center_amount, summary[c].center_actions) for c in range(3)]
    for u in users:
        d = [(u.amount - a) ** 2 + (u.action_num - b) ** 2 for a, b in centers]
        assert d[u.cluster] == min(d)


DOMAINS = {
    "city": ["北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "南京"],
    "gender": ["男", "女"],
    "payment": ["银联", "支付宝", "微信", "现金"],
    "goods_type": ["交通", "餐饮", "娱乐", "教育", "住房", "其他"],
}


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    a = syn.transactions(spark, 12_000, 7, DOMAINS, partitions=3)
    b = syn.transactions(spark, 12_000, 7, DOMAINS, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for column, members in DOMAINS.items():
        assert {r[0] for r in a.select(column).distinct().collect()} == set(members)
    assert a.where(F.col("user_id").rlike("^[0-9a-f]{8}$")).count() == 12_000
    stats = a.agg(F.min("amount"), F.max("amount"), F.count(F.when(F.col("amount").isNull(), 1))).first()
    assert float(stats[0]) >= 1.0 and float(stats[1]) <= 9999.0 and stats[2] == 0


def test_synthetic_legacy_records(spark, sf0001):
    rows = synthetic.synthetic_legacy_records(spark, sf0001, n=500, seed=3).collect()
    assert len(rows) == 500
    assert {r.city for r in rows} <= {"北京", "上海", "广州", "深圳"}
    assert all(5 <= len(r.phone) <= 11 and r.phone.isdigit() and 0 <= r.amount <= 9999 for r in rows)
    assert rows[0].consume_time == "Mon Mar  2 00:00:00 2026"


def test_segmentation_error_is_near_the_best_of_random_starts(spark, sf001):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    summary = {r.cluster: r for r in jobs.user_segmentation(spark, sf001).collect()}
    users = jobs.user_segments(spark, sf001).collect()
    ours = sum((u.amount - summary[u.cluster].center_amount) ** 2 + (u.action_num - summary[u.cluster].center_actions) ** 2
               for u in users)
    vectors = jobs.user_features(spark, sf001).select(array_to_vector("features").alias("features")).cache()
    best = min(
        KMeans(k=3, seed=s, initMode="random", maxIter=300, tol=0.0).fit(vectors).summary.trainingCost
        for s in range(20)
    )
    vectors.unpersist()
    assert ours <= 1.01 * best


def test_segment_study_matches_brute_force(spark, sf0001):
    import numpy as np

    study = {r.k: r for r in jobs.segment_count_study(spark, sf0001).collect()}
    users = np.array([r.features for r in jobs.user_features(spark, sf0001).collect()])
    apart = ((users[:, None] - users) ** 2).sum(2)
    for k, row in study.items():
        distance = ((users[:, None] - np.array(row.centers)) ** 2).sum(2)
        own = distance.argmin(1)
        assert len(row.centers) == k == len(set(own.tolist())) and row.cost == pytest.approx(distance.min(1).sum())
        assert np.allclose([users[own == c].mean(0) for c in range(k)], row.centers, rtol=1e-6)
        scores = []
        for i in range(len(users)):
            means = [apart[i][own == c].sum() / max((own == c).sum() - (c == own[i]), 1) for c in range(k)]
            inside, outside = means[own[i]], min(m for c, m in enumerate(means) if c != own[i])
            scores.append(0 if (own == own[i]).sum() == 1 else (outside - inside) / max(inside, outside))
        assert row.silhouette == pytest.approx(np.mean(scores), rel=1e-6)
    assert [k for k in study if study[k].best] == [max(study, key=lambda k: (study[k].silhouette, -k))]


def test_saved_segments_are_loaded(spark, sf0001, scratch):
    jobs.user_segmentation(spark, sf0001, model_dir=scratch)
    kept = {r.user_id: r.cluster for r in spark.read.parquet(f"{scratch}/assignments").collect()}
    assert {r.user_id: r.cluster for r in jobs.user_segments(spark, sf0001, model_dir=scratch).collect()} == kept
