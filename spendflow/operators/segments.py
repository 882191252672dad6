"""User segmentation with k-means on unscaled spend features.

Features per user are total spend and number of rows (actions).  They are
left unscaled, so spend dominates the distance, as intended.  A good start is
found on a summary of the users, a grid of cells with their counts and means, whose
size does not grow with them; from there all users are assigned and averaged
until no centre moves.  Clusters are numbered by ascending centre spend.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.money import sum_money

STEPS = 16
"""Cells of the summary per factor of e, along each feature."""


class Segment(NamedTuple):
    cluster: int
    center_amount: float
    center_actions: float


def user_features(records: DataFrame) -> DataFrame:
    """Per non-null user_id: amount (sum, 0 if none), action_num (rows), features."""
    per_user = records.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.coalesce(sum_money(F.col("amount")), F.lit(0)).cast("double").alias("amount"),
        F.count(F.lit(1)).cast("double").alias("action_num"),
    )
    return per_user.withColumn("features", F.array("amount", "action_num"))


def cells(features: DataFrame) -> np.ndarray:
    """Mean amount, mean actions and number of the users in each occupied cell of a logarithmic grid."""
    def step(value: Column) -> Column:
        return F.round(F.signum(value) * F.log1p(F.abs(value)) * STEPS)
    rows = features.groupBy(step(F.col("amount")).alias("a"), step(F.col("action_num")).alias("n")).agg(
        F.avg("amount"), F.avg("action_num"), F.count("*")).orderBy("a", "n").collect()
    return np.array([row[2:] for row in rows], float).reshape(-1, 3)


def start(summary: np.ndarray, k: int, seed: int, starts: int = 20) -> np.ndarray:
    """The cheapest centres for the summary's cells from several seeded starts that favour far cells."""
    points, weights = summary[:, :2], summary[:, 2]
    best, least = points[:k], np.inf
    for i in range(starts):
        draw = np.random.default_rng((seed, i))
        centers = points[draw.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < min(k, len(points)):
            far = weights * ((points[:, None] - centers) ** 2).sum(2).min(1)
            centers = np.vstack([centers, points[draw.choice(len(points), 1, p=far / far.sum())]])
        for _ in range(100):
            distance = ((points[:, None] - centers) ** 2).sum(2)
            own = distance.argmin(1)
            held = np.bincount(own, weights, len(centers))
            sums = np.stack([np.bincount(own, weights * points[:, j], len(centers)) for j in (0, 1)], 1)
            moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centers)
            if np.allclose(moved, centers, rtol=1e-9):
                break
            centers = moved
        cost = float((weights * distance.min(1)).sum())
        if cost < least:
            best, least = centers, cost
    return best


def numbered(centers: Sequence[Sequence[float]]) -> list[Segment]:
    return [Segment(i, float(a), float(n)) for i, (a, n) in enumerate(sorted(map(tuple, centers)))]


def fit_each(features: DataFrame, counts: Sequence[int], seed: int = 1, max_iter: int = 300) -> dict[int, list[Segment]]:
    """K-means for several numbers of segments at once; fewer segments if there are fewer different users."""
    summary = cells(features)
    if not len(summary):
        return {k: [] for k in counts}
    found = {k: numbered(start(summary, k, seed)) for k in counts}
    for _ in range(max_iter):
        means = of_each(features, found).groupBy("k", "cluster").agg(F.avg("amount"), F.avg("action_num")).collect()
        moved = {k: numbered([row[2:] for row in means if row.k == k]) for k in counts}
        still = all(len(moved[k]) == len(found[k]) and np.allclose(moved[k], found[k], rtol=1e-12, atol=0) for k in counts)
        found = moved
        if still:
            break
    return found


def fit(features: DataFrame, k: int = 3, seed: int = 1) -> list[Segment]:
    """The centres of ``k`` segments, numbered by spend."""
    return fit_each(features, [k], seed)[k]


def of_each(features: DataFrame, found: dict[int, list[Segment]]) -> DataFrame:
    """Every user once for each fit: ``k``, ``cluster``, and ``distances`` (squared) to all of its centres."""
    fits = [F.struct(
        F.lit(k).alias("k"), nearest(segments, F.col("amount"), F.col("action_num")).alias("cluster"),
        F.array(*[squared_distance(s, F.col("amount"), F.col("action_num")) for s in segments]).alias("distances"),
    ) for k, segments in found.items()]
    return features.select("amount", "action_num", F.inline(F.array(*fits)))


def study(features: DataFrame, found: dict[int, list[Segment]]) -> DataFrame:
    """Cost and mean silhouette of several fits, with the best one marked.

    The mean squared distance from a user to a cluster is that to its centre plus
    the cluster's own spread, so no pairs of users are compared.
    """
    users = of_each(features, found)
    own = F.get("distances", F.col("cluster"))
    spread = users.groupBy("k", "cluster").agg(F.count("*").alias("users"), F.sum(own).alias("cost"))
    per_fit = spread.groupBy("k").agg(F.sum("cost").alias("cost"), F.transform(
        F.array_sort(F.collect_list(F.struct("cluster", "users", "cost"))), lambda c: F.struct(c["users"], c["cost"])).alias("clusters"))
    to_all = F.zip_with("distances", "clusters", lambda d, c: d + c["cost"] / c["users"])
    others = F.array_min(F.filter(to_all, lambda d, i: i != F.col("cluster")))
    size = F.get("clusters", F.col("cluster"))["users"]
    inside = F.get(to_all, F.col("cluster")) * size / (size - 1)
    silhouette = F.when(size > 1, F.coalesce((others - inside) / F.nullif(F.greatest(others, inside), F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    scores = users.join(F.broadcast(per_fit), "k").groupBy("k").agg(F.first("cost").alias("cost"), F.avg(silhouette).alias("silhouette"))
    centers = features.sparkSession.createDataFrame(
        [(k, [[s.center_amount, s.center_actions] for s in segments]) for k, segments in found.items()],
        "k int, centers array<array<double>>")
    best = scores.agg(F.max_by("k", F.struct("silhouette", -F.col("k"))).alias("best_k"))
    return centers.join(scores, "k").crossJoin(best).select(
        "k", "centers", "cost", "silhouette", (F.col("k") == F.col("best_k")).alias("best"))


def squared_distance(segment: Segment, amount: Column, actions: Column) -> Column:
    return (amount - F.lit(segment.center_amount)) ** 2 + (actions - F.lit(segment.center_actions)) ** 2


def nearest(segments: list[Segment], amount: Column, actions: Column) -> Column:
    """Number of the nearest centre (squared Euclidean), ties to the lower number."""
    candidates = F.array(
        *[
            F.struct(
                squared_distance(s, amount, actions).alias("d"),
                F.lit(s.cluster).alias("cluster"),
            )
            for s in segments
        ]
    )
    return F.array_min(candidates)["cluster"].cast("int")


def assign(features: DataFrame, segments: list[Segment]) -> DataFrame:
    """Every user with the number of its nearest segment."""
    return features.select(
        "user_id", "amount", "action_num", nearest(segments, F.col("amount"), F.col("action_num")).alias("cluster")
    )


def summary(assigned: DataFrame, segments: list[Segment]) -> DataFrame:
    """One row per segment: centre, member count, k and status."""
    spark = assigned.sparkSession
    centers = spark.createDataFrame(
        [(s.cluster, s.center_amount, s.center_actions) for s in segments],
        "cluster int, center_amount double, center_actions double",
    )
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
    return (
        centers.join(counts, "cluster", "left")
        .select(
            "cluster", "center_amount", "center_actions",
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            F.lit(len(segments)).cast("int").alias("k"),
            F.lit("success").alias("status"),
        )
    )
