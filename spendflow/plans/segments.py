"""Jobs: per-user features and k-means spend segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.operators import segments as seg
from spendflow.session import checkpoint_root, run_folder
from spendflow.sources.tables import transactions

MODEL = "cluster int, center_amount double, center_actions double"


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: total spend, number of actions and the feature pair."""
    return seg.user_features(transactions(spark, base_dir))


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features per user, checkpointed once: fit and assignment both read them."""
    checkpoint_root(spark)
    return seg.user_features(transactions(spark, base_dir)).checkpoint(eager=True)


def user_segmentation(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1,
                      model_dir: str | None = None) -> DataFrame:
    """Fit k-means (k=3, seed 1) on unscaled features; one row per segment.

    The centres (``model``) and the per-user assignments are saved together under
    ``model_dir`` (a new folder under the checkpoint root by default).
    """
    target = model_dir or run_folder(spark, "segments")
    features = _features(spark, base_dir)
    segments = seg.fit(features, k=k, seed=seed)
    spark.createDataFrame(segments, MODEL).coalesce(1).write.mode("overwrite").parquet(f"{target}/model")
    seg.assign(features, segments).write.mode("overwrite").parquet(f"{target}/assignments")
    return seg.summary(spark.read.parquet(f"{target}/assignments"), segments)


def user_segments(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 1, model_dir: str | None = None) -> DataFrame:
    """Every user with the number of its nearest segment, by the model saved in ``model_dir`` or else a new fit."""
    if model_dir:
        saved = spark.read.parquet(f"{model_dir}/model").orderBy("cluster").collect()
        return seg.assign(seg.user_features(transactions(spark, base_dir)), [seg.Segment(*row) for row in saved])
    features = _features(spark, base_dir)
    return seg.assign(features, seg.fit(features, k=k, seed=seed))


def segment_count_study(spark: SparkSession, base_dir: str, most: int = 6, seed: int = 1) -> DataFrame:
    """Cost and silhouette of the segmentation with 2 to ``most`` segments, to judge whether three is a good number."""
    features = _features(spark, base_dir)
    return seg.study(features, seg.fit_each(features, range(2, most + 1), seed))
