"""Jobs: seeded synthetic traffic sized like the observed traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.operators.layouts import read_layout
from spendflow.sources import synthetic as syn
from spendflow.sources.tables import slot_layouts, transactions


def _domains(spark: SparkSession, base_dir: str, layout: str) -> dict[str, list[str]]:
    domains: dict[str, list[str]] = {}
    for s in read_layout(slot_layouts(spark, base_dir), layout):
        domains.setdefault(s.dimension, []).append(s.member)
    return domains


def _observed_rows(spark: SparkSession, base_dir: str) -> int:
    return transactions(spark, base_dir).count()


def synthetic_transactions(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` seeded transactions over the full20 domains (default: as many as observed)."""
    rows = _observed_rows(spark, base_dir) if n is None else n
    return syn.transactions(spark, rows, seed, _domains(spark, base_dir, "full20"))


def synthetic_legacy_records(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42,
                             start: str = "2026-03-02 00:00:00") -> DataFrame:
    """``n`` seeded legacy-shape records over the compact16 domains."""
    rows = _observed_rows(spark, base_dir) if n is None else n
    return syn.legacy_records(spark, rows, seed, start, _domains(spark, base_dir, "compact16"))
