"""Positional spend-vector layouts.

A layout maps 1-based slots to (dimension, member) pairs, e.g. ``full20``
(eight cities, two genders, four payments, six goods types) or
``compact16`` (the first four cities, then the same).  Layouts are tiny
lookup tables; a job reads the one it needs once, with a hard size bound,
and turns it into literal column expressions -- the same thing ``pivot``
does with its values -- so the aggregation stays a single hash aggregate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.schema import SPEND_DIMENSIONS

MAX_SLOTS = 256
"""Largest layout a job accepts; a layout is a dashboard vector, not data."""


class Slot(NamedTuple):
    slot: int
    dimension: str
    member: str


def read_layout(layouts: DataFrame, name: str, dimensions=SPEND_DIMENSIONS) -> list[Slot]:
    """Slots of layout ``name`` in slot order, checked for size and shape."""
    rows = (
        layouts.where(F.col("layout") == name)
        .select("slot", "dimension", "member")
        .dropDuplicates(["slot"])
        .orderBy("slot")
        .limit(MAX_SLOTS + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"layout {name!r} has no slots")
    if len(rows) > MAX_SLOTS:
        raise ValueError(f"layout {name!r} has more than {MAX_SLOTS} slots")
    slots = [Slot(int(r["slot"]), r["dimension"], r["member"]) for r in rows]
    for s in slots:
        if s.dimension not in dimensions:
            raise ValueError(f"layout {name!r} slot {s.slot}: unknown dimension {s.dimension!r}")
    return slots


def layout_frame(spark, slots: list[Slot]) -> DataFrame:
    """The slots as a small DataFrame (slot, dimension, member)."""
    return spark.createDataFrame(
        [tuple(s) for s in slots], "slot int, dimension string, member string"
    )
