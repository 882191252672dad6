"""Spend vectors on the wire: JSON arrays of numbers.

Decoding parses each message once into a VARIANT and reads elements with
``try_variant_get``, so cut-off text, objects and quoted or non-numeric
elements never raise; they are classified or coerced instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.json import is_number_text, whole_document
from spendflow.functions.rows import keep_if

NUMERIC_SHAPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def elements(messages: DataFrame, value: Column) -> Column:
    """The elements of a JSON array as variants; null for anything else."""
    return F.try_variant_get(whole_document(messages, value), "$", "array<variant>")


def is_number(e: Column) -> Column:
    return F.schema_of_variant(e).rlike(NUMERIC_SHAPE)


def strict_number(e: Column) -> Column:
    """A JSON number as double, null for JSON null."""
    return F.try_variant_get(e, "$", "double")


def lenient_number(e: Column) -> Column:
    """A number, or text holding a finite number; everything else reads 0."""
    text = F.try_variant_get(e, "$", "string")
    value = F.when(is_number_text(text), text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def decode_vectors(messages: DataFrame) -> DataFrame:
    """One row per element of every all-numeric vector message.

    Output: partition, offset, position (1-based), value (null for a JSON
    null).  Arrays holding anything but numbers and nulls give no rows.
    """
    parsed = messages.select("partition", "offset", elements(messages, F.col("value")).alias("_els"))
    numeric = F.forall(F.col("_els"), lambda e: F.is_variant_null(e) | is_number(e))
    valid = F.when(F.col("_els").isNotNull() & numeric, F.col("_els"))
    return parsed.select(
        "partition",
        "offset",
        F.posexplode(valid).alias("_pos", "_e"),
    ).select(
        "partition",
        "offset",
        (F.col("_pos") + 1).cast("int").alias("position"),
        strict_number(F.col("_e")).alias("value"),
    )


def coerced_vectors(messages: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Every JSON-array message with its elements read leniently as doubles.

    Adds ``vector`` (array<double>) and ``slots`` (its length); rows whose
    value is not a JSON array are dropped, or have null in both columns with
    ``keep_unreadable``.
    """
    parsed = messages.withColumn("_els", elements(messages, F.col("value")))
    return parsed.select(
        keep_if(
            F.lit(True) if keep_unreadable else F.col("_els").isNotNull(),
            *[F.col(c) for c in messages.columns],
            F.transform("_els", lenient_number).alias("vector"),
            F.when(F.col("_els").isNotNull(), F.size("_els")).cast("int").alias("slots"),
        )
    )


def coerce_slots(messages: DataFrame, width: int = 20) -> DataFrame:
    """Slots 1..width of every JSON-array message as numbers, 0 when unreadable."""
    vectors = coerced_vectors(messages)
    positions = F.sequence(F.lit(1), F.lit(width))
    return vectors.select(
        "partition",
        "offset",
        F.posexplode(
            F.transform(positions, lambda i: F.coalesce(F.try_element_at("vector", i), F.lit(0.0)))
        ).alias("_pos", "value"),
    ).select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("slot"), "value")


def encode_vector(values: Column) -> Column:
    """A numeric array as JSON text, e.g. ``[1.5,20.25]``."""
    return F.to_json(values)
