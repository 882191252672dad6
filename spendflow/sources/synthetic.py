"""Seeded synthetic traffic, generated where it is used.

Every field is a pure function of (row id, seed, field name) through
``xxhash64``, so a given ``n`` and ``seed`` give identical rows on any
cluster layout -- unlike ``rand(seed)``, whose stream depends on how rows
are partitioned.  Rows come from ``spark.range``, so generation is spread
over the cluster and never touches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.labels import asctime
from spendflow.functions.times import parse_utc
from spendflow.schema import ACTION_MEMBERS, AGE_MEMBERS, DEVICE_MEMBERS, MONEY

BATCH_SIZE = 50
"""Records per generated batch."""


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in [0, modulus) for this row, seed and field."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulus))


def _pick(seed: int, field: str, members: Sequence[str]) -> Column:
    domain = F.array(*[F.lit(m) for m in members])
    return F.element_at(domain, (_draw(seed, field, len(members)) + 1).cast("int"))


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return rows.withColumn("batch_id", (F.col("id") / BATCH_SIZE).cast("long")).withColumn(
        "seq", F.col("id") % BATCH_SIZE
    )


def transactions(
    spark: SparkSession,
    n: int,
    seed: int,
    domains: dict[str, Sequence[str]],
    partitions: int | None = None,
) -> DataFrame:
    """``n`` full-shape transactions with uniform independent fields.

    ``domains`` gives the members of city, gender, payment and goods_type
    (for example from a slot layout); age group, device and action use the
    fixed lists.  Amounts are uniform from 1.00 to 9999.00.
    """
    user = F.lower(F.lpad(F.hex(_draw(seed, "user_id", 1 << 32)), 8, "0"))
    cents = F.lit(100) + _draw(seed, "amount", 999_900 - 100 + 1)
    return _ids(spark, n, partitions).select(
        "batch_id",
        "seq",
        user.alias("user_id"),
        _pick(seed, "gender", domains["gender"]).alias("gender"),
        _pick(seed, "age_group", AGE_MEMBERS).alias("age_group"),
        _pick(seed, "city", domains["city"]).alias("city"),
        _pick(seed, "device", DEVICE_MEMBERS).alias("device"),
        _pick(seed, "goods_type", domains["goods_type"]).alias("goods_type"),
        (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY).alias("amount"),
        _pick(seed, "payment", domains["payment"]).alias("payment"),
        _pick(seed, "action", ACTION_MEMBERS).alias("action"),
    )


def legacy_records(
    spark: SparkSession,
    n: int,
    seed: int,
    start: str,
    domains: dict[str, Sequence[str]],
    interval_seconds: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` legacy-shape records: integer amounts, phones and asctime times.

    Batch ``b`` is stamped ``start + b * interval_seconds`` (``start`` is
    'yyyy-MM-dd HH:mm:ss' in UTC), so times
    never precede ``start``.  Phones have 5 to 11 digits, leading zeros kept.
    """
    digits = (F.lit(5) + _draw(seed, "phone_len", 7)).cast("int")
    number = F.format_string("%011d", _draw(seed, "phone", 100_000_000_000))
    phone = F.substr(number, F.lit(12) - digits, digits)
    when = parse_utc(F.lit(start), "yyyy-MM-dd HH:mm:ss") + F.make_dt_interval(secs=(F.col("batch_id") * interval_seconds))
    return _ids(spark, n, partitions).select(
        "batch_id",
        "seq",
        _pick(seed, "gender", domains["gender"]).alias("gender"),
        phone.alias("phone"),
        _pick(seed, "city", domains["city"]).alias("city"),
        _pick(seed, "goods_type", domains["goods_type"]).alias("goods_type"),
        _draw(seed, "amount", 10_000).cast("long").alias("amount"),
        _pick(seed, "payment", domains["payment"]).alias("payment"),
        asctime(when).alias("consume_time"),
    )
