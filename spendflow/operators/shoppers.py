"""What single shoppers did over time: attribute history, purchase funnel, visits and impossible travel.

One shopper can hold a large share of all rows, so rows are reduced to one per
shopper and moment before anything is put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents
from spendflow.schema import ACTION_MEMBERS

ATTRIBUTES = ("gender", "age_group", "city", "device")
EARTH_RADIUS_KM = 6371


def attribute_history(records: DataFrame) -> DataFrame:
    """Versions of each shopper's attributes, with the time from and to which each held.

    At every arrival an attribute has the last value seen so far; a version starts
    at the first arrival and wherever one of them changed.  Missing values change
    nothing, and the last version has no end.
    """
    order = F.struct("batch_id", "seq")
    moments = records.where("user_id is not null").groupBy("user_id", "arrived_at").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name) for name in ATTRIBUTES])
    by_time = Window.partitionBy("user_id").orderBy("arrived_at")
    known = moments.select("user_id", "arrived_at", F.struct(
        *[F.last(name, ignorenulls=True).over(by_time).alias(name) for name in ATTRIBUTES]).alias("now"))
    before = F.lag("now").over(by_time)
    changed = known.withColumn("new", before.isNull() | ~F.col("now").eqNullSafe(before)).where("new")
    return changed.select(
        "user_id", F.row_number().over(by_time).cast("long").alias("version"), F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_time).alias("valid_to"), "now.*")


def funnel(records: DataFrame, stages: list[str] = ACTION_MEMBERS) -> DataFrame:
    """How many shoppers reach each stage for each goods type, passing the stages in order.

    A stage is reached at its earliest row that is no earlier than the stage
    before.  Each stage reads its own rows and joins them to those who got so far.
    """
    rows = records.where("user_id is not null and ts is not null")
    key = ["user_id", "goods_type"]
    reached = [rows.where(F.col("action") == stages[0]).groupBy(*key).agg(F.min("ts").alias("since"))]
    for stage in stages[1:]:
        so_far = reached[-1].select(F.col("user_id").alias("user"), F.col("goods_type").alias("goods"), "since")
        passed = (F.col("user_id") == F.col("user")) & F.col("goods_type").eqNullSafe(F.col("goods")) & (F.col("ts") >= F.col("since"))
        reached.append(rows.where(F.col("action") == stage).join(so_far, passed).groupBy(*key).agg(F.min("ts").alias("since")))
    counts = reduce(DataFrame.unionByName, [
        at.groupBy("goods_type").agg(F.count("*").alias("users")).withColumn("stage", F.lit(i)) for i, at in enumerate(reached, 1)])
    names = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(name).alias("action")) for i, name in enumerate(stages, 1)])
    everywhere = records.select("goods_type").distinct().select("goods_type", F.inline(names))
    users = everywhere.unionByName(counts, allowMissingColumns=True).groupBy("goods_type", "stage").agg(
        F.max("action").alias("action"), F.coalesce(F.max("users"), F.lit(0)).alias("users"))
    first = F.max(F.when(F.col("stage") == 1, F.col("users"))).over(Window.partitionBy("goods_type"))
    return users.withColumn("share", F.when(first > 0, F.col("users") / first))


def visits(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each shopper's traffic cut into sessions wherever more than ``gap_minutes`` pass between two rows.

    ``abandoned`` sessions put something into the cart and neither bought nor paid
    then or later.  Copies of a row count once.
    """
    rows = records.where("user_id is not null and ts is not null").groupBy("user_id", "ts", "batch_id", "seq").agg(
        F.any_value("action").alias("action"), F.any_value(cents(F.col("amount"))).alias("cents"))

    def seen(*actions: str) -> Column:
        return F.coalesce(F.bool_or(F.col("action").isin(*actions)), F.lit(False))

    moments = rows.groupBy("user_id", "ts").agg(
        F.count("*").alias("actions"), F.sum("cents").alias("cents"), seen("pay").alias("pay"),
        seen("add_cart").alias("cart"), seen("purchase", "pay").alias("bought"))
    by_time = Window.partitionBy("user_id").orderBy("ts")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_time))
    starts = moments.withColumn("starts", F.when(pause > gap_minutes * 60_000_000, 1).otherwise(0))
    cart, bought = (F.max(F.when(F.col(name), F.col("ts"))) for name in ("cart", "bought"))
    return starts.withColumn("session", F.sum("starts").over(by_time) + 1).groupBy("user_id", "session").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("actions").alias("actions"),
        from_cents(F.sum("cents")).alias("total_amount"), F.bool_or("pay").alias("paid"),
        (cart.isNotNull() & (bought.isNull() | (bought < cart))).alias("abandoned"))


def distance_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half_chord(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half_chord(lon, to_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(records: DataFrame, coords: DataFrame, km_per_hour: float = 1000) -> DataFrame:
    """Neighbouring sightings of a shopper in two cities, further apart than anyone travels in the time between."""
    places = coords.where("lon is not null and lat is not null").select("city", "lon", "lat")
    sightings = records.where("user_id is not null and ts is not null").select("user_id", "ts", "city").distinct().join(places, "city")
    before = F.lag(F.struct("city", "ts", "lon", "lat")).over(Window.partitionBy("user_id").orderBy("ts", "city"))
    pairs = sightings.withColumn("before", before).where("city != before.city")
    km = distance_km(F.col("before.lon"), F.col("before.lat"), F.col("lon"), F.col("lat"))
    hours = (F.unix_micros("ts") - F.unix_micros("before.ts")) / F.lit(3.6e9)
    return pairs.withColumn("km", km).where(F.col("km") > hours * km_per_hour).select(
        "user_id", F.col("before.city").alias("from_city"), F.col("before.ts").alias("from_ts"),
        F.col("city").alias("to_city"), F.col("ts").alias("to_ts"), "km")
