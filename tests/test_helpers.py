from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents, sum_money
from spendflow.operators.spend import producer_of
from spendflow.sources import tables
from spendflow.sources.tables import spread


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    wide = spark.range(0, 1000, 1, cores + 3)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(1000))


def test_spread_bounds_the_text_of_a_partition(spark, monkeypatch):
    monkeypatch.setattr(tables, "TEXT_PER_TASK", 1000)
    texts = spark.range(0, 300, 1, 2).select(F.repeat(F.lit("x"), 100).alias("value"))
    sizes = spread(texts, "value").rdd.mapPartitions(lambda rows: [sum(len(row.value) for row in rows)]).collect()
    assert sum(sizes) == 30_000 and max(sizes) <= 2000


def test_producer_is_exact_integer_division(spark):
    ids = [0, 999_999_999, 1_000_000_000, 7_000_000_123, 9_007_199_254_740_993]
    got = [r.p for r in spark.createDataFrame([(i,) for i in ids], "batch_id long").select(producer_of().alias("p")).collect()]
    assert got == [i // 1_000_000_000 for i in ids]


def test_money_sums_are_exact(spark):
    # Made-up amounts whose double sums drift: 0.10 + 0.20 and a few large values.
    amounts = ["0.10", "0.20", "999999.99", "-0.01", None, "123456789012.34"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string").select(F.col("a").cast("decimal(18,2)").alias("a"))
    exact = df.agg(F.sum("a")).first()[0]
    assert df.agg(sum_money(F.col("a"))).first()[0] == exact
    assert df.select(from_cents(cents(F.col("a")))).collect()[4][0] is None
