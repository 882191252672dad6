"""Laws that hold whatever the data: slot sums, partition independence."""

import pytest
from pyspark.sql import functions as F

from spendflow.operators import measures, report, spend
from spendflow.operators.layouts import read_layout
from spendflow.schema import CITY_MEMBERS, GENDER_MEMBERS, GOODS_MEMBERS, PAYMENT_MEMBERS
from spendflow.sources.tables import slot_layouts, transactions
from tests.compare import rows_of_spark


def test_each_dimension_sums_to_the_batch_total_on_clean_rows(spark, sf001):
    records = transactions(spark, sf001)
    clean = records.where(
        F.col("city").isin(*CITY_MEMBERS) & F.col("gender").isin(*GENDER_MEMBERS)
        & F.col("payment").isin(*PAYMENT_MEMBERS) & F.col("goods_type").isin(*GOODS_MEMBERS)
    )
    slots = read_layout(slot_layouts(spark, sf001), "full20")
    per_dim = spend.spend_vector(clean, slots).groupBy("batch_id", "dimension").agg(F.sum("total_amount").alias("s"))
    totals = clean.groupBy("batch_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("t"))
    mismatches = per_dim.join(totals, "batch_id").where(F.col("s") != F.col("t"))
    assert per_dim.count() == 4 * totals.count()
    assert mismatches.count() == 0


@pytest.mark.parametrize("job", ["spend_vector", "full_report", "running_totals", "city_ranking"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    records = transactions(spark, sf0001)
    slots = read_layout(slot_layouts(spark, sf0001), "full20")
    build = {
        "spend_vector": lambda df: spend.spend_vector(df, slots),
        "full_report": report.report,
        "running_totals": measures.running_totals,
        "city_ranking": lambda df: measures.city_ranking(df, slots),
    }[job]
    one = sorted(rows_of_spark(build(records.coalesce(1))), key=repr)
    many = sorted(rows_of_spark(build(records.repartition(13, "user_id"))), key=repr)
    assert one == many
