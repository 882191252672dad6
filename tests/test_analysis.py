import pytest

from spendflow.plans import analysis as jobs
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["arrival_lateness", "city_payment_mix", "top_spenders", "batch_size_profile",
                                  "hourly_active_users", "repeat_shoppers", "payment_shift"])
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, name)


def test_forecasts_beat_the_day_before_and_ignore_what_follows(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from spendflow.operators.forecast import hourly_forecast
    from spendflow.sources.tables import transactions

    records = transactions(spark, sf001)
    rows = {(r.day, r.city, r.hour): r for r in hourly_forecast(records).collect()}
    actual = {(r.day, r.city, r.hour): float(r.total or 0) for r in records.groupBy(
        F.to_date("arrived_at").alias("day"), "city", F.hour("arrived_at").alias("hour")).agg(F.sum("amount").alias("total")).collect()}
    first, last = min(day for day, *_ in actual), max(day for day, *_ in actual)
    cities = {city for _, city, _ in actual if city is not None}
    assert set(rows) == {(first + dt.timedelta(days=n), city, hour) for n in range(1, (last - first).days + 2)
                         for city in cities for hour in range(24)}
    error = naive = 0
    for (day, city, hour), row in rows.items():
        assert (row.actual is None) == (day > last)
        if day <= last:
            assert float(row.actual) == actual.get((day, city, hour), 0)
            error += abs(row.forecast - float(row.actual))
            naive += abs(actual.get((day - dt.timedelta(days=1), city, hour), 0) - float(row.actual))
    assert error < 0.98 * naive
    middle = first + dt.timedelta(days=3)
    changed = records.withColumn("amount", F.when(F.to_date("arrived_at") == F.lit(middle), 1).otherwise(F.col("amount")).cast("decimal(18,2)"))
    again = {(r.day, r.city, r.hour): r.forecast for r in hourly_forecast(changed).collect()}
    assert all(again[key] == row.forecast for key, row in rows.items() if key[0] <= middle)
