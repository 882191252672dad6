import re
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spendflow.operators.cube import cube, prefix_orders
from spendflow.plans import shoppers as jobs
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["shopper_history", "purchase_funnel", "shopper_sessions", "impossible_travel", "spend_cube"])
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, name)


def test_every_subset_starts_an_order():
    orders = prefix_orders("abcde")
    starts = {frozenset(order[:size]) for order in orders for size in range(1, 6)}
    assert len(starts) == 31 and len(orders) <= 12 and all(len(set(order)) == len(order) for order in orders)


def test_busy_shopper_is_dealt_to_many_tasks(spark, sf0001):
    plan = jobs.spend_cube(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Window \[.*\], \[(user_id#[^\]]*)\]", plan)
    assert keys and all("," in key for key in keys)


def brute_force_cube(rows, names):
    groups = {}
    for *values, user, amount in rows:
        for size in range(len(names) + 1):
            for subset in combinations(range(len(names)), size):
                key = ",".join(names[i] for i in subset), *[value if i in subset else None for i, value in enumerate(values)]
                groups.setdefault(key, []).append((user, amount))
    return {key: (sum(amounts) if (amounts := [amount for _, amount in found if amount is not None]) else None, len(found),
                  len({user for user, _ in found} - {None})) for key, found in groups.items()}


@pytest.mark.parametrize("size", [1, 2, 3])
def test_cube_counts_nulls_and_repeated_rows(spark, size):
    names = ["day", "city", "goods"][:size]
    values = [(1, "a", "x"), (1, "a", None), (1, None, "x"), (2, "a", "x"), (None, None, None), (2, "", "y")]
    rows = [(*some[:size], user, amount) for some in values for user, amount in (
        ("u", Decimal("1.50")), ("u", Decimal("1.50")), (None, Decimal("2.25")), ("v" if some[0] == 1 else "w", None))]
    schema = ", ".join(f"{name} {'int' if name == 'day' else 'string'}" for name in names) + ", user_id string, amount decimal(18,2)"
    for some in rows, []:
        found = cube(spark.createDataFrame(some, schema), {name: F.col(name) for name in names}).collect()
        assert {tuple(row)[: size + 1]: tuple(row)[size + 1 :] for row in found} == brute_force_cube(some, names)
        assert len(found) == len(brute_force_cube(some, names))


def test_cube_shuffles_rows_of_shoppers_in_two_passes(spark, sf0001):
    result = jobs.spend_cube(spark, sf0001)
    result.collect()
    final_plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final_plan.splitlines() if re.search(r"Exchange hashpartitioning\(.*user_id", line)]
    assert 0 < len([line for line in shuffles if "ReusedExchange" not in line]) <= 6
