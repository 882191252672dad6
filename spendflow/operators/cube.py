"""Totals and exact distinct users for every subset of several dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.money import cents, from_cents
from spendflow.sources.tables import tasks_for

ROWS_PER_TASK = 500_000
"""Rows that a task sorts by user, once for each order."""


def prefix_orders(names: Sequence[str]) -> list[tuple[str, ...]]:
    """Orders of the names such that every non-empty subset is the start of one; few of them."""
    missing = {frozenset(c) for n in range(1, len(names) + 1) for c in combinations(names, n)}
    orders = []
    while missing:
        chain = [max(missing, key=lambda subset: (len(subset), sorted(subset)))]
        while len(chain[-1]) > 1:  # one name less each time, if possible a subset that is still missing
            smaller = [chain[-1] - {name} for name in sorted(chain[-1])]
            chain.append(next((subset for subset in smaller if subset in missing), smaller[0]))
        missing -= set(chain)
        steps = [*reversed(chain)]
        orders.append(tuple(next(iter(new - old)) for old, new in zip([frozenset(), *steps], steps)))
    return orders


def cube(records: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """``total_amount``, ``count`` and ``users`` for every combination of values in every subset of ``dimensions``.

    ``dims`` names the subset, so a stored null differs from a subtotal.  A user
    counts once for each combination: rows are reduced to one per user and full
    combination, and each is marked with the subsets for which it is the first of
    its user with these values.  Marks add up like counts, so only the few full
    combinations are copied into the subsets, not rows.

    Subsets with the first dimension come first: a user's rows are dealt out by its
    value, so a very busy user is not one task.  The rows are then reduced to what
    they are without it.  That leaves a user no more rows than there are combinations
    of the other dimensions, so the remaining subsets are counted in one more pass.
    """
    names = list(dimensions)
    tasks = tasks_for(records, ROWS_PER_TASK)
    known = F.col("user_id").isNotNull()
    totals = [F.sum("cents").alias("cents"), F.sum("count").alias("count")]
    rows = records.select(
        *[value.alias(name) for name, value in dimensions.items()], "user_id", cents(F.col("amount")).alias("cents"),
        F.lit(1).alias("count"))
    absent = {name: F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in names}
    counted = []
    for fixed in (names[:1], []):
        kept = [*fixed, *names[1:]]
        rows = rows.groupBy(*kept, "user_id").agg(*totals).repartition(tasks, "user_id", *fixed)
        if not kept:
            continue
        marked, marks = first_of_user(rows, [(*fixed, *order) for order in prefix_orders(names[1:]) or [()]])
        full = marked.groupBy(*kept).agg(*totals, *[
            F.count_if(known & (F.col("marks").bitwiseAND(1 << bit) != 0)).alias(f"users_{bit}") for bit in marks.values()])
        subsets = [F.struct(
            F.lit(",".join(name for name in names if name in subset)).alias("dims"),
            *[F.col(name) if name in subset else absent[name] for name in names],
            F.col(f"users_{bit}").alias("users")) for subset, bit in marks.items()]
        counted.append(full.select("cents", "count", F.inline(F.array(*subsets))))
    users = rows.groupBy("user_id").agg(*totals)
    counted.append(users.select("cents", "count", F.lit("").alias("dims"), *absent.values(), known.cast("long").alias("users")))
    return reduce(DataFrame.unionByName, counted).groupBy("dims", *names).agg(
        from_cents(F.sum("cents")).alias("total_amount"), F.sum("count").alias("count"), F.sum("users").alias("users"))


def first_of_user(rows: DataFrame, orders: Sequence[tuple[str, ...]]) -> tuple[DataFrame, dict[frozenset[str], int]]:
    """Add ``marks``: a bit for each subset that starts one of ``orders``, set if a row is its user's first with these values."""
    marks = {}
    rows = rows.withColumn("marks", F.lit(0).cast("long"))
    for order in orders:
        # The user's row before this one, in this order; rows of one window agree in the first name.
        by_user = Window.partitionBy("user_id", order[0]).orderBy(*order[1:] or order)
        rows = rows.withColumn("before", F.lag(F.struct(*order)).over(by_user))
        differs, added = F.col("before").isNull(), F.col("marks")
        for size, name in enumerate(order, 1):
            if size > 1:
                differs |= ~F.col(name).eqNullSafe(F.col("before")[name])
            start = frozenset(order[:size])
            if start not in marks:
                bit = marks[start] = len(marks)
                added += F.when(differs, 1 << bit).otherwise(0)
        rows = rows.withColumn("marks", added).drop("before")
    return rows, marks
