"""Row selection that keeps expensive expressions evaluated once.

When a filter tests a column computed by an expensive expression (a JSON
parse, say), Spark's predicate push-down substitutes the expression into
the filter below the projection, so it runs again for the test.
Emitting the row through a generator -- zero or one element -- keeps the
test on the already computed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_if(condition: Column, *columns: Column | str) -> Column:
    """A generator yielding ``struct(columns)`` once when ``condition`` holds, else nothing.

    Use as ``df.select(keep_if(cond, F.col("a"), ...))``; the struct's fields
    become the output columns.
    """
    return F.inline(F.when(condition, F.array(F.struct(*columns))).otherwise(F.array()))
