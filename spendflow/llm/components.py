"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two columns of integer node numbers, in any order and with
    repeats; links of a node to itself or to null are ignored.  Each pass
    hangs every node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until all links point at the smallest node of their
    component.  The number of passes grows with the logarithm of the largest
    component; nothing but a count and a checksum reaches the driver.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = saved(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        seen = state
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = larger.where("u > v").distinct()
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        smaller = hung.join(smallest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("link")).select("link.*")
        links = saved(smaller.where("u > v").distinct(), "links")
