"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the links ``a``, ``b``.

    Links are turned towards smaller neighbours, first from every node's larger
    neighbours and then from its smaller ones, until each id links to its
    component's smallest.  The number of rounds grows with the logarithm of the
    longest path.
    """
    state = lambda found: found.selectExpr("count(*)", "sum(cast(xxhash64(a, b) AS decimal(38, 0)))").first()
    links = stored(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").filter("a <> b").distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.selectExpr("b AS a", "a AS b"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        large = (both.join(least, F.col("a") == F.col("of")).filter("b > a")
                 .selectExpr("b AS a", "least(a, least) AS b").distinct())
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("of"))
        links = stored(small.selectExpr("b AS a", "least AS b").union(small.selectExpr("a", "least AS b"))
                       .filter("a <> b").distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.selectExpr("a AS id", "b AS component").union(links.selectExpr("b AS id", "b AS component")).distinct()
