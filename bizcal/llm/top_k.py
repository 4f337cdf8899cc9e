"""Exact search for the largest inner products, over vectors grouped by length.

The inner product of two vectors is at most the product of their lengths.  Once
a query has k results from the longest vectors, the lowest of them sets a
cosine that a vector of any other bucket must reach.  Where that cosine is low,
only the length of a candidate is checked; where it is high, candidates must
also lie near the query in its largest coordinates.  What is left is verified
by its exact product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

PER_BUCKET = 8192
PER_BLOCK = 2048
FOCUS = 4
COORDINATE_COSINE = 0.3
SLACK = 1e-9

RESULT = "query_id long, vec_id long, score double, threshold double"


def as_matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; ties go to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return at[np.lexsort((ids[at], -scores[at]))[:k]]
    return np.lexsort((ids, -scores))


def search_bucket(queries: pd.DataFrame, bucket: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to k results per query among the bucket's vectors that reach its threshold."""
    bucket = bucket.sort_values("length", ascending=False)
    ids, lengths = bucket["id"].to_numpy(), bucket["length"].to_numpy()
    asked = as_matrix(queries["vector"], max(map(len, bucket["vector"]), default=0))
    vectors = as_matrix(bucket["vector"], asked.shape[1])
    with np.errstate(invalid="ignore", divide="ignore"):
        columns = np.nan_to_num(vectors / lengths[:, None]).T.copy()  # coordinates of unit vectors
    found = []
    for query_id, query, length, floor in zip(queries["id"], asked, queries["length"], queries["threshold"], strict=True):
        near = slice(None)
        if floor > 0:
            cosine = floor / (length * lengths[0]) * (1 - SLACK) if length and lengths[0] else np.inf
            if cosine > 1:
                continue
            near = np.arange(np.searchsorted(-lengths, -floor / length * (1 - SLACK), side="right"))
            if cosine >= COORDINATE_COSINE:
                unit = query / length
                for axis in np.argsort(-np.abs(unit))[:FOCUS]:
                    middle = unit[axis] * cosine
                    reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[axis]**2))) + SLACK
                    low = middle - reach if unit[axis] > -cosine else -np.inf  # the cone around the query may hold the axis
                    high = middle + reach if unit[axis] < cosine else np.inf
                    near = near[(columns[axis, near] >= low) & (columns[axis, near] <= high)]
        scores = vectors[near] @ query
        take = (ids[near] != query_id) & (scores >= floor)
        scores, who = scores[take], ids[near][take]
        top = best(scores, who, k)
        lowest = scores[top[-1]] if len(top) == k else -np.inf
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": who[top], "score": scores[top], "threshold": lowest}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "threshold": []})


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k largest inner products.

    Queries are the rows for which ``is_query``, a condition on the id column,
    holds.  Each is compared with every vector under another id; ties go to
    smaller ids.  Sums of whole numbers are exact below 2**53.  Rows with a
    null id, and vectors that are null or hold a null or a number that is not
    finite, take no part.  Missing trailing components count as 0.  Of several
    vectors under one id, the smallest in array order counts.

    Queries in blocks of about ``PER_BLOCK`` meet buckets of about
    ``PER_BUCKET`` vectors, so a task holds one of each, however many there are.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (
        vectors.filter(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"), numbers.alias("vector"))
        .groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    )
    valid = stored(valid, "vectors")
    total, asked = valid.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    buckets, blocks = 1 + total // PER_BUCKET, 1 + asked // PER_BLOCK
    ranged = stored(valid.repartitionByRange(buckets, F.desc("length"), "id")
                    .withColumn("bucket", F.spark_partition_id()), "buckets")
    first = ranged.agg(F.coalesce(F.min("bucket"), F.lit(0)), F.coalesce(F.max("bucket"), F.lit(0))).first()
    queries = (ranged.filter("asks").select("id", "vector", "length")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))

    def search(queries: DataFrame, low: int, high: int) -> DataFrame:
        left = queries.withColumn("bucket", F.explode(F.sequence(F.lit(low), F.lit(high))))
        right = (ranged.filter(F.col("bucket").between(low, high))
                 .select(*(F.col(c).alias(c) for c in ("id", "vector", "length", "bucket")))  # columns apart from the queries'
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
        keys = ["block", "bucket"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            lambda q, b: search_bucket(q, b, k) if len(q) and len(b) else search_bucket(q[:0], b[:0], k), RESULT)

    longest = stored(search(queries.withColumn("threshold", F.lit(float("-inf"))), first[0], first[0]), "longest")
    found = longest
    if first[1] > first[0]:
        floors = longest.groupBy(F.col("query_id").alias("id")).agg(F.max("threshold").alias("threshold"))
        rest = queries.join(floors, "id", "left").fillna(float("-inf"), ["threshold"])
        found = longest.union(search(rest, first[0] + 1, first[1]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
