"""Mixing a corpus to target shares of several attributes by proportional fitting.

Token weights are raked: the weight of every source is scaled so that sources
meet their target shares, then languages, then topics, and again, until all
hold at once.  Documents are then drawn with probabilities in proportion to the
weight of their combination, scaled to keep a given share of all tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import literal_table
from .buffers import find_words, text_bytes, text_slices
from .own_names import keep_columns
from .pretokens import id_counter, vocabulary_path
from .storage import stored
from .token_counts import row_token_counts

PROFILE_WIDTH = 32
TOPICS = 8
#: Share of all tokens that a mixture keeps.
KEEP = 0.6
#: Up to so many combinations of values are fitted on the driver, which saves many short jobs; more are fitted as tables.
FEW_COMBINATIONS = 20_000
NO_VALUE = "(none)"
VOCABULARY = "word_bpe_49k.json"
PROFILE, TOKENS, TOPIC = "_profile", "_tokens", "_topic"


def word_profiles(texts: pa.Array, width: int = PROFILE_WIDTH) -> np.ndarray:
    """Each text's relative word frequencies, hashed to ``width`` numbers of unit length."""
    words = find_words(*text_bytes(texts))
    slots = words.rows() * width + (words.hash % np.uint64(width)).astype(np.int64)
    profile = np.sqrt(np.bincount(slots, minlength=len(texts) * width).reshape(-1, width))
    length = np.linalg.norm(profile, axis=1, keepdims=True)
    return (profile / np.where(length, length, 1)).astype(np.float32)


def with_profiles(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """The rows without their text, with its ``TOKENS`` and ``PROFILE``."""
    kept = [f for f in docs.schema.fields if f.name != text_column]
    schema = T.StructType([*kept, T.StructField(TOKENS, T.LongType()), T.StructField(PROFILE, T.ArrayType(T.FloatType()))])

    def measure(batches):
        for batch in text_slices(batches, text_column):
            texts = batch.column(text_column)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(row_token_counts(texts, tokenizer_path, id_counter)),
                 pa.array(list(word_profiles(texts)), pa.list_(pa.float32()))], schema.names)

    return docs.mapInArrow(measure, schema)


def with_topics(docs: DataFrame, centers: np.ndarray, text_column: str = "text") -> DataFrame:
    """All rows with their ``TOPIC``: the number of the center nearest to the text's profile."""
    schema = T.StructType([*docs.schema.fields, T.StructField(TOPIC, T.LongType())])

    def number(batches):
        for batch in text_slices(batches, text_column):
            found = nearest(word_profiles(batch.column(text_column)), centers)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], schema.names)

    return docs.mapInArrow(number, schema)


def nearest(profiles: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers**2).sum(1) - 2 * profiles.astype(float) @ centers.T, axis=1)


def topic_centers(profiles: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centers of ``topics`` clusters of all profiles; fewer where there are fewer different ones."""
    if topics < 2 or profiles.isEmpty():
        return np.zeros((1, PROFILE_WIDTH))
    model = KMeans(k=topics, seed=1, maxIter=10).fit(profiles.select(array_to_vector(PROFILE).alias("features")))
    return np.array(model.clusterCenters())


def category(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def combinations(items: DataFrame, columns: Iterable[str], weight: str) -> DataFrame:
    """The weight of each combination of values as ``_sum``; those without weight are left out."""
    return items.groupBy(*(category(c).alias(c) for c in columns)).agg(F.sum(weight).cast("double").alias("_sum")).filter("_sum > 0")


def tempered_targets(items: DataFrame, columns: Sequence[str], weight: str, power: float = 0.9) -> dict[str, DataFrame]:
    """Target shares per column, as ``value`` and ``share``, between the present ones (power 1) and more equal ones.

    Combinations are tempered and then summed by column, so some mixture of the
    combinations that exist meets all targets at once.
    """
    cells = stored(combinations(items, columns, weight).withColumn("_sum", F.pow("_sum", F.lit(power))), "tempered")
    total = cells.agg(F.sum("_sum")).first()[0]
    return {c: cells.groupBy(F.col(c).alias("value")).agg((F.sum("_sum") / F.lit(total)).alias("share")) for c in columns}


def value_table(spark: SparkSession, numbers: Mapping[str, float], name: str) -> DataFrame:
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(name, T.DoubleType())])
    return literal_table(spark, list(numbers.items()) or [(None, 0.0)], schema)


def rake(items: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], weight: str, sweeps: int = 200,
         tolerance: float = 1e-6, few: int = FEW_COMBINATIONS) -> dict[str, DataFrame]:
    """Per attribute a table of ``value`` and ``factor``; the factors' product, times ``weight``, meets every target share.

    ``targets`` maps columns to shares per value as text, null as ``NO_VALUE``,
    or to a table of ``value`` and ``share``.  Values without a target get no
    factor, which counts as 0.  Targets of values that hold no weight can't be
    met; the others then share theirs.  Only sums per combination of values are
    fitted: on the driver if there are ``few``, else by joins.
    """
    shares = {c: (t if isinstance(t, DataFrame) else value_table(items.sparkSession, t, "share")).filter("share > 0")
              for c, t in targets.items()}
    cells = combinations(items, shares, weight)
    for c, share in shares.items():
        cells = cells.join(share.select(F.col("value").alias("_value")), F.col(c) == F.col("_value"), "left_semi")
    cells = stored(cells, "combinations")
    rows = cells.limit(few + 1).collect()
    fit = fit_tables if len(rows) > few else fit_rows
    return fit(cells if len(rows) > few else rows, shares, sweeps, tolerance)


def fit_rows(rows: list[Row], shares: Mapping[str, DataFrame], sweeps: int, tolerance: float) -> dict[str, DataFrame]:
    """Factors for the sums in ``rows``."""
    values, at, wanted = {}, {}, {}
    for c, share in shares.items():
        values[c], at[c] = np.unique(np.array([r[c] for r in rows], object), return_inverse=True)
        known = value_table(share.sparkSession, dict.fromkeys(values[c], 0.0), "unused").select(F.col("value").alias("_value"))
        found = dict(share.join(F.broadcast(known), F.col("value") == F.col("_value"), "left_semi").select("value", "share").collect())
        wanted[c] = np.array([found[v] for v in values[c]], float)
    fitted = np.array([r["_sum"] for r in rows], float)
    factors = {c: np.ones(len(values[c])) for c in shares}
    for _ in range(sweeps if rows else 0):
        furthest = 0.0
        for c in shares:
            sums = np.bincount(at[c], fitted, len(values[c]))
            change = wanted[c] / wanted[c].sum() / (sums / sums.sum())
            factors[c] *= change
            fitted *= change[at[c]]
            furthest = max(furthest, np.abs(change - 1).max())
        if furthest < tolerance:
            break
    return {c: F.broadcast(value_table(shares[c].sparkSession, dict(zip(values[c], factors[c].tolist(), strict=True)), "factor")) for c in shares}


def fit_tables(cells: DataFrame, shares: Mapping[str, DataFrame], sweeps: int, tolerance: float) -> dict[str, DataFrame]:
    """Factors for any number of sums: each step sums the cells by one attribute under the others' factors."""
    factors = {}
    for c, share in shares.items():
        present = share.join(cells.select(F.col(c).alias("_value")).distinct(), F.col("value") == F.col("_value"), "left_semi")
        present = stored(present.select("value", "share", F.lit(1.0).alias("factor")), "factors")
        total = present.agg(F.sum("share")).first()[0]
        factors[c] = present.withColumn("share", F.col("share") / F.lit(total))
    for _ in range(sweeps):
        furthest = 0.0
        for c in shares:
            others = {o: f.select("value", "factor") for o, f in factors.items() if o != c}
            sums = (weighted(cells, others, "_factor").groupBy(F.col(c).alias("_value"))
                    .agg(F.sum(F.col("_sum") * F.col("_factor")).alias("_fitted")))
            found = F.col("share") / F.col("_fitted")
            step = stored(factors[c].join(sums, F.col("value") == F.col("_value"))
                          .select("value", "share", found.alias("factor"), F.abs(found / F.col("factor") - 1).alias("moved")), "factors")
            furthest = max(furthest, step.agg(F.max("moved")).first()[0])
            factors[c] = step.drop("moved")
        if furthest < tolerance:
            break
    return {c: f.select("value", "factor") for c, f in factors.items()}


def weighted(items: DataFrame, factors: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Add the product of each row's factors."""
    columns, product = items.columns, F.lit(1.0)
    for i, (column, table) in enumerate(factors.items()):
        table = table.select(F.col("value").alias(f"_value{i}"), F.col("factor").alias(f"_by{i}"))
        items = items.join(table, category(column) == F.col(f"_value{i}"), "left")
        product = product * F.coalesce(F.col(f"_by{i}"), F.lit(0.0))
    return items.select(*columns, product.alias(name))


def scale_to_keep(items: DataFrame, factors: Mapping[str, DataFrame], weight: str, share: float) -> float:
    """What to multiply factors by so that ``share`` of all weight is kept, with chances limited to 1.

    Each step solves for the combinations that are not kept whole yet, so the
    scale only grows and ends after a few steps.  Combinations without weight
    have no say.
    """
    cells = stored(weighted(combinations(items, factors, weight), factors, "_factor").select("_sum", "_factor"), "combinations")
    wanted, scale = share * (cells.agg(F.sum("_sum")).first()[0] or 0.0), 0.0
    while True:
        whole = F.col("_factor") * scale >= 1
        kept, rest = cells.agg(F.sum(F.when(whole, F.col("_sum")).otherwise(0.0)),
                               F.sum(F.when(whole, 0.0).otherwise(F.col("_sum") * F.col("_factor")))).first()
        if not rest or (wanted - kept) / rest <= scale * (1 + 1e-12):
            return scale
        scale = (wanted - kept) / rest


def draw_probabilities(items: DataFrame, factors: Mapping[str, DataFrame], name: str = "probability",
                       scale: float | None = None) -> DataFrame:
    """Add the chance to keep each row: its factors times ``scale``, at most 1.

    Without a scale the most wanted combination is kept whole and the others in
    proportion, which meets all targets but may keep little.
    """
    rated = weighted(items, factors, name)
    if scale is None:
        present = weighted(items.select(*factors).distinct(), factors, "_factor")
        scale = 1 / (present.agg(F.max("_factor")).first()[0] or 1.0)
    return rated.withColumn(name, F.least(F.lit(1.0), F.col(name) * scale))


def drawn(probability: str, *key_columns: str, seed: int = 1) -> Column:
    """A repeatable draw by the hash of a row's key; rows with equal keys share one fate."""
    share = F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(1 << 40)) / float(1 << 40)
    return share < F.col(probability)


def mix_documents(docs: DataFrame, tokenizer_path: str | None = None, attributes: Sequence[str] = ("source", "lang"), power: float = 0.9,
                  topics: int = TOPICS, keep: float = KEEP, id_column: str = "doc_id", text_column: str = "text",
                  keep_text: bool = True) -> DataFrame:
    """All rows with their ``TOPIC``, ``probability`` and whether they are ``drawn``.

    Targets are the tempered shares of each attribute and of the topics, in
    tokens of the given vocabulary, by default ``VOCABULARY``.  ``keep`` is the share of all tokens to
    draw; combinations too rare for their target are kept whole.  Topics are
    clusters of all texts' word profiles.  Null attributes are a value of their
    own; null and empty texts weigh nothing and share the fate of their
    combination.  Without ``keep_text`` the rows carry their number of
    ``TOKENS`` instead of the text, and texts are read once.  Columns that
    already have the name of a result are replaced.
    """
    tokenizer_path = tokenizer_path or vocabulary_path(VOCABULARY)
    docs = docs.drop(PROFILE, TOPIC, TOKENS, "probability", "drawn")
    profiles = stored(with_profiles(docs.select(id_column, *attributes, text_column), tokenizer_path, text_column), "profiles")
    centers = topic_centers(profiles.filter(F.col(TOKENS) > 0), topics)

    def number(vectors):
        for batch in vectors:
            flat = batch.column(PROFILE).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(nearest(flat, centers))], light.names)

    light = T.StructType([*profiles.schema.fields[:-1], T.StructField(TOPIC, T.LongType())])
    items = stored(profiles.mapInArrow(number, light), "topics")
    targets = tempered_targets(items, (*attributes, TOPIC), TOKENS, power)
    factors = rake(items, targets, TOKENS)
    rows = with_topics(docs, centers, text_column) if keep_text else items
    scale = scale_to_keep(items, factors, TOKENS, keep)
    return draw_probabilities(rows, factors, scale=scale).withColumn("drawn", drawn("probability", id_column))


def mixed_sample(docs: DataFrame, tokenizer_path: str | None = None, attributes: Sequence[str] = ("source", "lang"),
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are drawn, unchanged."""
    return keep_columns(docs, lambda plain, names: mix_documents(
        plain, tokenizer_path, [names[a] for a in attributes], id_column=names[id_column], text_column=names[text_column]).filter("drawn"))
