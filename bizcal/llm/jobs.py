"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job is a function of ``(spark, root)`` that reads ``<root>/<table>.parquet``
and returns one row per document, vector or piece with a compact account of the
operator's result.  Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chat import rotate_perspectives
from .decontamination import find_contamination
from .mixing import TOKENS, TOPIC, mix_documents
from .near_duplicates import near_duplicate_groups
from .packing import pack_documents
from .passages import remove_passages
from .pii import COLUMN as PERSONAL
from .pii import FORMATS, find_personal_data
from .pretokens import vocabulary_path
from .repetition import COLUMN as REPETITION
from .repetition import repeats_too_much, repetition_measures, too_short_or_repetitive
from .substrings import remove_substrings
from .token_counts import count_tokens
from .top_k import exact_top_k


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """How much each document repeats itself, and whether the quality rules keep it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    measures = [F.col(f"{REPETITION}.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = too_short_or_repetitive()
    return repetition_measures(documents).select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & ~repeats_too_much()).alias("kept"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once per participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, root, "conversations"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """For every twentieth vector, the k others with the largest inner product, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, "embeddings").filter(finite).select("vec_id", steps.alias("embedding"))
    return exact_top_k(vectors, F.col("vec_id") % 20 == 0, k).withColumn("score", F.col("score").cast("long"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document; ``base_sha256`` digests the strictly defined kinds."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kinds: F.filter(PERSONAL, lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in FORMATS),
                        F.sha2(listed(of(FORMATS)), 256).alias("base_sha256"), listed(F.col(PERSONAL)).alias("spans"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance to enter a mixture with more even sources, languages and topics, and the draw."""
    mixed = mix_documents(read_table(spark, root, "documents"), vocabulary_path("word_bpe_49k.json"), keep_text=False)
    return mixed.select("doc_id", "source", "lang", F.col(TOPIC).alias("topic"), F.col(TOKENS).alias("n_tokens"),
                        "probability", "drawn")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the words of 13-word passages that an earlier document holds; a digest of what is left."""
    left = remove_passages(read_table(spark, root, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the bytes of 100-byte strings that occur earlier; a digest of what is left."""
    left = remove_substrings(read_table(spark, root, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates by two-word shingles; the smallest id of a group is kept."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of the items' ids."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
