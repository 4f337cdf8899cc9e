from pyspark.sql import functions as F

from bizcal.llm.mixing import mix_documents, mixed_sample
from bizcal.llm.near_duplicates import one_of_each_group
from bizcal.llm.pii import find_personal_data, without_personal_data
from bizcal.llm.repetition import keep_by_repetition

TAKEN = ("drawn", "probability", "_topic", "_words", "_profile", "_personal_spans", "_repetition", "gone", "c0", "id")


def test_columns_with_the_names_of_results_stay_as_they_are(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in TAKEN))
    for step in (keep_by_repetition, without_personal_data, mixed_sample, one_of_each_group):
        kept = step(docs)
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.filter(" OR ".join(f"`{n}` <> concat('{n} ', doc_id)" for n in TAKEN)).count() == 0


def test_reports_replace_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("*", *(F.lit("old").alias(n) for n in TAKEN))
    assert dict(find_personal_data(docs).dtypes)["_personal_spans"].startswith("array")
    mixed = mix_documents(docs, topics=1)
    assert {mixed.columns.count(n) for n in ("drawn", "probability", "_topic")} == {1}
    assert mixed.filter("drawn").count() > 0 and mixed.select("_topic").distinct().count() == 1
