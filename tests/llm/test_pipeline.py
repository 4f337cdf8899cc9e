"""Each stage of the corpus pipeline acts on all that the one before it kept."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from bizcal.llm.storage import stored


def test_stages_hand_on_whole_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    before, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, before, sf001), "stage")
        kept[name] = {r[0] for r in after.select("doc_id").collect()}
        assert kept[name] <= {r[0] for r in before.select("doc_id").collect()} and kept[name]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == documents.columns and after.count() == len(kept[name])
            before = after
        if name == "quality rules":
            assert min(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in after.collect()) >= 50
            assert after.select("text").distinct().count() < after.count()  # copies are still there
        if name == "near duplicates":
            assert after.select("text").distinct().count() == after.count()
        if name == "personal data":
            assert after.filter(F.col("text").rlike(r"[\w.]+@\w+\.\w+")).count() == 0 < documents.filter("text LIKE '%@%'").count()
            assert after.filter(F.length("text") != F.col("n_chars")).count() == 0
    assert len(kept["quality rules"]) > len(kept["near duplicates"]) == len(kept["personal data"]) > len(kept["mixture"])
    assert kept["sequences"] == kept["mixture"]
    assert after.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).filter("n > 2048 OR n <> end").count() == 0


def test_empty_table(spark, tmp_path, sf001):
    spark.read.parquet(f"{sf001}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
