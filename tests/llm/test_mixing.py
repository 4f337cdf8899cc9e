import numpy as np
from pyspark.sql import functions as F

from bizcal.llm.mixing import draw_probabilities, drawn, mix_documents, mixed_sample, rake, scale_to_keep, tempered_targets
from bizcal.llm.pretokens import load_tokenizer, vocabulary_path

VOCABULARY = vocabulary_path("word_bpe_49k.json")
TARGETS = {"source": {"a": 0.5, "b": 0.3, "(none)": 0.2}, "lang": {"en": 0.6, "de": 0.4}}


def items(spark, copies=1):
    rows = [(i, s, g, w) for i, (s, g, w) in enumerate(
        [("a", "en", 900), ("a", "de", 50), ("b", "en", 20), ("b", "de", 70), (None, "en", 5), (None, "de", 8)] * copies)]
    return spark.createDataFrame([*rows, (-1, "c", "en", 40)], "id long, source string, lang string, w long")


def shares(df, column, weight):
    sums = {r[0] or "(none)": r[1] for r in df.groupBy(column).agg(F.sum(weight)).collect() if r[1]}
    return {k: v / sum(sums.values()) for k, v in sums.items()}


def test_all_marginals_meet_their_targets(spark):
    rated = draw_probabilities(items(spark), rake(items(spark), TARGETS, "w")).withColumn("kept", F.col("w") * F.col("probability"))
    for column, want in TARGETS.items():
        got = shares(rated, column, "kept")
        assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-3 for k in want)
    assert abs(rated.agg(F.max("probability")).first()[0] - 1) < 1e-9


def test_draws_follow_the_probabilities(spark):
    many = items(spark, copies=4000)
    rated = draw_probabilities(many, rake(many, TARGETS, "w"))
    got = shares(rated.filter(drawn("probability", "id")), "lang", "w")
    assert abs(got["en"] - 0.6) < 0.05


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(3).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                               F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), "n_chars")
    both = docs.union(odd)
    mixed = mix_documents(both, VOCABULARY, keep_text=False).collect()
    assert len(mixed) == both.count() and all(0 <= r.probability <= 1 for r in mixed)
    assert len({r._topic for r in mixed}) > 1
    kept = mixed_sample(both, VOCABULARY)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {r.doc_id for r in mixed if r.drawn} - {None}
    assert np.isclose(mixed_sample(docs.limit(0), VOCABULARY).count(), 0)


def test_rare_values_do_not_lower_the_share_kept(spark):
    rows = [(i, f"s{i % 5}", ("en", "de")[i % 3 == 0], f"some words of text {i % 7}") for i in range(3000)]
    rare = [(-1, "new", "en", "one text"), (-2, "s1", "xx", "one text"), (-3, "new", "xx", "")]
    for docs in (rows, rows + rare):
        mixed = mix_documents(spark.createDataFrame(docs, "doc_id long, source string, lang string, text string"), VOCABULARY, keep=0.7, topics=2, keep_text=False)
        kept, tokens = mixed.agg(F.sum(F.col("_tokens") * F.col("probability")), F.sum("_tokens")).first()
        assert abs(kept / tokens - 0.7) < 1e-6


def test_more_values_than_the_driver_fits(spark):
    many = spark.range(120_000).selectExpr("id", "concat('site', id) AS source", "if(id % 3 = 0, 'de', 'en') AS lang", "1 + id % 5 AS w")
    factors = rake(many, tempered_targets(many, ("source", "lang"), "w"), "w")
    scale = scale_to_keep(many, factors, "w", 0.5)
    kept, words = draw_probabilities(many, factors, scale=scale).agg(F.sum(F.col("w") * F.col("probability")), F.sum("w")).first()
    assert abs(kept / words - 0.5) < 1e-6


def test_fitting_by_joins_equals_fitting_on_the_driver(spark):
    def chances(few):
        rated = draw_probabilities(items(spark), rake(items(spark), TARGETS, "w", sweeps=3, few=few))
        return np.array([r.probability for r in rated.orderBy("id").collect()])

    assert np.allclose(chances(0), chances(100))


def test_documents_are_weighed_by_tokens_and_drawn_as_a_plain_fit_says(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("drawn", F.lit("own column"))
    rows = mix_documents(docs, VOCABULARY, keep=0.5, keep_text=False).toPandas().merge(docs.select("doc_id", "text").toPandas(), on="doc_id")
    counts = [len(x.ids) for x in load_tokenizer(VOCABULARY).encode_batch(rows.text.fillna("").tolist(), add_special_tokens=False)]
    assert rows._tokens.tolist() == counts
    columns = ["source", "lang", "_topic"]
    cells = rows.fillna({"source": "", "lang": ""}).groupby(columns, as_index=False)._tokens.sum().query("_tokens > 0")
    tempered, weight = cells._tokens**0.9, cells._tokens.astype(float)
    for _ in range(500):
        for c in columns:
            weight = weight * (tempered.groupby(cells[c]).transform("sum") / tempered.sum()) / (weight.groupby(cells[c]).transform("sum") / weight.sum())
    low, high = 0.0, 1e6
    for _ in range(200):  # the scale that keeps half of all tokens
        scale = (low + high) / 2
        kept = (np.minimum(1, scale * weight / cells._tokens) * cells._tokens).sum() / cells._tokens.sum()
        low, high = (scale, high) if kept < 0.5 else (low, scale)
    want = rows.fillna({"source": "", "lang": ""}).merge(cells.assign(want=np.minimum(1, scale * weight / cells._tokens))[[*columns, "want"]], on=columns)
    assert np.allclose(want.probability, want.want, rtol=1e-3)
    # The documents really drawn hold about half of the tokens, and each language its share of them.
    drawn_rows = rows[rows.drawn]
    assert abs(drawn_rows._tokens.sum() / rows._tokens.sum() - 0.5) < 0.05
    chance = (rows._tokens * rows.probability).groupby(rows.lang).sum()
    assert np.abs(drawn_rows.groupby("lang")._tokens.sum() / drawn_rows._tokens.sum() - chance / chance.sum()).max() < 0.05
