import pytest

from bizcal.llm.pretokens import load_tokenizer, vocabulary_path
from bizcal.llm.token_counts import count_tokens

ODD_TEXTS = [
    "", None, "  a  b \n\n c", "x<|endoftext|> y<|endoftext|>.z <|endoftext|>", "it's, don't.'s 's", "é. café. ok", "   ",
    "　 a  b", "a)b..c ...  \t.", "日本 語。 x", "a\r\n\r\nb 12,345.67!", " ̈a  ́b", "long" * 20000, "\x1c a\x85 b",
]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_tokenizing_whole_texts(spark, sf001, vocabulary):
    path = vocabulary_path(vocabulary)
    tokenizer = load_tokenizer(path)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    both = docs.union(odd).union(odd)
    texts = {r.doc_id: r.text or "" for r in both.collect()}
    got = count_tokens(both, path).collect()
    assert len(got) == both.count()
    for r in got:
        assert r.n_bytes == len(texts[r.doc_id].encode())
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 5), (1, None, 6)], "doc_id long, text string, n_tokens int")
    path = vocabulary_path("byte_bpe_50k.json")
    assert {tuple(r) for r in count_tokens(docs, path).collect()} == {(None, 3, 2), (1, 0, 0)}
    assert count_tokens(docs.limit(0), path).count() == 0
