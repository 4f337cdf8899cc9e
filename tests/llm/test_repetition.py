import re
from collections import Counter

from pyspark.sql import functions as F

from bizcal.llm.repetition import COLUMN, keep_by_repetition, repetition_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text, lengths=(5, 7, 10)):
    """The same measures, word by word."""
    text = text or ""
    words = WORD.findall(text)

    def inside(n):
        windows = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        twice = {w for w, k in Counter(windows).items() if k > 1}
        return {i + j for i, w in enumerate(windows) if w in twice for j in range(n)}

    seen, dup, chars = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup += 1
                chars += sum(map(len, WORD.findall(line)))
            seen.add(line)
    out = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
           "n_dup_lines": dup, "n_repeat_words": len(inside(3)), "dup_line_chars": chars}
    return out | {f"dup_chars_{n}": sum(len(words[i]) for i in inside(n)) for n in lengths}


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b c a b c", "x\nx\nx", " x\nx\n\tx \n x", "é è ü\r\né è ü\r\n", "a\n\na\n", "word" * 9000,
    "one two three four five six seven eight nine ten " * 3, "a b a b a b", "#*$%&|<> ##", "end without break\nend without break",
]


def test_measures_equal_word_by_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    for r in repetition_measures(docs.union(odd).union(odd)).collect():
        assert r[COLUMN].asDict() == expected(r.text), r.text and r.text[:60]


def test_rules_keep_varied_text_and_drop_repeats(spark):
    varied = " ".join(f"w{i}" for i in range(80))
    rows = [(1, varied, None), (2, "same five words come again " * 30, 1), (3, "short text", 2), (4, None, 3),
            (None, varied, 4), (1, varied, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition int")
    kept = keep_by_repetition(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select(F.coalesce("doc_id", F.lit(0))).toPandas().iloc[:, 0]) == [0, 1, 1]
    assert keep_by_repetition(docs.limit(0)).count() == 0
