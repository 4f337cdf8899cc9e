import random
import re

from bizcal.llm import shared_keys
from bizcal.llm.passages import remove_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - window + 1):
            key = tuple(w[a:a + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = {a + j for a in range(len(w) - window + 1) if i is not None and first[tuple(w[a:a + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return sorted(out, key=str)


def test_equals_comparing_every_window(spark, sf001, monkeypatch):
    monkeypatch.setattr(shared_keys.text_blocks, "__defaults__", (30_000,))
    rng = random.Random(4)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    passage = " ".join(f"p{i}" for i in range(40))
    rows += [(1000 + i, " ".join(rng.choices("abc", k=30)) + f"\n{passage} {i} " + passage[:60]) for i in range(150)]
    rows += [(2000, None), (2001, ""), (None, passage), (None, None), (1005, passage), (1005, passage), (-4, passage[9:]), (3000, "a " * 70000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS id")
    for window in (13, 5):
        assert sorted(map(tuple, remove_passages(docs, window).collect()), key=str) == expected(rows, window)
    assert remove_passages(docs.limit(0)).count() == 0
