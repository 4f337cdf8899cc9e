import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from bizcal.llm import jobs
from bizcal.llm.decontamination import find_contamination, without_spans
from bizcal.llm.fm_index import FmIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spelled(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, window):
    phrases = {}
    for item, text in items:
        words = WORD.findall(spelled(text))
        for a in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[a:a + window]), set()).add("(none)" if item is None else str(item))
    lengths = {len(p) for p in phrases}
    out = []
    for doc, text in docs:
        words, hit, found = list(WORD.finditer(spelled(text))), set(), set()
        plain = [m[0] for m in words]
        for n in lengths:
            for a in range(len(plain) - n + 1):
                if items_here := phrases.get(tuple(plain[a:a + n])):
                    found |= items_here
                    hit |= set(range(a, a + n))
        spans = []
        for i in sorted(hit):
            if i - 1 in hit:
                spans[-1][1] = words[i].end()
            else:
                spans.append([words[i].start(), words[i].end()])
        out.append((doc, len(words), len(hit), sorted(found), [tuple(s) for s in spans]))
    return out


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for symbols in ([7], [1, 1, 1, 1, 0], [2, 1, 2, 1, 2, 1, 9], rng.integers(1, 3, 500).tolist() + [5], [1, 2, 3] * 70 + [0]):
        assert suffix_order(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(2)
    for alphabet, size in ((1, 60), (3, 400), (40, 900)):
        text = rng.integers(0, alphabet + 1, size)
        text[0] = text[-1] = 0
        words = rng.integers(1, alphabet + 1, 300)
        starts, lengths = rng.integers(0, 290, 80), rng.integers(1, 7, 80)
        index = FmIndex(text, alphabet)
        for low, high, start, length in zip(*index.search(words, starts, lengths), starts, lengths):
            phrase = words[start:start + length].tolist()
            want = [i for i in range(size) if text[i:i + length].tolist() == phrase]
            assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == want


def made_up_rows():
    """Invented documents that quote invented benchmark items, whole, in part, changed and across their ends."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["the", "Of", "añd", "on7", "re", "IN"]) for _ in range(n))
    items = [(i, say(rng.randint(1, 40))) for i in range(10, 30)] + [(40, None), (41, ""), (42, "?!"), (None, say(12)), (10, say(15)), (43, "zebra")]
    docs = [(i, say(60)) for i in range(30)]
    docs += [(100 + i, f"x {text} y-{text}" + say(5)) for i, (_, text) in enumerate(items)]
    docs += [(200, None), (201, ""), (None, items[3][1]), (201, items[4][1]), (202, "Zebra, zebra\n\nZEBRA"), (203, "🦓 zebra🦓 été ZEBRA."), (204, say(30000))]
    return docs, items


def test_equals_comparing_every_window(spark):
    docs, items = made_up_rows()
    docs_table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS found", "'x' AS id").repartition(2)
    items_table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS item")
    for window, phrase_bytes in ((10, 1 << 20), (4, 1 << 20), (4, 700)):
        found = find_contamination(docs_table, items_table, window, phrase_bytes=phrase_bytes).collect()
        got = [(r.doc_id, r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found]
        assert sorted(got, key=str) == sorted(expected(docs, items, window), key=str)
    assert find_contamination(docs_table.limit(0), items_table).count() == 0
    assert find_contamination(docs_table, items_table.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_spans_can_be_removed(spark):
    docs = spark.createDataFrame([(1, "Über one two, three four."), (2, "été one"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one TWO"), ("b", "four")], "item_id string, text string")
    found = find_contamination(docs, items, keep_text=True).select("doc_id", without_spans(F.col("text"), F.col("spans")))
    assert sorted(map(tuple, found.collect())) == [(1, "Über , three ."), (2, "été one"), (3, None)]


def test_job_digests_item_ids(spark, sf001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ("doc_id", "text"), "benchmark": ("item_id", "text")}
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    want = [(d, n, hit, len(items), digest(items), hit > 0) for d, n, hit, items, _ in expected(read("documents"), read("benchmark"), 10)]
    assert sorted(map(tuple, jobs.document_contamination(spark, sf001).collect())) == sorted(want)
    assert any(w[5] for w in want)
