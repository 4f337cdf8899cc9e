import random

import numpy as np

from bizcal.llm import substrings
from bizcal.llm.buffers import PrefixHash
from bizcal.llm.substrings import remove_substrings
from bizcal.llm.suffixes import repeats_previous, sort_suffixes


def expected(rows, length):
    """The same account from a dictionary of every window."""
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1 if i is not None else 0):
            if data[a:a + length] in seen:
                gone[a:a + length] = True
            seen.add(data[a:a + length])
        spans = int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum())
        out.append((i, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def test_suffixes_are_sorted_by_their_bytes():
    rng = random.Random(2)
    data = bytes(rng.choices(b"ab", k=900)) * 2 + b"a" * 300 + bytes(rng.choices(b"abc", k=300))
    at, buffer = np.arange(len(data) - 40), np.frombuffer(data, np.uint8)
    ordered = sort_suffixes(buffer, PrefixHash(buffer), at, 40)
    assert ordered.tolist() == sorted(at.tolist(), key=lambda i: (data[i:i + 40], i))
    windows = [data[i:i + 40] for i in ordered]
    assert repeats_previous(buffer, PrefixHash(buffer), ordered, 40).tolist() == [False] + [a == b for a, b in zip(windows, windows[1:])]


def test_equals_looking_up_every_window(spark, sf001, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 40_000)
    rng = random.Random(5)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    passage = " ".join(f"é{i}" for i in range(60))
    rows += [(10_000 + i, "".join(rng.choices("abc ", k=rng.randrange(90))) + passage[rng.randrange(30):] + str(i) * 3) for i in range(150)]
    rows += [(20_000 + i, "ab" * rng.randrange(20, 300)) for i in range(20)]
    rows += [(30_000, None), (30_001, ""), (None, passage), (None, None), (10_005, passage), (10_005, passage), (-4, passage[9:]), (30_002, "x" * 99_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS id")
    for length in (100, 32):
        assert sorted(map(tuple, remove_substrings(docs, length).collect()), key=str) == expected(rows, length)
    assert remove_substrings(docs.limit(0)).count() == 0
