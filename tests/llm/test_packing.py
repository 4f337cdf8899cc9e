import itertools
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bizcal.llm.packing import fullest_subset, minimum_slack_plan, pack, pack_documents, token_pieces
from bizcal.llm.pretokens import joined_ids, load_tokenizer, vocabulary_path


def check_places(rows, capacity):
    """Sequences are gapless from 0 and not overfull; returns how many there are."""
    by_sequence = defaultdict(list)
    for length, sequence, offset in rows:
        by_sequence[sequence].append((offset, length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_fullest_subset_equals_trying_all():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        room = rng.randint(0, 60)
        best = max(s for n in range(len(items) + 1) for c in itertools.combinations(items, n) if (s := sum(c)) <= room)
        counts = {k: items.count(k) for k in items}
        chosen = fullest_subset(counts, room)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(0 < n <= counts[k] for k, n in chosen.items())


def test_plan_uses_every_piece_and_is_nearly_full():
    rng = random.Random(5)
    counts = Counter(min(2048, int(rng.lognormvariate(6.3, 0.9)) + 1) for _ in range(50_000))
    plan = minimum_slack_plan(counts, 2048)
    used = defaultdict(int)
    for lengths, times in plan:
        assert sum(k * n for k, n in lengths.items()) <= 2048
        for k, n in lengths.items():
            used[k] += n * times
    assert used == counts
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert sum(p.sequences for p in plan) <= 1.001 * least + 1


def test_pack_handles_ties_nulls_and_unusable_lengths(spark):
    rows = [(1, 10), (1, 10), (None, 10), (2, None), (3, 0), (4, 21), (5, 20), *((i, 7) for i in range(50))]
    placed = pack(spark.createDataFrame(rows, "k long, length int"), 20, ["k"]).collect()
    assert len(placed) == len(rows)
    assert [r.k for r in placed if r.sequence_id is None] and {r.k for r in placed if r.sequence_id is None} == {2, 3, 4}
    assert check_places([(r.length, r.sequence_id, r.offset) for r in placed if r.sequence_id is not None], 20) == 28
    assert pack(spark.createDataFrame([], "k long, length int"), 20, ["k"]).count() == 0


def test_documents_come_back_from_their_pieces(spark, sf001):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "very long " * 9000)], docs.schema))
    placed = pack_documents(docs, path, with_ids=True).collect()
    ids = defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    for r in docs.collect():
        assert ids[r.doc_id] == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    sequences = check_places([(r.length, r.sequence_id, r.offset) for r in placed], 2048)
    assert sequences <= 1.02 * sum(r.length for r in placed) / 2048 + 1


def test_strings_encoded_together_get_the_ids_they_get_alone():
    tokenizer = load_tokenizer(vocabulary_path("word_bpe_49k.json"))
    strings = [" a", "\n\n b", "<|endoftext|>", " x<|endoftext|> y", "", " ", " ̈a", "́b", "ﬁn é", "日本語", "İI", "\x85", "'s", "🙂🙂", "5" * 900]
    alone = [np.array(tokenizer.encode(s, add_special_tokens=False).ids, "<u4").tobytes() for s in strings]
    assert joined_ids(tokenizer, strings) == alone


def test_memory_for_tokens_does_not_grow_with_the_batch(spark, monkeypatch):
    docs, functions = spark.createDataFrame([(1, "")], "doc_id long, text string"), []
    original = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: functions.append(function) or original(self, function, schema))
    token_pieces(docs, vocabulary_path("word_bpe_49k.json"), 2048)
    text = "one of many words " * 500
    batch = pa.RecordBatch.from_pydict({"id": range(2000), "text": [text] * 2000})
    tracemalloc.start()
    try:
        pieces = sum(len(part) for part in functions[0]([batch]))
        assert pieces >= 2000 and tracemalloc.get_traced_memory()[1] < 2000 * len(text)
    finally:
        tracemalloc.stop()
