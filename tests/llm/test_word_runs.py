import random
import re

from bizcal.llm.word_runs import collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b + q - a >= max(24, 3 * q):
                found.setdefault((a, b + q), q)
            a = b + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def expected(rows):
    out = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {w for a, q, n in runs for w in range(a + q, a + n)}
        out.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def made_up_texts():
    """Invented loops: of many periods, broken off, nested, side by side, and some too short."""
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\t" * 700, "a b " * 12, "a b " * 11 + "a", "a a b " * 9, ("x " * 30 + "y ") * 4]
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(1, 3)):
            q = rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 90])
            root = [rng.choice(["u", "v", "wé"]) for _ in range(q)]
            words += (root * 9)[:rng.randint(2 * q, 5 * q)] + [rng.choice("abc") for _ in range(rng.randint(0, 30))]
        texts.append("  ".join(words))
    return texts


def test_equals_comparing_at_every_distance(spark):
    rows = list(enumerate(made_up_texts())) + [(None, "a b c " * 20), (None, "a b " * 20), (3, "a b " * 20), (3, "a b " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "'x' AS id").repartition(3)
    want = sorted(expected(rows), key=str)
    for tile, long_text in ((1 << 16, 1 << 20), (128, 1 << 20), (128, 0)):
        got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, tile=tile, long_text=long_text).collect()]
        assert sorted(got, key=str) == want
    assert collapse_runs(docs.limit(0)).count() == 0


def test_runs_longer_than_many_tiles(spark):
    rng = random.Random(9)
    root = [f"w{rng.randint(0, 99)}" for _ in range(700)]
    text = " ".join(["start"] * 5 + (root * 4)[:2500] + ["end"] + ["la", "li"] * 1500)
    row = collapse_runs(spark.createDataFrame([("x", text)], "doc_id string, text string"), tile=128, long_text=0).first()
    assert [tuple(r) for r in row.runs] == [(5, 700, 2500), (2506, 2, 3000)]
    assert row.collapsed == " ".join(["start"] * 5 + root + ["end", "la", "li"])
