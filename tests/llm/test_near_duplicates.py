import random
import re

from bizcal.llm.components import components
from bizcal.llm.near_duplicates import meetings, near_duplicate_groups, one_of_each_group


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(ids, links):
    head = {i: i for i in ids}
    find = lambda i: i if head[i] == i else find(head[i])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        head[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 400), rng.randint(100, 400)) for _ in range(200)]
    want = smallest_reachable({i for link in links for i in link}, links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)}


def test_groups_equal_comparing_all_pairs(spark, sf001):
    rng = random.Random(5)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    base = [f"w{rng.randint(0, 5000)}" for _ in range(120)]
    for i in range(120):  # one large group of near copies, some on the edge of the threshold
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 9999)}"
        rows.append((5000 + i, " ".join(words)))
    rows += [(6000, None), (6001, ""), (6002, "One"), (6003, "one"), (6004, " \n"), (6005, "a b"), (6006, "a a b a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: shingles(t, 2) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(ids, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, shingle=2).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in ids}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " x", 2), (9, "other", 3), (None, text, 4), (8, None, 5)], "doc_id long, text string, n int")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.n for r in kept.collect()} == {2, 3, 4, 5}
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_pages_of_one_template_keep_their_few_links(spark):
    """Made-up pages, 73 % alike, where each is linked to one other at 82 %: no link may get lost."""
    rng = random.Random(7)
    word = lambda: f"v{rng.getrandbits(40)}"
    template, rows = [word() for _ in range(164)], []
    for pair in range(1500):
        shared = [word() for _ in range(12)]
        rows += [(2 * pair + i, " ".join([*template, *shared, *(word() for _ in range(18))])) for i in range(2)]
    rng.shuffle(rows)
    sets = dict(rows)
    alike = lambda a, b: len(a & b) / len(a | b)
    one, other, third = (shingles(sets[i], 1) for i in (0, 1, 2))
    assert alike(one, other) >= 0.8 > 0.75 > alike(one, third)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in sets}


def test_pairs_meet_once_however_many_rare_shingles_they_share(spark):
    """Made-up sets, each in a component of its own: 60 near copies of one set, and 40 of sets that resemble it less."""
    rng = random.Random(11)
    base, rows = [rng.getrandbits(62) for _ in range(400)], []
    for i in range(100):
        changed = rng.randint(0, 40) if i < 60 else rng.randint(40, 120)
        rows.append((i, i, sorted({*rng.sample(base, 400 - changed), *(rng.getrandbits(62) for _ in range(changed))})))
    linked = {(a, b) for a, _, x in rows for b, _, y in rows if a < b and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    met = [tuple(sorted((r.a, r.b))) for r in meetings(spark.createDataFrame(rows, "id long, component long, shingles array<long>"), 80).collect()]
    assert len(linked) > 1000 and linked <= set(met)
    assert len(met) < 1.1 * len(set(met))
