import random
from hashlib import sha256

from pyspark.sql import functions as F

from bizcal.llm.manifest import folded_root, row_digest, siblings, with_witnesses


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of a tree of threes, and each leaf's siblings from bottom to top."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in groups[g]]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return [(*row, trees[g][0], root, path + above[i])
            for i, g in enumerate(names) for row, path in zip(groups[g], trees[g][1])]


def test_witnesses_equal_those_of_a_tree_built_at_once(spark):
    rng = random.Random(6)
    sizes = {None: 5, "": 1, "a": 1, "ab": 9, "é": 28, "z": 2, "hot": 200}
    rows = [(rng.choice([None, rng.randint(-50, 50)]) if g == "ab" else i, g, digest(str(rng.random()))) for g, n in sizes.items() for i in range(n)]
    rows += [rows[-1]] * 2
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").selectExpr("*", "1 AS root", "2 AS tree", "3 AS node").repartition(5)
    want = sorted(expected(rows), key=str)
    for levels in (1, 2, 7):
        done = with_witnesses(table, levels=levels).withColumn("folded", folded_root("leaf", "witness"))
        assert {"tree", "node"} < set(done.columns)
        got = done.select("doc_id", "source", "leaf", "subroot", "root", siblings("witness").alias("siblings"), "folded").collect()
        assert sorted((tuple(r)[:-1] for r in got), key=str) == want
        assert {r.folded for r in got} == {want[0][4]}


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    assert with_witnesses(one).select("subroot", "root", "witness").first() == ("x", "x", [])
    assert with_witnesses(one.limit(0)).count() == 0


def test_digest_tells_rows_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "", 1), ("", None, 1), ("-", "é\n", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string, n int").select(row_digest("a", F.col("b"), "n")).collect()]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert got == [digest(*map(text, r)) for r in rows] and len(set(got)) == 5
