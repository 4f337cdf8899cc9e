"""A Merkle manifest of a dataset: one root digest, and for every row a witness that proves it.

Rows are appended to a growing tree of digests.  A row's witness, the siblings on
its way to the root, is extended whenever its subtree gets siblings.  Blocks of
rows are appended apart from each other, and the roots of the blocks are then
appended in the same way, until each group has one root and the dataset too.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored

ARITY = 3
#: Levels of the tree that one task grows: blocks of 2187 rows.
LEVELS = 7

DIGESTS = T.ArrayType(T.StringType())
WITNESS = T.ArrayType(T.StructType([T.StructField("before", DIGESTS), T.StructField("after", DIGESTS)]))
RESULTS = ("subroot", "root", "witness")


def digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each with its length so that no two rows read alike; null differs from empty."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that follows from a row's digest and its witness."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda done, level: F.sha2(
        F.concat(F.array_join(level["before"], ""), done, F.array_join(level["after"], "")), 256))


def siblings(witness: Column | str) -> Column:
    """All digests of a witness, level by level and from left to right."""
    return F.flatten(F.transform(witness, lambda level: F.concat(level["before"], level["after"])))


class GrowingTree:
    """Digests appended one by one; ``witnesses`` holds what is known of each one's siblings so far."""

    def __init__(self):
        self.open: list[list[tuple[str, range]]] = [[]]  # per level up to ARITY - 1 whole subtrees and their leaves
        self.witnesses: list[list[dict]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, leaves))
        if len(self.open[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = {"before": nodes[:i], "after": nodes[i + 1:]}
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._add(level + 1, digest(nodes), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int) -> str:
        """Join what is still open up to ``levels`` and return the one node there."""
        for level in range(levels):
            if self.open[level]:
                self._join(level)
        return self.open[levels][0][0]


def levels_over(leaves: int) -> int:
    """Levels of a tree of so many leaves above them."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def grown(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """``nodes`` with the ``top`` of their tree and their ``path`` to it.

    A node has a ``tree``, its ``number`` there, the tree's ``total`` and a
    ``node`` digest; ``largest`` is the largest total.
    """
    size = ARITY**levels
    schema = T.StructType([*nodes.schema.fields, T.StructField("block", T.LongType()), T.StructField("top", T.StringType()), T.StructField("path", WITNESS)])

    def append(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("number"), GrowingTree()
        for leaf in block["node"].to_pylist():
            tree.append(leaf)
        top = tree.close(min(levels, levels_over(block["total"][0].as_py())))
        return (block.append_column("top", pa.array([top] * len(block), pa.string()))
                .append_column("path", pa.array(tree.witnesses, pa.list_(pa.struct({"before": pa.list_(pa.string()), "after": pa.list_(pa.string())})))))

    blocks = nodes.withColumn("block", F.floor(F.col("number") / size)).groupBy("tree", "block").applyInArrow(append, schema)
    if largest <= size:
        return blocks.drop("block")
    blocks = stored(blocks, "blocks")
    roots = blocks.filter(F.col("number") % size == 0).select("tree", F.col("block").alias("number"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("node"))
    above = grown(roots, -(-largest // size), levels).select(
        F.col("tree").alias("_tree"), F.col("number").alias("_number"), F.col("top").alias("_top"), F.col("path").alias("_path"))
    return (blocks.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_number")))
            .withColumn("top", F.col("_top")).withColumn("path", F.concat("path", "_path")).select(*nodes.columns, "top", "path"))


def numbered(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``nodes`` with their ``number`` in each ``tree`` and its ``total``, and the largest total.

    Nodes are sorted over all tasks; only counts per tree and task are joined back.
    """
    by = [F.col(c) for c in ("tree", *order)]
    nodes = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", 33)
    counts = nodes.groupBy(F.col("tree").alias("_tree"), task.alias("_task")).agg(F.count("*").alias("_count"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("_tree")
    counts = stored(counts.withColumn("_before", F.sum("_count").over(tree.orderBy("_task")) - F.col("_count"))
                    .withColumn("total", F.sum("_count").over(tree)), "counts")
    placed = nodes.join(counts, (F.col("tree") == F.col("_tree")) & (task == F.col("_task")))
    number = F.col("_at") - F.col("_first") + F.col("_before")
    return placed.select(*(c for c in nodes.columns if c != "_at"), number.alias("number"), "total"), counts.agg(F.max("total")).first()[0] or 0


def with_witnesses(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the dataset and their ``witness``.

    In each group the ``leaf`` digests (see ``row_digest``) ascend by ``order``.
    While several nodes remain, every three neighbours become their digest, and
    so do the one or two left at the end.  The groups' roots, by group in byte
    order, make the tree of the dataset.  ``folded_root`` leads from a leaf and
    its witness to the root.

    Null groups and nulls in ``order`` come first, ties are ordered by leaf, so
    repeated rows are leaves of their own.  An empty table has no root and
    returns no rows.  Columns of ``rows`` named like a result are replaced.
    """
    kept = [c for c in rows.columns if c not in RESULTS]
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    groups = stored(grown(*numbered(leaves, "order", "node"), levels), "groups")
    tops = groups.filter("number = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    dataset = grown(*numbered(tops, "of"), levels).select("of", F.col("top").alias("root"), F.col("path").alias("above"))
    return (groups.join(dataset, F.col("tree") == F.col("of"))
            .select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("witness")))
