"""Near-duplicate documents by a set similarity join over randomly chosen paths.

Every tree splits the documents by one of their tokens, the one with the
smallest hash, and splits again what is still large.  Similar sets choose the
same token with a probability equal to their similarity, so they stay together
in some tree.  Small nodes are compared exhaustively on sketches, and every
link is confirmed on the full sets.

A first pass links each document to one other, which connects groups of copies.
What may still be linked across the groups found, and every large node that
holds several groups, is then joined exactly: two sets at the threshold share
one of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buffers import find_words, scramble, text_bytes, text_slices
from .components import components
from .own_names import keep_columns
from .passages import window_hashes
from .storage import stored

TREES, DEPTH = 20, 6
NODE = 64
#: Bytes of a sketch, and the share of equal ones from which a pair is checked: four standard errors below 0.8.
SKETCH, SKETCH_SHARE = 64, 0.6
#: Counters that tell rare shingles from frequent ones.
SLOTS = 1 << 16
#: Bits of a filter for ids.  With many more ids it lets all documents pass, which costs time but loses none.
ID_BITS = 1 << 21
#: Rare shingles before each one that tell whether a pair has met already.
RECENT = 4
_FACTORS = np.random.default_rng(3).integers(0, 2**31, TREES * DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of ``size`` words, in order, and their offsets.

    ASCII capitals count as small letters.  A text of fewer words is one
    shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data + (data - np.uint8(65) < 26) * np.uint8(32), offsets)
    windows = window_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(windows[a:b - size + 1]))
        else:
            sets.append(scramble(window_hashes(words.hash[a:b], b - a) + np.uint64(b - a)) if b > a else windows[:0])
    return np.concatenate([*sets, windows[:0]]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def chosen_tokens(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest hash of each non-empty set under every one of ``_FACTORS``."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    short = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * f, starts) for f in _FACTORS], axis=1) if len(starts) else np.zeros((0, len(_FACTORS)), np.uint32)


SKETCHED = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("x", T.LongType()),
                         T.StructField("y", T.LongType()), T.StructField("tokens", T.BinaryType()), T.StructField("sketch", T.BinaryType())])


RARE = T.StructType([T.StructField("shingle", T.LongType()), T.StructField("id", T.LongType()), T.StructField("component", T.LongType()),
                     T.StructField("size", T.LongType()), T.StructField("place", T.LongType()), T.StructField("first", T.BooleanType()),
                     T.StructField("before", T.ArrayType(T.LongType()))])


def sketched(source: DataFrame, size: int) -> DataFrame:
    """Per document the size of its set, two sums that identify it, the tokens that trees may choose, and a sketch."""
    def measure(batches):
        for batch in text_slices(batches):
            values, offsets = shingle_sets(batch.column("text"), size)
            total = lambda v: np.diff(np.concatenate(([np.uint64(0)], np.cumsum(v, dtype=np.uint64)))[offsets]).astype(np.uint64).view(np.int64)
            full, tokens, sketch = np.diff(offsets) > 0, np.full(len(batch), None, object), np.full(len(batch), None, object)
            chosen = chosen_tokens(values, offsets)
            tokens[full] = [row.tobytes() for row in chosen]
            sketch[full] = [row.tobytes() for row in chosen[:, :SKETCH].astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array(total(values)),
                                              pa.array(total(scramble(values))), pa.array(tokens, pa.binary()), pa.array(sketch, pa.binary())], SKETCHED.names)

    return source.mapInArrow(measure, SKETCHED)


def in_order(batches, carry: int = NODE):
    """Each batch as a table that begins with the last rows of the one before, and where its own rows begin."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        old = 0 if carried is None else len(carried)
        table = pa.concat_tables([carried, table]) if old else table
        carried = table.slice(max(0, len(table) - carry))
        yield table, old


def sketches_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)


def similar_pairs(nodes: DataFrame, large: bool = False) -> DataFrame:
    """Pairs ``a`` > ``b`` of node members with similar sketches, one per member: the one farthest ahead.

    This connects a node of copies by short paths.  Nodes are sorted within
    partitions and compared with their next neighbours, so a task holds one
    batch of rows and the few before it.  ``large`` nodes are sorted by sketch
    and spread over tasks, and only neighbours are compared.
    """
    def compare(batches):
        for table, old in in_order(batches):
            path, ids, sketch = table["path"].to_numpy(), table["id"].to_numpy(), sketches_of(table)
            open_ = np.arange(old, len(table))
            for step in reversed(range(1, min(NODE, len(table)))):
                at = open_[open_ >= step]
                at = at[path[at] == path[at - step]]
                at = at[(sketch[at] == sketch[at - step]).mean(axis=1) >= SKETCH_SHARE]
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[at], ids[at - step])), pa.array(np.minimum(ids[at], ids[at - step]))], ["a", "b"])
                    open_ = np.setdiff1d(open_, at, assume_unique=True)

    order = ("path", "sketch", "id") if large else ("path", "id")
    dealt = nodes.repartitionByRange(*order) if large else nodes.repartition("path")
    return dealt.sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def open_members(nodes: DataFrame) -> DataFrame:
    """Ids of members of small nodes that have a similar sketch in another ``component``."""
    def compare(batches):
        for table, old in in_order(batches):
            path, component, sketch = table["path"].to_numpy(), table["component"].to_numpy(), sketches_of(table)
            found = np.zeros(len(table), bool)
            for step in range(1, min(NODE, len(table))):
                at = np.arange(max(old, step), len(table))
                at = at[(path[at] == path[at - step]) & (component[at] != component[at - step])]
                at = at[(sketch[at] == sketch[at - step]).mean(axis=1) >= SKETCH_SHARE]
                found[at] = found[at - step] = True
            yield pa.RecordBatch.from_arrays([pa.array(table["id"].to_numpy()[found])], ["id"])

    return nodes.repartition("path").sortWithinPartitions("path", "id").mapInArrow(compare, "id long")


def chosen_path_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the small nodes of all trees, and of those that stay large to the end."""
    token = lambda level: F.substring("tokens", F.col("tree") * (4 * DEPTH) + (4 * level + 1), F.lit(4))
    nodes = (sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
             .select("id", "tree", F.xxhash64("tree", token(0)).alias("path")))
    details = sets.select(F.col("id").alias("of"), "tokens", "sketch")
    small = None
    for level in range(1, DEPTH + 1):
        sizes = nodes.groupBy(F.col("path").alias("node")).agg(F.count("*").alias("members"), F.min("id").alias("first")).filter("members > 1")
        sized = nodes.join(sizes, F.col("path") == F.col("node")).drop("node")
        if level == 1:  # most nodes have one member, so only now do the others get their tokens
            sized = sized.join(details, F.col("id") == F.col("of")).withColumn("tokens", F.substring("tokens", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)))
        sized = stored(sized.select("id", "tree", "path", "members", "first", "tokens", "sketch"), "nodes")
        found = sized.filter(F.col("members") <= NODE).select("path", "id", "sketch")
        small = found if small is None else small.union(found)
        large = sized.filter(F.col("members") > NODE)
        if level == DEPTH or large.isEmpty():
            return small, large.select("path", "id", "sketch", "first")
        nodes = large.select("id", "tree", F.xxhash64("path", F.substring("tokens", 4 * level + 1, 4)).alias("path"), "tokens", "sketch")


def full_sets(source: DataFrame, ids: DataFrame, shingle: int, name: str) -> DataFrame:
    """``id`` and the ``shingles`` of the documents in ``ids``, each as a sorted list of hashes.

    A bitmap of fixed size tells each task which texts may be needed, so that
    only sets are shuffled and no texts.
    """
    needed = stored(ids.select(F.col("id").alias("needed")).distinct(), "needed")
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(ID_BITS)).cast("int")
    wanted = np.zeros(ID_BITS, bool)
    wanted[needed.select(bit("needed").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    wanted = np.packbits(wanted)

    def read(batches):
        marked = np.unpackbits(wanted).astype(bool)
        for batch in batches:
            for part in text_slices([batch.filter(pa.array(marked[batch.column("bit").to_numpy()]))]):
                found, offsets = shingle_sets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))], ["id", "shingles"])

    sets = source.withColumn("bit", bit("id")).mapInArrow(read, "id long, shingles array<long>")
    return stored(sets.join(needed, F.col("id") == F.col("needed"), "left_semi"), name)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""
    of = lambda name: sets.select(F.col("id").alias(f"id_{name}"), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return stored(pairs.join(of("a"), F.col("a") == F.col("id_a")).join(of("b"), F.col("b") == F.col("id_b"))
                  .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "confirmed")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set: enough that two linked sets share one.

    Of two sets that share ``percent`` of their union, the larger has a common
    shingle among its first ``100 - percent`` percent, and the smaller even
    earlier (``first``), whatever the order, if it is the same for all.  Here
    shingles ascend by how often their slot of a fixed table is hit.  Each comes
    with the few ``before`` it in its set.
    """
    slot = lambda values: (values.view(np.uint64) >> np.uint64(48)).astype(np.int64)

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(slot(batch.column("shingles").flatten().to_numpy()), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["slot", "n"])

    hits = sets.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[hits["slot"].to_numpy()] = hits["n"].to_numpy()

    def choose(batches):
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                shingles = part.column("shingles")
                values, sizes = shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), sizes)
                order = np.lexsort((values, frequency[slot(values)], row))
                size, place = sizes[row], np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
                kept = place <= size + (-percent * size // 100)
                first = place <= size + (-2 * percent * size // (100 + percent))
                ordered, row, recent = values[order], pa.array(row[kept]), np.minimum(place[kept], RECENT)
                ends = np.cumsum(recent)
                at = np.arange(recent.sum()) + np.repeat(np.flatnonzero(kept) - ends, recent)
                before = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ordered[at]))
                yield pa.RecordBatch.from_arrays([pa.array(ordered[kept]), part.column("id").take(row), part.column("component").take(row),
                                                  *map(pa.array, (size[kept], place[kept], first[kept])), before], RARE.names)

    return stored(sets.mapInArrow(choose, RARE), "rarest")


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of different ``component`` that can reach ``percent``, and the ``most`` they can reach.

    Pairs meet on the first rare shingle they share.  On a later one they only
    meet again if they share none of the few before it.  Most holders of a
    frequent shingle are copies in one component; these are only paired with the
    others.
    """
    rare = rarest_shingles(sets, percent)
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("holders")).groupBy(F.col("shingle").alias("of")).agg(
        F.max_by("component", F.struct("holders", "component")).alias("main"), F.count("*").alias("components")).filter("components > 1")
    rare = stored(rare.join(held, F.col("shingle") == F.col("of")).withColumn("main", F.col("component") == F.col("main")).drop("of", "components"), "rarest")
    left = rare.filter("first").select(*(F.col(c).alias(f"{c}_a") for c in rare.columns))
    right = rare.select(*(F.col(c).alias(f"{c}_b") for c in rare.columns))
    common = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))  # shingles from this one on
    fits = ((F.col("shingle_a") == F.col("shingle_b")) & (F.col("component_a") != F.col("component_b"))
            & (F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
            & ((100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b")))
            & ~F.arrays_overlap("before_a", "before_b"))
    found = left.filter("NOT main_a").join(right, fits).union(left.filter("main_a").join(right.filter("NOT main_b"), fits))
    return found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), (common / (F.col("size_a") + F.col("size_b"))).alias("most"))


def may_be_linked(sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``meetings``, each once."""
    return stored(meetings(sets, percent).groupBy("a", "b").agg(F.max("most").alias("most")), "candidates")


def placed(items: DataFrame, links: DataFrame, column: str = "id", name: str = "component") -> DataFrame:
    """``items`` with the component that the id in ``column`` has under ``links``; without links it is its own."""
    reached = links.select(F.col("id").alias("_of"), F.col("component").alias("_reached"))
    return items.join(reached, F.col(column) == F.col("_of"), "left").withColumn(name, F.coalesce("_reached", column)).drop("_of", "_reached")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``: the smallest id reachable over links.

    Documents are linked if their sets of ``shingle``-word shingles share at
    least ``percent`` percent of their union (80 or more).  Equal sets are
    joined before the search, whatever their number.  Documents without words
    are alone.  Rows with the same id count as one document if their texts have
    equal sets, else each keeps its own size and the id is linked to all that
    they are; rows with a null id are left out.
    """
    source = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    measured = stored(sketched(source, shingle), "sketches")
    same = measured.filter("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("head"), F.min_by("tokens", "id").alias("tokens"), F.min_by("sketch", "id").alias("sketch"))
    same = stored(same, "sets")
    small, large = chosen_path_nodes(same.select(F.col("head").alias("id"), "tokens", "sketch"))
    firsts = large.filter("id <> first").selectExpr("id AS a", "first AS b")  # most nodes left large hold almost equal sets
    nearest = stored(similar_pairs(small).union(similar_pairs(large, large=True)).union(firsts).groupBy("a").agg(F.min("b").alias("b")), "pairs")
    sets = full_sets(source, nearest.selectExpr("a AS id").union(nearest.selectExpr("b AS id")), shingle, "paired")
    links = confirmed(nearest, sets, percent)
    known = stored(components(links), "components")

    several = placed(large, known)
    mixed = several.groupBy(F.col("path").alias("node")).agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    left_open = open_members(placed(small, known)).union(several.join(mixed, F.col("path") == F.col("node"), "left_semi").select("id"))
    sets = full_sets(source, left_open, shingle, "open")
    pairs = may_be_linked(placed(sets, known), percent)
    # Groups of copies can have many links between them: try one for each member and group, then what is still apart.
    tried = placed(pairs, known, "b", "group").groupBy("a", "group").agg(F.max_by("b", F.struct("most", "b")).alias("b")).select("a", "b")
    links = links.union(confirmed(tried, sets, percent))
    known = stored(components(links), "components")
    apart = placed(placed(pairs, known, "a", "of_a"), known, "b", "of_b").filter("of_a <> of_b").select("a", "b")
    last = confirmed(apart, sets, percent)
    reached = known if last.isEmpty() else components(links.union(last))

    heads = (same.select("n", "x", "y", "head").join(reached, F.col("head") == F.col("id"), "left")
             .select(F.col("n").alias("_n"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.coalesce("component", "head").alias("component")))
    return (measured.join(heads, (F.col("n") == F.col("_n")) & (F.col("x") == F.col("_x")) & (F.col("y") == F.col("_y")), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def one_of_each_group(docs: DataFrame, shingle: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller id; null ids stay."""
    groups = near_duplicate_groups(docs, shingle, id_column=id_column, text_column=text_column)
    gone = groups.filter(F.col("component_id") != F.col(id_column)).select(F.col(id_column).alias("gone"))
    return keep_columns(docs, lambda plain, names: plain.join(gone, F.col(names[id_column]) == F.col("gone"), "left_anti"))
