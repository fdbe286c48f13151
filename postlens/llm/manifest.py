"""A Merkle manifest of a dataset: one root that changes with any row, and a proof for every row.

Rows are the leaves of one tree for each source; the roots of these trees,
by source, are the leaves of the last one. Every ``ARITY`` consecutive nodes
have a parent, whose digest is that of their digests.

Digests move by time-forward processing. Nodes are labelled by level and
place, so that parents come after their children. A priority queue ordered
by label delivers each digest to the parent's label; a node whose turn it is
finds its children's digests at the head of the queue. A second sweep, in the
reversed order, delivers to each node the siblings on its way to the root.
The queue is external: a task holds the messages within a block of
``ARITY ** levels`` nodes only, and those between blocks are rows that Spark
sorts by label.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.columns import small
from postlens.llm.storage import stored

#: Children of a node, and levels that one task climbs at a time.
ARITY, LEVELS = 3, 6

#: Rows of a table that is broadcast, a few numbers each.
FEW_ROWS = 100_000

#: What a row of the manifest is made of.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """Lower-case hex digest of texts one after another."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(columns: Mapping[str, Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; ``-`` for a null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns.values())).cast("binary"), 256)


def climb(digests: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest ``levels`` above a block of nodes, and the way there from each.

    A way holds, for each level, the digests left and right of the node on
    it, among those that share its parent.
    """
    queue = [((0, place), value) for place, value in enumerate(digests)]
    families = []
    while queue[0][0][0] < levels:
        (level, place), value = heapq.heappop(queue)
        children = [value]
        while queue and queue[0][0] < (level, place + ARITY):
            children.append(heapq.heappop(queue)[1])
        families.append((level, place, children))
        heapq.heappush(queue, ((level + 1, place // ARITY), digest(*children)))
    ways: dict[tuple[int, int], list[str]] = {queue[0][0]: []}
    for level, place, children in reversed(families):
        above = ways.pop((level + 1, place // ARITY))
        for i in range(len(children)):
            ways[level, place + i] = ["".join(children[:i]), "".join(children[i + 1 :]), *above]
    return queue[0][1], [ways[0, place] for place in range(len(digests))]


def fold(value: str, way: list[str]) -> str:
    """The root that a digest leads to on its way up."""
    for left, right in zip(way[::2], way[1::2]):
        value = digest(left, value, right)
    return value


def height(nodes: int, most: int) -> int:
    """Levels from so many nodes to the root of their tree, at most ``most``."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


_NODE = "tree string, place bigint, nodes bigint, digest string"
_WAY = "tree string, place bigint, way array<string>, subroot string, root string"
_PROOF = "tree string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _parents(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From nodes sorted by block to the node above each block."""
    for (tree, block), rows in groupby(_rows(batches), key=lambda row: row[:2]):
        rows = list(rows)
        nodes = rows[0][3]
        top, _ = climb([row[4] for row in rows], height(nodes, levels))
        yield _batch([(tree, block, -(-nodes // ARITY**levels), top)], ["tree", "place", "nodes", "digest"],
                     [pa.string(), pa.int64(), pa.int64(), pa.string()])


def _ways(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From nodes sorted by block, each block led by the way up from it, to the way up from each node."""
    for (tree, _), rows in groupby(_rows(batches), key=lambda row: row[:2]):
        (*_, above, subroot, root), *rows = rows
        _, ways = climb([row[4] for row in rows], height(rows[0][3], levels))
        yield _batch([(tree, row[2], way + above, subroot, root) for row, way in zip(rows, ways)],
                     ["tree", "place", "way", "subroot", "root"], [pa.string(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.string()])


def _proofs(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As ``_ways`` for leaves, which also have a key and a received digest: follows each way to the root."""
    kinds: list[pa.DataType] = []

    def seen(batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds[:] = [batch.schema.field("key").type]
        return batch

    names = ["key", *(field.split()[0] for field in _PROOF.split(", "))]
    for (tree, _), rows in groupby(_rows(map(seen, batches)), key=lambda row: row[:2]):
        (*_, above, subroot, root, _, _), *rows = rows
        _, ways = climb([row[4] for row in rows], height(rows[0][3], levels))
        found = []
        for (*_, leaf_digest, _, _, _, key, received), way in zip(rows, ways):
            way = way + above
            found.append((key, tree, leaf_digest, subroot, root, digest(*way), fold(received, way)))
        yield _batch(found, names, [*kinds, *[pa.string()] * 6])


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with a column tree) with their place in their tree by ``order``, and its number of nodes.

    Rows are sorted over all tasks at once; their places follow from how many
    rows of the tree each task holds, so no tree has to fit into one task.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("at", 33)
    held = ranged.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("held"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("held").over(of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(of_tree).alias("nodes"))
    found = ranged.withColumn("task", task).join(small(stored(starts, "manifest-starts"), FEW_ROWS), ["tree", "task"])
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / ARITY**levels)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes dealt out by block, and in order within each."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _grow(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at each climb's start, from the leaves to the one root of each tree (as in ``_NODE``)."""
    stages = [leaves]
    while not stages[-1].where("nodes > 1").isEmpty():
        nodes = stages[-1].select("tree", _block(levels).alias("block"), "place", "nodes", "digest")
        stages.append(stored(_in_blocks(nodes).mapInArrow(partial(_parents, levels), _NODE), "manifest-nodes"))
    return stages


def _sweep(nodes: DataFrame, above: DataFrame, deliver, schema: str, levels: int) -> DataFrame:
    """Send the ways up from blocks (``_WAY``) to the nodes within them."""
    own = nodes.withColumn("block", _block(levels))
    led = above.withColumnRenamed("place", "block").withColumn("place", F.lit(-1).cast("bigint"))
    columns = ["tree", "block", "place", "nodes", "digest", "way", "subroot", "root", *[c for c in ("key", "received") if c in nodes.columns]]
    return _in_blocks(own.unionByName(led, allowMissingColumns=True).select(columns)).mapInArrow(partial(deliver, levels), schema)


def build(docs: DataFrame, received: Mapping[str, str] | None = None, columns: tuple[str, ...] = COLUMNS,
          source: str = "source", key: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """The manifest of a table, one row for each of its rows: key, source,
    leaf, subroot (of its source), root, proof_sha256, folded_root, verified.

    ``proof_sha256`` is the digest of the siblings on the way to the root.
    ``folded_root`` is the root that follows from them and the row as it was
    received: ``received`` names, for some of ``columns``, the column that
    holds the received value. ``verified`` tells whether it is the root.

    Leaves ascend by ``key``, a null first; rows with equal keys by digest,
    so repeated rows are leaves of their own in a fixed order. Sources ascend
    by their UTF-8 bytes, a null source first. An empty table gives no rows,
    and columns that aren't named don't count. ``levels`` sets how much one
    task holds, not the result.
    """
    values = {c: F.col(f"`{c}`") for c in columns}
    arrived = values | {c: F.col(f"`{name}`") for c, name in (received or {}).items()}
    # A letter before each source keeps a null one apart from an empty one.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(f"`{source}`").cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), leaf(values).alias("digest"), leaf(arrived).alias("received"))
    leaves = stored(placed(stored(rows, "manifest-leaves"), ["key", "digest"]), "manifest-places")
    stages = _grow(leaves.select("tree", "place", "nodes", "digest"), levels)

    sources = placed(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    sources = stored(sources, "manifest-sources")
    top = _grow(sources.select("tree", "place", "nodes", "digest"), levels)
    ways = top[-1].select("tree", "place", F.array().cast("array<string>").alias("way"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        ways = _sweep(nodes, ways, _ways, _WAY, levels)
    ways = sources.select("place", "name", "digest").join(ways.select("place", "way", "root"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "way", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(stages[1:-1]):
        ways = _sweep(nodes, ways, _ways, _WAY, levels)
    kind = rows.schema["key"].dataType.simpleString()
    found = _sweep(leaves, ways, _proofs, f"key {kind}, {_PROOF}", levels)
    name = F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))
    return found.select(F.col("key").alias(key), name.alias(source), *[f.split()[0] for f in _PROOF.split(", ")[1:]],
                        (F.col("folded_root") == F.col("root")).alias("verified"))
