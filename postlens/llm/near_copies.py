"""Documents whose sets of word n-grams are nearly equal, by a blocked sparse matrix product.

Rows of the incidence matrix are documents (equal ones share a row),
columns are n-grams; its product with its transpose holds the overlap of
every two documents. Only a sliver of that product is worked out:

* Two rows similar enough to link have several of their first n-grams in
  common, in any fixed order of all n-grams; their sizes say how many, and
  how far to look. Rows that share fewer with all others are discarded.
* The columns are cut into so many groups that two rows that link must agree
  throughout in some group, whatever their differences. Rows that agree in
  no group are discarded, and the rest fall into clusters.
* Stock phrases chain rows that have little else in common, the more so the
  more rows there are. A large cluster is therefore split again by the n-grams
  that are rarest in it, as only rows that link share several of these.
* A cluster's product is worked out in blocks of bounded size, row by row,
  over the rows that share one of its rarest n-grams there. What is still a
  large cluster is a large group of near copies, as a rule: blocks drawn at
  random connect most of it, and only rows that may link to another part of
  it than their own meet all others.

A block reports a link only where it joins what wasn't connected yet, so
a large group of copies gives about as many links as it has members. The
result is exact: no bucket is capped and no link between components lost.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.columns import small
from postlens.llm.components import components
from postlens.llm.storage import stored

#: Column groups in which two similar rows have to agree, as a share of those in which they may differ.
#: A row that has fewer groups in common with others is discarded; stock phrases alone seldom reach it.
AGREEING = 0.25

#: First n-grams that a row has to share, as a part of its size (one in so many), and that it
#: gives besides those in which linked rows may differ. More of them discard more rows.
SHARED_PART = 20

#: N-grams in a block of rows: bounds a task's memory.
BLOCK_GRAMS = 500_000

#: Rows up to which a table is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000

#: Distinct words whose hashes a worker remembers.
MOST_WORDS = 100_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def grams(text: bytes | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams, A-Z in lower case.

    A text of fewer words has one, its whole sequence; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total + hashes[i : len(words) - width + 1 + i] * _ODD[i % len(_ODD)])
    return np.unique(total)


def first_grams(row: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The first of a row's sorted n-grams, and how many of them it must share with a row that it links to.

    Of the ``overlap`` n-grams that linked rows share at least, all but
    ``m - 1`` come after the ``m``-th; so the ``m``-th is among the first
    ``size - overlap + m`` of either row.
    """
    overlap = -(-percent * len(row) // 100)  # no linked row is smaller than this
    given = len(row) - overlap + len(row) // SHARED_PART + 1
    return row[:given].view(np.int64), overlap // SHARED_PART + 1


class SizeClasses:
    """Classes of row sizes, so that rows similar enough to link are at most one class apart."""

    def __init__(self, percent: int):
        self.percent, self._lows = percent, [1]

    def of(self, size: int) -> int:
        while self._lows[-1] <= size:
            self._lows.append(self._lows[-1] * 100 // self.percent + 1)
        return bisect_right(self._lows, size) - 1

    def differing(self, number: int) -> int:
        """Most n-grams in which a row of the class differs from a linked one that isn't larger."""
        self.of(self._lows[min(number + 1, len(self._lows) - 1)])
        return 2 * (100 - self.percent) * (self._lows[number + 1] - 1) // (100 + self.percent)


def group_keys(row: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, int]:
    """Hashes of what the row has in each column group, for its own size class and the next,
    and how many of them it must share with a row that it links to.

    Groups without an n-gram count only for a row with so many of them that
    it could agree with another in nothing else. The other may have fewer and
    not count them, so such a row is sure to share one hash only.
    """
    if not len(row):
        return np.empty(0, np.int64), 0
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(row + _ODD[0]))])
    found, least = [], []
    for number in (own := classes.of(len(row)), own + 1):
        differing = classes.differing(number)
        if not differing:
            continue  # only equal rows link, and these are one
        agreeing = max(2, int(AGREEING * differing))
        groups = differing + agreeing
        group = ((row >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        ends = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
        keys = _mix(sums[ends[1:]] - sums[ends[:-1]] + _mix(np.uint64(number << 32) + np.arange(groups, dtype=np.uint64)))
        filled = ends[1:] > ends[:-1]
        empty = groups - int(filled.sum())
        found.append(keys if empty >= agreeing else keys[filled])
        least.append(1 if empty >= agreeing else agreeing - empty)
    return (np.concatenate(found).view(np.int64), min(least)) if found else (np.empty(0, np.int64), 0)


def block_links(names: np.ndarray, rows: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the rows of a block as their overlaps do, none of them in a circle."""
    sizes = np.array([len(row) for row in rows])
    ends = np.cumsum(sizes)
    _, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    # Number columns from the rarest on, and sort each row by them.
    rank = np.empty(len(count), np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count), dtype=np.int32)
    column, alone = rank[column], int((count == 1).sum())
    for start, end in zip(ends - sizes, ends):
        column[start:end].sort()

    # Linked rows share one of their rarest n-grams: so many that the others can't make up the overlap.
    place = np.arange(len(column)) - np.repeat(ends - sizes, sizes)
    rare = (place <= np.repeat(sizes + -percent * sizes // 100, sizes)) & (column >= alone)
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[rare]
    order = np.argsort(column[rare], kind="stable")
    holders, held = owner[order], column[rare][order]

    part, links, marked = np.arange(len(rows)), [], np.zeros(len(count), bool)
    for i in range(len(rows) - 1):
        if (part[i + 1 :] == part[i]).all():
            continue
        own = column[ends[i] - sizes[i] : ends[i]]
        wanted = own[: sizes[i] + -percent * sizes[i] // 100 + 1]
        wanted = wanted[wanted >= alone]
        asked = np.zeros(len(rows), bool)
        for first, last in zip(np.searchsorted(held, wanted), np.searchsorted(held, wanted, "right")):
            asked[holders[first:last]] = True
        asked[: i + 1] = False
        others = np.flatnonzero(asked & (part != part[i]))
        others = others[100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])]
        marked[own] = True
        for j in others.tolist():
            if part[i] != part[j]:
                overlap = np.count_nonzero(marked[column[ends[j] - sizes[j] : ends[j]]])
                if (100 + percent) * overlap >= percent * (sizes[i] + sizes[j]):
                    part[part == part[j]] = part[i]
                    links.append((int(names[i]), int(names[j])))
        marked[own] = False
    return links


def rarest_shared(keys: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each row, as far as other rows have them, and how many
    of them it must share with a row that it links to: row, least, keys.

    ``keys`` has row, its size and one of its n-grams as key. This is the rule
    of ``first_grams`` with the n-grams in order of the rows that have them.
    """
    overlap = F.ceil(F.col("size") * percent / 100)
    keys = keys.withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1")
    row = Window.partitionBy("row")
    keys = keys.withColumn("place", F.row_number().over(row.orderBy("members", "key"))).withColumn("held", F.count("*").over(row))
    # The n-grams that no other row has come first; they leave fewer places to the others.
    keys = keys.where(F.col("place") <= F.col("held") - overlap + F.floor(F.col("size") / SHARED_PART) + 1)
    return keys.groupBy("row", (F.floor(overlap / SHARED_PART) + 1).cast("int").alias("least")).agg(F.collect_list("key").alias("keys"))


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents link when their distinct word ``n``-grams overlap in at
    least ``percent`` percent of their union; ``component_id`` is the
    smallest doc_id that a document reaches over links, itself included. A
    null or blank text has no n-grams and links with nothing. ``docs`` has
    doc_id (unique) and text; rows without doc_id are left alone, each
    with a null component.
    """

    @F.arrow_udf("n_shingles long, row long, firsts array<long>, least int")
    def measured(texts: pa.Array) -> pa.Array:
        sizes, names, firsts, least = [], [], [], []
        for text in texts.cast(pa.large_binary()):
            row = grams(text.as_py(), n)
            first, shared = first_grams(row, percent)
            sizes.append(len(row))
            names.append(xxhash.xxh3_64_intdigest(row.tobytes()) - (1 << 63) if len(row) else None)
            firsts.append(first.copy())  # so that the whole row can go
            least.append(shared)
        columns = [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(firsts, pa.list_(pa.int64())), pa.array(least, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "row", "firsts", "least"])

    @F.arrow_udf("keys array<long>, least int")
    def grouped(texts: pa.Array) -> pa.Array:
        classes = SizeClasses(percent)
        found = [group_keys(grams(text.as_py(), n), classes) for text in texts.cast(pa.large_binary())]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int32())], ["keys", "least"])

    rows = stored(docs.select("doc_id", measured("text").alias("s")).select("doc_id", "s.*"), "rows")

    # One document stands for all with an equal row.
    apart = rows.where("row IS NOT NULL AND doc_id IS NOT NULL").groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("size"), F.any_value("least").alias("least"), F.any_value("firsts").alias("firsts"))
    apart = stored(apart, "apart")
    firsts = apart.select("row", F.explode("firsts").alias("key"))
    common = firsts.groupBy("key").count().where("count > 1").select("key")
    shared = firsts.join(common.hint("merge"), "key").groupBy("row").agg(F.count("*").alias("shared"))
    near = stored(apart.drop("firsts").join(shared, "row").where("shared >= least").select("row", "doc_id", "size"), "near")

    # Rows that agree in enough column groups with others are linked to a group's first such row.
    texts = docs.select("doc_id", "text").join(small(near, BROADCAST_ROWS), "doc_id")
    keys = stored(texts.select("row", grouped("text").alias("s")).select("row", "s.*"), "keys")

    def in_common(keys: DataFrame) -> DataFrame:
        keys = keys.select("row", "least", F.explode("keys").alias("key"))
        groups = keys.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("members")).where("members > 1")
        return keys.join(groups.select("key", "first").hint("merge"), "key")

    def clustered(keys: DataFrame) -> DataFrame:
        able = in_common(keys).groupBy("row", "least").agg(F.count("*").alias("shared")).where("shared >= least").select("row")
        keys = keys.join(small(stored(able, "able"), BROADCAST_ROWS), "row", "left_semi")
        clusters = stored(components(in_common(keys).select("row", "first")), "clusters")
        return stored(near.join(clusters, near["row"] == clusters["node"]).drop("node"), "chosen")

    def in_blocks(chosen: DataFrame) -> DataFrame:
        blocks = chosen.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).cast("int").alias("blocks"))
        return chosen.join(small(blocks, BROADCAST_ROWS), "component")

    @F.arrow_udf("array<long>")
    def all_grams(texts: pa.Array) -> pa.Array:
        return pa.array([grams(text.as_py(), n).view(np.int64) for text in texts.cast(pa.large_binary())], pa.list_(pa.int64()))

    chosen = in_blocks(clustered(keys))
    large = chosen.where("blocks > 1").select("row", "doc_id", "size")
    if not large.isEmpty():
        texts = docs.select("doc_id", "text").join(small(large, BROADCAST_ROWS), "doc_id")
        rarest = stored(rarest_shared(texts.select("row", "size", F.explode(all_grams("text")).alias("key")), percent), "rarest")
        chosen = in_blocks(stored(chosen.where("blocks = 1").drop("blocks").unionByName(clustered(rarest)), "chosen"))

    @F.arrow_udf("binary")
    def gram_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([grams(text.as_py(), n).tobytes() for text in texts.cast(pa.large_binary())], pa.binary())

    def product(block: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_py(), np.uint64) for x in block.column("grams")]
        links = block_links(block.column("row").to_numpy(), found, percent)
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    def links_in(chosen: DataFrame, places: Column) -> DataFrame:
        """Links within blocks; ``places`` are the blocks of a row, each a pair of numbers."""
        met = docs.select("doc_id", "text").join(small(chosen, BROADCAST_ROWS), "doc_id")
        met = met.select("component", "blocks", "row", gram_bytes("text").alias("grams"))
        met = met.select("component", F.explode(places).alias("place"), "row", "grams")
        return met.groupBy("component", "place").applyInArrow(product, "u long, v long")

    own = F.pmod(F.col("row"), F.col("blocks")).cast("int")
    other = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    copies, links = chosen.where("blocks > 1"), []
    if not copies.isEmpty():
        # Each row is in two blocks, which have few rows in common, so these connect what is alike throughout.
        links.append(stored(links_in(copies, F.array(F.struct(F.lit(0).alias("a"), own.alias("b")), F.struct(F.lit(1).alias("a"), other.alias("b")))), "drawn"))
        parts = stored(components(links[0]).select(F.col("node").alias("row"), F.col("component").alias("part")), "parts")
        keys = rarest.join(small(copies.select("row"), BROADCAST_ROWS), "row", "left_semi").join(small(parts, BROADCAST_ROWS), "row", "left")
        keys = keys.select("row", "least", F.coalesce("part", "row").alias("part"), F.explode("keys").alias("key"))
        between = keys.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
        apart = keys.join(between.hint("merge"), "key").groupBy("row", "least").agg(F.count("*").alias("shared")).where("shared >= least")
        apart = copies.drop("blocks").join(small(stored(apart.select("row"), "open"), BROADCAST_ROWS), "row", "left_semi")
        chosen = in_blocks(stored(chosen.where("blocks = 1").drop("blocks").unionByName(apart), "chosen"))

    # Each two blocks of a cluster meet once.
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(own, i).alias("a"), F.greatest(own, i).alias("b")))
    links.append(links_in(chosen, meetings))
    linked = components(functools.reduce(DataFrame.union, links))
    linked = stored(linked, "linked")
    named = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("row")).alias("row")).join(small(linked, BROADCAST_ROWS), F.col("row") == F.col("node"), "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("component", "row").alias("part"))
    firsts = named.groupBy("part").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    firsts = firsts.where("part IS NOT NULL AND members > 1").drop("members")
    return named.join(firsts, "part", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
