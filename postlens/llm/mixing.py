"""Mixing sources to target weights in blocks of fixed length.

Each source's documents are packed, one after the other, into blocks of a
fixed number of words. The mix is a row of output shards with one block in
each slot. How many slots of a shard go to which source is drawn at
random, as a multinomial draw held to the sources' exact totals; a
pseudorandom permutation of each source's block numbers says which blocks
these are, and a join by block number brings the documents in. Every
shard's draws follow from the seed and its number alone, so a lost task is
redone with the same result and nothing about the mix passes through one
place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postlens.llm.columns import words_of

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096

#: How often a source, and so any of its documents, may be taken at most.
MOST_REPEATS = 3

#: Documents whose running positions one task adds up.
DOCUMENTS_TOGETHER = 20_000

#: Fewest blocks from which numpy can't draw exactly; from so many on, the exact distribution is approximated.
MOST_DRAWN = 10**9

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: all sizes' sum shared by weight, none above ``most_repeats`` times its size."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most_repeats * sizes[i]}
        if not full:
            for i in open_:
                found[i] = weights[i] * unit
            break
        for i in full:
            found[i] = float(most_repeats * sizes[i])
            left -= found[i]
        open_ -= full
    return found


def _large_draw(random: np.random.Generator, blocks: np.ndarray, slots: int) -> np.ndarray:
    """How many of so many ``slots``, filled at random from all ``blocks``, go to each source.

    Source by source, held to what it has and to what the others can fill.
    A small source is drawn from a binomial distribution, others from a
    normal one with the exact mean and variance.
    """
    draw, total = [], int(blocks.sum())
    for own in blocks.tolist():
        rest, share = total - own, slots / max(1, total)
        if own < total / 1000:
            found = int(random.binomial(own, share))
        else:
            found = round(random.normal(own * share, (own * share * (1 - share) * rest / max(1, total - 1)) ** 0.5))
        found = min(max(found, slots - rest, 0), own, slots)
        draw.append(found)
        slots, total = slots - found, rest
    return np.array(draw, np.int64)


def shard_draws(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source in all earlier shards and in this one.

    The range of shards is halved down to the wanted one. Each halving
    draws, with a seed of its own, how the range's blocks fall to its
    halves; so all shards agree, and together they use up the quotas.
    """
    low, high, before, own = 0, shards, np.zeros_like(quotas), quotas
    total = int(quotas.sum())
    while high - low > 1:
        middle = (low + high) // 2
        slots = total * middle // shards - total * low // shards
        random = np.random.default_rng([seed, low, high])
        if own.sum() < MOST_DRAWN:
            draw = random.multivariate_hypergeometric(own, slots, method="marginals")
        else:
            draw = _large_draw(random, own, slots)
        if shard < middle:
            high, own = middle, draw
        else:
            low, own, before = middle, own - draw, before + draw
    return before, own


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 sends each index (a Feistel network)."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    keys = np.random.default_rng(key).integers(1 << 62, size=4, dtype=np.uint64)
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]  # outside the range: go on along the cycle
    return out.astype(np.int64)


def _slots(spark: SparkSession, quotas: list[int], blocks: list[int], seed: int) -> DataFrame:
    """The mix's slots: shard, slot, source number, turn (how often its source was used up before) and block."""
    shards = max(1, -(-sum(quotas) // SHARD_BLOCKS))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for batch in batches for s in batch.column(0).to_pylist()):
            before, own = shard_draws(np.array(quotas, np.int64), shard, shards, seed)
            sources = np.repeat(np.arange(len(quotas)), own)
            places = np.random.default_rng([seed, shard]).permutation(len(sources))
            turns, chosen = np.empty(len(sources), np.int64), np.empty(len(sources), np.int64)
            for source in np.nonzero(own)[0]:
                at = np.nonzero(sources == source)[0]
                turn, index = np.divmod(before[source] + np.arange(own[source]), blocks[source])
                turns[at] = turn
                for t in np.unique(turn):
                    key = [seed, int(source), int(t)]
                    chosen[at[turn == t]] = permuted(index[turn == t], blocks[source], key)
            columns = [np.full(len(sources), shard), places, sources, turns, chosen]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["shard", "slot", "number", "turn", "block"])

    return spark.range(shards).mapInArrow(drawn, "shard long, slot long, number long, turn long, block long")


def mix(docs: DataFrame, weights: Sequence[float], seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source's words come near its target.

    Sources are ordered by code point, null last, and take ``weights`` in
    turn, repeating. Returns two tables. The first has a row for each
    doc_id: ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of
    its source. The second has the mix: ``shard``, ``slot``, ``turn``,
    ``doc_id``, ``first_word`` and ``n_words`` of each piece of a document.
    Rows with equal doc_id and source are copies of one document and count
    once. A null text has no words and is never taken; no document is taken
    more than three times. Only one row for each source reaches the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.size(words_of(docs["text"])).cast("long").alias("size"))
    sized = sized.groupBy("doc_id", "source").agg(F.max("size").alias("size")).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row["size"] for row in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    quotas = [round(aim * n / size) if size else 0 for aim, n, size in zip(aims, blocks, sizes, strict=True)]
    rows = [(i, row.source, row["size"], aims[i]) for i, row in enumerate(found)]
    sources = spark.createDataFrame(rows, "number long, source_name string, source_size long, target double")
    sized = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")

    # Positions in a source: within groups of documents, then over the groups.
    groups = max(1, sum(row.docs for row in found) // DOCUMENTS_TOGETHER)
    sized = sized.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    so_far = (Window.unboundedPreceding, -1)
    ends = sized.groupBy("number", "group").agg(F.sum("size").alias("words"))
    ends = ends.withColumn("group_start", F.sum("words").over(Window.partitionBy("number").orderBy("group").rowsBetween(*so_far)))
    start = F.sum("size").over(Window.partitionBy("number", "group").orderBy("doc_id").rowsBetween(*so_far))
    placed = sized.where("size > 0").withColumn("start", start).join(ends.drop("words"), ["number", "group"])
    placed = placed.withColumn("start", F.coalesce("start", F.lit(0)) + F.coalesce("group_start", F.lit(0)))
    stop, width = F.col("start") + F.col("size"), F.lit(BLOCK_WORDS)
    pieces = placed.select(
        "number", "doc_id", "start", stop.alias("stop"),
        F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((stop - 1) / width))).alias("block"))
    first = F.greatest(F.col("start"), F.col("block") * width)
    pieces = pieces.select("number", "block", "doc_id", (first - F.col("start")).alias("first_word"),
                           (F.least(F.col("stop"), (F.col("block") + 1) * width) - first).alias("n_words"))
    # Spark takes the slots for as small as the range they are made from; they grow with the mix.
    slots = _slots(spark, quotas, blocks, seed).hint("merge")
    mixed = slots.join(pieces, ["number", "block"])
    return (sized.select("doc_id", "source", "size", "source_size", "target"),
            mixed.select("shard", "slot", "turn", "doc_id", "first_word", "n_words"))


def taken_words(sized: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of ``mix`` with ``taken``: the words that the mix takes from each, repeats counted."""
    taken = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    joined = sized.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left").drop("taken_id")
    return joined.withColumn("taken", F.coalesce("taken", F.lit(0)))


def _cut(text: str, pieces: list[dict]) -> str:
    """The taken pieces of a text, neighbouring ones joined as they stood, others by an empty line."""
    words = [m.span() for m in _WORD.finditer(text)]
    runs: list[list[int]] = []
    for piece in sorted(pieces, key=lambda p: (p["turn"], p["first_word"])):
        first, stop = piece["first_word"], piece["first_word"] + piece["n_words"]
        if runs and runs[-1][2] == piece["turn"] and runs[-1][1] == first:
            runs[-1][1] = stop
        else:
            runs.append([first, stop, piece["turn"]])
    return "\n\n".join(text if (a, b) == (0, len(words)) else text[words[a][0] : words[b - 1][1]] for a, b, _ in runs)


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with the text that the mix takes of each; those of which it takes none are left out.

    What is taken again follows the first time after an empty line, so
    that doc_id remains a key.
    """

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        return pa.array([_cut(t.as_py(), p.as_py()) for t, p in zip(texts, pieces, strict=True)], pa.string())

    pieces = mixed.groupBy(F.col("doc_id").alias("__taken_id")).agg(
        F.collect_list(F.struct("turn", "first_word", "n_words")).alias("__pieces"))
    joined = docs.where(F.col("text").isNotNull()).join(pieces, F.col("doc_id").eqNullSafe(F.col("__taken_id")))
    return joined.withColumn("text", cut("text", "__pieces")).select(docs.columns)
