"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Vectors are packed into R-trees by sort-tile-recursive packing: sorted by
one coordinate and cut into slabs, each slab by the next, down to leaves of
neighbours. The box around a leaf bounds each coordinate, and so the inner
product of any vector in it with an anchor. Each search begins with the leaf
that promises most; leaves whose bounds miss the window of wanted scores, or
lie below the k-th score found, are skipped. Many searches visit a leaf at
once, so that their scores are one matrix product.

Spark sorts all vectors by their first coordinate, so each batch of rows that
a task reads is a slab; the task packs it into a tree and searches it for a
block of anchors. Blocks of anchors have a fixed size and are searched for
one after another. At most the k best of each anchor and batch are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored
from postlens.sources import workspace

#: Vectors in a leaf, searches that are sent to all tasks at once, and those that visit a leaf together.
LEAF, SEARCHES, TOGETHER = 256, 4096, 256

_FOUND = "search long, id long, score long"


def pack(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: slabs by the coordinate that varies most, until they are small enough."""
    parts, leaves = [np.arange(len(vectors))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = vectors[rows]
        order = np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")
        slabs = int(np.ceil(np.sqrt(len(rows) / LEAF)))
        parts.extend(rows[part] for part in np.array_split(order, max(slabs, 2)))
    return leaves


def search(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, searches: dict[str, np.ndarray], k: int, same: bool,
           best: np.ndarray | None = None) -> tuple[list[int], list[int], list[int]]:
    """The k best rows for each search: its number, their ids and scores.

    A search has a vector, the id and label of its anchor, and the least and
    most score wanted. With ``same`` it looks for other rows of the anchor's
    label, else for rows of other labels. Equal scores go by smaller id.
    ``best`` holds the k best scores that each search found in other rows
    (-inf: none yet) and is brought up to date; rows below them are left out.
    """
    best = np.full((len(searches["search"]), k), -np.inf) if best is None else best
    leaves = pack(vectors)
    boxes = [np.array([bound(vectors[rows], axis=0) for rows in leaves]) for bound in (np.min, np.max)]
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    for start in range(0, len(best), TOGETHER):
        part = slice(start, start + TOGETHER)
        some = {name: values[part] for name, values in searches.items()}
        who, rows, scores = _search_together(vectors, ids, labels, leaves, boxes, some, k, same, best[part])
        for column, values in zip(found, (some["search"][who], ids[rows], scores.astype(np.int64))):
            column.extend(values.tolist())
    return found


def _search_together(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaves: list[np.ndarray], boxes: list[np.ndarray],
                     searches: dict[str, np.ndarray], k: int, same: bool, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``search`` for a few searches, which visit a leaf together: their places, rows and scores."""
    low, high = boxes
    up, down = np.maximum(searches["vector"], 0), np.minimum(searches["vector"], 0)
    most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    in_reach = (most >= searches["low"][:, None]) & (least <= searches["high"][:, None])
    promising = np.where(in_reach, np.minimum(most, searches["high"][:, None]), -np.inf).argmax(axis=1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def visit(leaf: int, who: np.ndarray) -> None:
        rows = leaves[leaf]
        scores = searches["vector"][who] @ vectors[rows].T
        fits = (scores >= np.maximum(searches["low"], best[:, 0])[who, None]) & (scores <= searches["high"][who, None])
        own_label = labels[rows] == searches["label"][who, None]
        fits &= own_label & (ids[rows] != searches["id"][who, None]) if same else ~own_label
        hit = fits.any(axis=1)
        if hit.any():
            who, fits, scores = who[hit], fits[hit], scores[hit]
            at, column = np.nonzero(fits)
            found.append((who[at], rows[column], scores[at, column]))
            # The k-th best score comes first.
            best[who] = np.partition(np.hstack([best[who], np.where(fits, scores, -np.inf)]), -k, axis=1)[:, -k:]

    # Each search begins with its most promising leaf, which spares it most others.
    for leaf in np.unique(promising).tolist():
        visit(leaf, np.flatnonzero((promising == leaf) & in_reach[:, leaf]))
    for leaf in np.argsort(-most.max(axis=0)).tolist():
        # A leaf that can only tie with the k-th may still hold a smaller id.
        who = np.flatnonzero(in_reach[:, leaf] & (promising != leaf) & (most[:, leaf] >= best[:, 0]))
        if len(who):
            visit(leaf, who)

    who, rows, scores = (np.concatenate(column) for column in zip(*found))
    kept = scores >= best[who, 0]
    who, rows, scores = who[kept], rows[kept], scores[kept]
    order = np.lexsort((ids[rows], -scores, who))
    who, rows, scores = who[order], rows[order], scores[order]
    first = np.arange(len(who)) - np.searchsorted(who, who) < k
    return who[first], rows[first], scores[first]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _search_batches(searches: dict[str, np.ndarray], k: int, same: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = np.full((len(searches["search"]), k), -np.inf)
    for batch in batches:
        if len(batch):
            found = search(_matrix(batch["vector"]), batch["id"].to_numpy(), batch["label"].to_numpy(), searches, k, same, best)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["search", "id", "score"])


def _best(vectors: DataFrame, searches: DataFrame, k: int, same: bool) -> DataFrame:
    """The k best rows over all batches for each search: search, id, score, rank.

    ``searches`` is a stored table; its rows go to the tasks in blocks of at
    most about ``SEARCHES``, dealt out by hash.
    """
    blocks = -(-searches.count() // SEARCHES)
    path = workspace.run_folder(vectors.sparkSession, "search-results")
    vectors.sparkSession.createDataFrame([], _FOUND).write.parquet(path)
    for block in range(blocks):
        rows = searches.where(F.pmod(F.xxhash64("search"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(rows):
            wanted = {name: rows[name].combine_chunks().to_numpy(zero_copy_only=False) for name in ("search", "id", "label", "low", "high")}
            wanted["vector"] = _matrix(rows["vector"].combine_chunks())
            vectors.mapInArrow(partial(_search_batches, wanted, k, same), _FOUND).write.mode("append").parquet(path)
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = vectors.sparkSession.read.schema(_FOUND).parquet(path)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def prepared(table: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as id, label and vector (whole numbers: components times
    ``scale``, rounded down), sorted by their first component over all tasks."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~unusable)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
    # Rows with equal keys would be the same row to an anchor; one is enough.
    rows = stored(rows.dropDuplicates(["id"]), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", missing)).withColumn("first", F.get("vector", F.lit(0)))
    return stored(rows.repartitionByRange("first", "id").sortWithinPartitions("first", "id").drop("first"), "vectors-sorted")


def mine(table: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
         scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    A score is the inner product with the anchor, of vectors in whole
    numbers. An anchor's positives are the other rows of its label with the
    highest scores. Its negatives are the highest rows of other labels whose
    score is between ``percent`` of the positive's; ties go by smaller key.
    ``anchors`` is a condition on the column id that tells which rows are
    anchors.

    Rows without key, label or vector, or with a component that is null or
    not finite, take no part; of rows with the same key one does. Shorter
    vectors count as if zeros followed. Other columns are ignored. An anchor
    without positives or negatives has no rows.
    """
    vectors = prepared(table, key, vector, label, scale)
    first = vectors.where(anchors).select(F.col("id").alias("search"), "id", "label", "vector",
                                          F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    first = stored(first, "anchors")
    near = _best(vectors, first, positives, same=True).select("search", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    near = stored(near, "positives")
    # The bounds in whole numbers; those of a score below 0 exclude each other.
    bounds = [F.ceil(F.col("positive_score") * percent[0] / 100), F.floor(F.col("positive_score") * percent[1] / 100)]
    pairs = near.join(first.drop("low", "high"), "search").withColumn("low", bounds[0].cast("double")).withColumn("high", bounds[1].cast("double"))
    pairs = pairs.where("low <= high").withColumnRenamed("search", "anchor_id")
    pairs = stored(pairs.withColumn("search", F.monotonically_increasing_id()), "pairs")
    found = _best(vectors, pairs.select("search", "id", "label", "vector", "low", "high"), negatives, same=False)
    found = found.select("search", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    named = pairs.select("search", "anchor_id", "positive_id", "positive_score").join(found, "search")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
