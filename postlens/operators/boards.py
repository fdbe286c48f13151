"""Dashboard boards folded from the result log.

Hashtag board: each valid hashtag message replaces the whole board, so
the board is the entries of the last one (an empty object empties it).
Topic and emotion boards: a fixed label list; each message overwrites the
labels it names (counts are never summed) and labels outside the list are
ignored, so each label holds its value from the last message naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens import domains
from postlens.operators.results import arrival_order


def domain_frame(spark: SparkSession, kind: str) -> DataFrame:
    """The fixed label list of a board: position (0-based), label."""
    labels = domains.LABEL_DOMAINS[kind]
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("position", "label")
    ).withColumn("position", F.col("position").cast("bigint"))


def hashtag_board(messages: DataFrame) -> DataFrame:
    """Entries of the last valid hashtag message: rank, word, count."""
    last = messages.where(F.col("kind") == domains.HASHTAG).agg(
        F.max_by(F.map_entries("counts"), arrival_order()).alias("entries")
    )
    return last.select(F.posexplode("entries").alias("pos", "entry")).select(
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.col("entry.key").alias("word"),
        F.col("entry.value").alias("count"),
    )


def label_board(messages: DataFrame, kind: str) -> DataFrame:
    """Fixed-domain board of a label kind: position, label, count.

    Entries are first narrowed to the domain labels, so the per-label
    ``max_by`` (the value of the last message naming the label) has at
    most one group per domain label, and the join to the domain is
    between two tables of at most 10 rows.
    """
    spark = messages.sparkSession
    domain = domain_frame(spark, kind)
    labels = list(domains.LABEL_DOMAINS[kind])
    # Within one message a later entry overwrites an earlier one of the same label.
    latest = (
        messages.where(F.col("kind") == kind)
        .select("offset", "partition", "topic", F.posexplode("counts").alias("pos", "label", "value"))
        .where(F.col("label").isin(labels))
        .groupBy("label")
        .agg(F.max_by("value", F.struct("offset", "partition", "topic", "pos")).alias("value"))
    )
    return (
        domain.join(F.broadcast(latest), "label", "left")
        .select("position", "label", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("count"))
    )


def dashboard_boards(messages: DataFrame) -> DataFrame:
    """All three boards as kind, position (0-based), label, count."""
    hashtags = hashtag_board(messages).select(
        F.lit(domains.HASHTAG).alias("kind"),
        (F.col("rank") - 1).alias("position"),
        F.col("word").alias("label"),
        "count",
    )
    out = hashtags
    for kind in (domains.CLASSIFICATION, domains.EMOTION):
        out = out.unionByName(label_board(messages, kind).select(F.lit(kind).alias("kind"), "position", "label", "count"))
    return out


def _named_value(counts, label):
    """The value a message gives a label (its last entry of that name), or null."""
    named = F.filter(F.map_entries(counts), lambda e: e["key"] == label)
    return F.when(F.size(named) > 0, F.element_at(named, -1)["value"])


# Offsets whose messages one task folds.
HISTORY_BLOCK = 10_000


def label_history(messages: DataFrame, kind: str, block: int = HISTORY_BLOCK) -> DataFrame:
    """A label board right after each of its messages, as in ``board_history``.

    Values are carried forward in two levels. Within a block of offsets, each
    message takes the last value of every label so far; what each block ends
    with is then carried over the blocks, of which there are few.
    """
    labels = domains.LABEL_DOMAINS[kind]
    values = [f"value_{i}" for i in range(len(labels))]
    order = ["offset", "partition", "topic"]
    given = messages.where(F.col("kind") == kind).select(
        *order, F.floor(F.col("offset") / F.lit(block)).alias("block"),
        *[_named_value(F.col("counts"), F.lit(label)).alias(value) for label, value in zip(labels, values)],
    )
    upto_now = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = given.select(*order, "block", *[F.last(v, ignorenulls=True).over(upto_now).alias(v) for v in values])
    ends = folded.groupBy("block").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("end")).select("block", "end.*")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("block", *[F.last(v, ignorenulls=True).over(earlier).alias(f"carried_{v}") for v in values])
    entries = [
        F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(label).alias("label"), F.coalesce(v, f"carried_{v}", F.lit(0)).cast("bigint").alias("count"))
        for i, (label, v) in enumerate(zip(labels, values))
    ]
    return folded.join(carried, "block").select("topic", "partition", "offset", F.lit(kind).alias("kind"), F.inline(F.array(*entries)))


def board_history(messages: DataFrame) -> DataFrame:
    """The affected board right after each valid message: topic, partition,
    offset, kind, position, label, count. A hashtag message's board is its
    own entries; a label board holds the last value given to each label."""
    out = messages.where(F.col("kind") == domains.HASHTAG).select(
        "topic", "partition", "offset", "kind", F.posexplode("counts").alias("position", "label", "count")
    ).withColumn("position", F.col("position").cast("bigint"))
    for kind in (domains.CLASSIFICATION, domains.EMOTION):
        out = out.unionByName(label_history(messages, kind))
    return out


def write_boards(boards_df: DataFrame, path: str) -> DataFrame:
    """Replace the board tables (one folder per kind) and read them back.

    Boards are bounded (fixed domains plus the top entries), so they are
    written by one task instead of one small file per shuffle partition.
    """
    boards_df.coalesce(1).write.mode("overwrite").partitionBy("kind").parquet(path)
    spark = boards_df.sparkSession
    return spark.read.parquet(path).select("kind", "position", "label", "count")
