"""Dashboard boards kept current from a stream of result messages.

Every valid message becomes state rows: one per domain label it names
(topic and emotion kinds) or one holding all its entries (hashtag kind).
A streaming ``max_by`` over the arrival order (offset, partition, topic)
keeps, per label, the value of the last message naming it, and for the
hashtag board the entries of the last message; so the boards never
depend on which trigger saw which message. The state has at most one row
per domain label plus one, and after each trigger the three board tables
are rewritten from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import domains
from postlens.operators.boards import domain_frame
from postlens.operators.records import RECORD_KEY
from postlens.operators.results import decode_columns

_ENTRY = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())]))


def _in_domain(kind: Column, label: Column) -> Column:
    return (
        (kind == domains.CLASSIFICATION) & label.isin(list(domains.TOPIC_LABELS))
    ) | ((kind == domains.EMOTION) & label.isin(list(domains.EMOTION_LABELS)))


def board_state(result_records: DataFrame) -> DataFrame:
    """Latest value per board slot: kind, label (null for the hashtag
    board), count, entries (hashtag board only). Works on a stream."""
    msgs = decode_columns(result_records.select(*RECORD_KEY, "value").dropDuplicates(list(RECORD_KEY)))
    valid = msgs.where(F.col("reason").isNull())
    null_entries = F.lit(None).cast(_ENTRY)
    rows = F.when(
        F.col("kind") == domains.HASHTAG,
        F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("bigint").alias("count"),
                         F.map_entries("counts").alias("entries"))),
    ).otherwise(
        F.transform(F.map_entries("counts"), lambda e: F.struct(e["key"].alias("label"), e["value"].alias("count"),
                                                                null_entries.alias("entries")))
    )
    # Arrival order, then entry position: a later entry of the same label wins.
    slots = valid.select(
        "kind", "offset", "partition", "topic", F.posexplode(rows).alias("pos", "slot")
    ).select("kind", F.struct("offset", "partition", "topic", "pos").alias("order"), "slot.*")
    slots = slots.where((F.col("kind") == domains.HASHTAG) | _in_domain(F.col("kind"), F.col("label")))
    latest = slots.groupBy("kind", "label").agg(F.max_by(F.struct("count", "entries"), "order").alias("last"))
    return latest.select("kind", "label", "last.count", "last.entries")


def boards_from_state(state: DataFrame) -> DataFrame:
    """The three boards from board state: kind, position, label, count."""
    spark = state.sparkSession
    hashtag = state.where(F.col("kind") == domains.HASHTAG).select(F.posexplode("entries").alias("position", "e"))
    out = hashtag.select(
        F.lit(domains.HASHTAG).alias("kind"), F.col("position").cast("bigint").alias("position"),
        F.col("e.key").alias("label"), F.col("e.value").alias("count"),
    )
    for kind in (domains.CLASSIFICATION, domains.EMOTION):
        values = state.where(F.col("kind") == kind).select("label", F.col("count").alias("value"))
        board = domain_frame(spark, kind).join(F.broadcast(values), "label", "left").select(
            F.lit(kind).alias("kind"), "position", "label", F.coalesce("value", F.lit(0)).cast("bigint").alias("count")
        )
        out = out.unionByName(board)
    return out


class BoardTablesSink:
    """``foreachBatch`` handler: rewrite the board tables (one folder per
    kind) from the complete board state after each trigger."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        # At most one row per domain label plus the top entries: one file per kind.
        boards_from_state(state).coalesce(1).write.mode("overwrite").partitionBy("kind").parquet(self.path)
