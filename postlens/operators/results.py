"""Result messages: decode, validate, route, quarantine and encode.

All three result topics are read as one log (a UNION ALL of the topics).
A message is a distinct record (topic, partition, offset); arrival order
is ascending offset, then partition, then topic. The kind of a message is
taken from its payload prefix, not from the topic it was published on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import domains
from postlens.functions import messages as M
from postlens.operators.records import distinct_records

def arrival_order() -> Column:
    """Arrival order of messages (offset, partition, topic) as one value."""
    return F.struct(F.col("offset"), F.col("partition"), F.col("topic"))


def merge_topics(*logs: DataFrame) -> DataFrame:
    """One log of all result topics: a UNION ALL by column name."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def decode_messages(records: DataFrame) -> DataFrame:
    """Every distinct message with its decoding: topic, partition, offset,
    kind, counts (ordered map; null unless valid) and reason (null when the
    message is valid, else the first problem found)."""
    return decode_columns(distinct_records(records, "value"))


def decode_columns(msgs: DataFrame) -> DataFrame:
    """Decode rows that are already one per message (see ``decode_messages``);
    usable on a stream after streaming de-duplication."""
    content = M.json_string_content(F.col("value"))
    prefix = M.prefix_of(content)
    payload = M.payload_of(content)
    kind = M.kind_of(prefix)
    counts = M.parse_counts(payload)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(content.isNull(), F.lit("unquoted"))
        .when(~F.contains(content, F.lit(M.DELIMITER)), F.lit("no_delimiter"))
        .when(kind.isNull(), F.lit("unknown_prefix"))
        .when(counts.isNull(), F.lit("bad_payload"))
    )
    return msgs.select(
        "topic",
        "partition",
        "offset",
        F.when(reason.isNull(), kind).alias("kind"),
        F.when(reason.isNull(), counts).alias("counts"),
        reason.alias("reason"),
    )


def valid_messages(records: DataFrame) -> DataFrame:
    """Decoded messages that the dashboard can use."""
    return decode_messages(records).where(F.col("reason").isNull()).drop("reason")


def message_entries(messages: DataFrame) -> DataFrame:
    """One row per payload entry: topic, partition, offset, kind, position
    (0-based payload order), key (as written), count."""
    return messages.select(
        "topic", "partition", "offset", "kind", F.posexplode("counts").alias("position", "key", "count")
    ).withColumn("position", F.col("position").cast("bigint"))


def route_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with their kind and number of entries."""
    return messages.select(
        "topic", "partition", "offset", "kind", F.size("counts").cast("bigint").alias("entries")
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Messages the dashboard cannot use, with the reason."""
    return decode_messages(records).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason"
    )


def _entries(key: str):
    return F.array_sort(F.collect_list(F.struct("rank", F.col(key).alias("key"), "count")))


def encode_snapshots(snapshots: DataFrame, kind: str = domains.HASHTAG, key: str = "word",
                     batches: DataFrame | None = None) -> DataFrame:
    """One message per snapshot: topic, batch_id, value.

    ``snapshots`` holds batch_id, rank, key, count rows (at most k per
    batch, so each group gathered here is bounded by k). With ``batches``
    (a batch_id column) every listed batch gets a message, an empty
    snapshot giving ``{}``.
    """
    entries = snapshots.groupBy("batch_id").agg(_entries(key).alias("entries"))
    if batches is not None:
        entries = batches.select("batch_id").join(entries, "batch_id", "left")
    return entries.select(
        F.lit(domains.RESULT_TOPICS[kind]).alias("topic"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        M.encode_snapshot(kind, F.col("entries")).alias("value"),
    )


def encode_snapshot(snapshot: DataFrame, kind: str = domains.HASHTAG, key: str = "word") -> DataFrame:
    """The message of one snapshot (rank, key, count rows): one row with
    ``value``, also when the snapshot is empty (``{}``)."""
    return snapshot.agg(_entries(key).alias("entries")).select(M.encode_snapshot(kind, F.col("entries")).alias("value"))
