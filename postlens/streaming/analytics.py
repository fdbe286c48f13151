"""Running analytics over the post stream, published per trigger.

Each analysis is one streaming query: distinct post records (streaming
de-duplication on the record key, so a record read twice counts once
whatever the trigger split), an all-time count per key kept in
checkpointed state, and a ``foreachBatch`` publisher that receives the
complete count table after every trigger.

An exact all-time count keeps one state row per distinct key and the
complete output mode re-emits all of them every trigger; that is the
meaning of a running all-time ranking. Top-k publishing then reduces the
re-emitted table to k rows with a per-task top-k.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import domains
from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators.hashtags import ranking_order, tag_occurrences, top_k, top_k_per_group
from postlens.operators.records import RECORD_KEY
from postlens.operators.results import encode_snapshot
from postlens.streaming import runner


def distinct_record_stream(records: DataFrame, *derived) -> DataFrame:
    """Stream rows derived per record, one per record key across all triggers."""
    return records.select(*RECORD_KEY, *derived).dropDuplicates(list(RECORD_KEY))


def hashtag_count_stream(records: DataFrame) -> DataFrame:
    """All-time tag occurrences over a record stream: word, count."""
    text = P.parse_post(F.col("value"))["text"]
    tagged = distinct_record_stream(records, H.tags(text).alias("tags"))
    return tag_occurrences(tagged).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def label_count_stream(records: DataFrame, labeler: Callable[[DataFrame, str], DataFrame], label_col: str
                       ) -> DataFrame:
    """All-time records per label: label_col, count. ``labeler(df, col)``
    adds the label column to a stream of non-null texts."""
    text = P.parse_post(F.col("value"))["text"]
    texts = distinct_record_stream(records, text.alias("text")).where(F.col("text").isNotNull())
    return labeler(texts, label_col).groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


class SnapshotPublisher:
    """``foreachBatch`` handler for a complete count table.

    After each trigger it (1) replaces the count table at ``counts_path``,
    (2) writes the ranked top-k rows under ``snapshots_path/batch_id=N``
    and (3) publishes one ``"<kind>_result@@{...}"`` message for the
    trigger to the kind's result topic. Every write is keyed by the batch
    id, so a replayed trigger rewrites its own output instead of adding to it.
    With ``console_rows`` it also prints that many rows of the sorted table.
    """

    def __init__(self, kind: str, key: str, topic_sink, counts_path: str | None = None,
                 snapshots_path: str | None = None, k: int | None = None, console_rows: int = 0):
        self.kind = kind
        self.key = key
        self.sink = topic_sink
        self.counts_path = counts_path
        self.snapshots_path = snapshots_path
        self.k = k or domains.SNAPSHOT_SIZES[kind]
        self.console_rows = console_rows

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        counts = counts.persist()
        try:
            if self.counts_path:
                counts.write.mode("overwrite").parquet(self.counts_path)
            if self.console_rows:
                # Operator view: the sorted count table, untruncated text.
                counts.orderBy(*ranking_order(self.key)).show(self.console_rows, truncate=False)
            snapshot = top_k(counts, self.k, self.key).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            snapshot = snapshot.persist()
            if self.snapshots_path:
                snapshot.drop("batch_id").write.mode("overwrite").parquet(
                    runner.sub(self.snapshots_path, f"batch_id={batch_id}")
                )
            message = encode_snapshot(snapshot, self.kind, self.key).select(F.col("value").cast("binary").alias("value"))
            self.sink.write_batch(message.withColumn("offset", F.lit(batch_id)), batch_id, topic=domains.RESULT_TOPICS[self.kind])
            snapshot.unpersist()
        finally:
            counts.unpersist()


def start_publishing(counts_stream: DataFrame, publisher: SnapshotPublisher, checkpoint: str,
                     trigger: dict | None = None, name: str | None = None):
    """Start a complete-mode query that hands every trigger's table to a publisher."""
    return runner.start_foreach(counts_stream, publisher, checkpoint, "complete", trigger, name)


def shared_count_stream(records: DataFrame, labelers: dict[str, Callable[[DataFrame, str], DataFrame]]
                        ) -> DataFrame:
    """Hashtag, topic and emotion counts from one scan, one de-duplication
    state and one aggregation state: kind, key, count.

    Every distinct record with text becomes (kind, key) rows: one per tag
    occurrence, plus one per labeler (``{kind: labeler}``), so the three
    analyses share the parse and the shuffle instead of reading the stream
    three times.
    """
    text = P.parse_post(F.col("value"))["text"]
    texts = distinct_record_stream(records, text.alias("text")).where(F.col("text").isNotNull())
    for kind, labeler in labelers.items():
        texts = labeler(texts, f"label_{kind}")
    tag_rows = F.transform(H.tags(F.col("text")), lambda t: F.struct(F.lit(domains.HASHTAG).alias("kind"), t.alias("key")))
    label_rows = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"label_{kind}").alias("key")) for kind in labelers])
    rows = texts.select(F.explode(F.concat(tag_rows, label_rows)).alias("row")).select("row.*")
    return rows.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("count"))


class LeadersPublisher:
    """``foreachBatch`` handler for the changed rows (kind, key, count) of
    running counts: publishes the leading keys of each kind after a trigger.

    Counts only grow, so a key that leads now either led before or has just
    changed. The leaders of the last trigger and the changed rows are thus
    enough, and the whole count table is neither sent nor written. Leaders are
    kept below ``leaders_path``, one folder for each trigger.
    """

    def __init__(self, sinks: dict, leaders_path: str):
        self.sinks = sinks
        self.leaders_path = leaders_path

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        rows = changes.select("kind", "key", "count")
        if batch_id > 0:
            rows = rows.unionByName(self.leaders(spark, batch_id - 1).drop("rank"))
        newest = rows.groupBy("kind", "key").agg(F.max("count").alias("count"))
        most = F.element_at(F.create_map(*[F.lit(x) for item in domains.SNAPSHOT_SIZES.items() for x in item]), F.col("kind"))
        leaders = top_k_per_group(newest, "kind", max(domains.SNAPSHOT_SIZES.values()), "key").where(F.col("rank") <= most)
        # Not coalesced: one task would then rank all keys.
        leaders.repartition(1).write.mode("overwrite").parquet(self._path(batch_id))
        kept = self.leaders(spark, batch_id)
        for kind, sink in self.sinks.items():
            message = encode_snapshot(kept.where(F.col("kind") == kind), kind, "key")
            message = message.select(F.col("value").cast("binary").alias("value"), F.lit(batch_id).alias("offset"))
            sink.write_batch(message, batch_id, topic=domains.RESULT_TOPICS[kind])

    def leaders(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The leading keys after a trigger: kind, rank, key, count."""
        return spark.read.schema("kind STRING, rank BIGINT, key STRING, count BIGINT").parquet(self._path(batch_id))

    def _path(self, batch_id: int) -> str:
        return runner.sub(self.leaders_path, f"batch_id={batch_id}")
