"""Continuous feed ingest: landed API lines to post records.

Lines are de-duplicated on line_id across triggers; every trigger then
unwraps its envelopes as the batch ingest does, appends the posts as
unkeyed records (value: the post object as JSON) to the posts topic and
records the trigger's line, message and post counts, whose sum is the
running total. The counts are observed while the posts are written, so each
batch is read once.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlens.operators import ingest
from postlens.streaming import runner

log = logging.getLogger(__name__)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A line stream with each line_id once across all triggers."""
    return lines.select("line_id", "received_at", "raw").dropDuplicates(["line_id"])


COUNTS = ("lines", "messages", "posts")


class FeedIngestSink:
    """``foreachBatch`` handler: publish posts and record intake counts.

    Each trigger writes its own counts and the running totals (its counts
    plus the previous trigger's totals), so reporting the totals reads one
    small file whatever the number of triggers so far. Both writes are
    keyed by the batch id, so a replayed trigger replaces its own output.
    """

    def __init__(self, posts_sink, counts_path: str):
        self.posts_sink = posts_sink
        self.counts_path = counts_path

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        observed = Observation()
        # No shuffle follows before the write, so a task that runs again isn't counted twice.
        opened = ingest.opened_lines(lines)
        posts = ingest.post_records(opened.observe(observed, *ingest.intake_counts()).where("yields_post"))
        if self.posts_sink.write_batch(posts, batch_id):
            counts = observed.get
        else:  # written before a restart, which came before the counts were
            counts = opened.agg(*ingest.intake_counts()).first().asDict()
        previous = (self._totals(spark, batch_id - 1) if batch_id > 0 else None) or {}
        row = {c: counts[c] for c in COUNTS}
        row |= {f"total_{c}": counts[c] + previous.get(f"total_{c}", 0) for c in COUNTS}
        spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").parquet(self._path(batch_id))
        log.info("feed ingest after batch %d: %s lines, %s messages, %s posts received in total",
                 batch_id, row["total_lines"], row["total_messages"], row["total_posts"])

    def _path(self, batch_id: int) -> str:
        return runner.sub(self.counts_path, f"batch_id={batch_id}")

    def _totals(self, spark, batch_id: int) -> dict | None:
        try:
            return spark.read.parquet(self._path(batch_id)).first().asDict()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


def running_counts(spark, counts_path: str) -> DataFrame:
    """Running totals after the last trigger so far: lines, messages, posts."""
    counts = spark.read.parquet(counts_path)
    last = counts.agg(F.max("batch_id").alias("batch_id"))
    return counts.join(last, "batch_id").select(*[F.col(f"total_{c}").cast("bigint").alias(c) for c in COUNTS])
