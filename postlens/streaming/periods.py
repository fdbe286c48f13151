"""Top tags of any period from small hourly summaries, without a second look at the posts.

Each hour of record time has a frequent-items sketch of bounded size.
Sketches merge: a trigger adds its records to those of their hours, late
ones too, and a day or the whole feed is the merged sketch of its hours. The
error of an estimate stays a fixed share of the period's tag occurrences,
however many triggers and hours were merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators import trends
from postlens.operators.approx import SUMMARY_CAPACITY
from postlens.operators.hashtags import ranking_order, tag_occurrences
from postlens.streaming import runner
from postlens.streaming.analytics import distinct_record_stream
from postlens.streaming.changes import ChangeTable


def hourly_tag_stream(records: DataFrame) -> DataFrame:
    """Tag occurrences of each distinct record: hour, word."""
    text = P.parse_post(F.col("value"))["text"]
    tagged = distinct_record_stream(records, trends.utc_hour(F.col("timestamp")).alias("hour"), H.tags(text).alias("tags"))
    return tag_occurrences(tagged, "hour")


def _merged(capacity: int) -> str:
    return f"approx_top_k_combine(summary, {capacity})"


class HourlySummariesSink:
    """``foreachBatch`` handler that keeps one summary of tags for each hour.

    A trigger reads the summaries of the hours it touches as they were after
    the trigger before it, so one that runs again comes to the same result.
    """

    def __init__(self, path: str, capacity: int = SUMMARY_CAPACITY):
        self.path, self.capacity = path, capacity

    def _table(self, spark: SparkSession) -> ChangeTable:
        empty = spark.createDataFrame([], "hour BIGINT, word STRING")
        return ChangeTable(runner.sub(self.path, "summaries"), ["hour"], f"hour BIGINT, summary {self._summed(empty).schema['summary'].dataType.simpleString()}")

    def _summed(self, occurrences: DataFrame) -> DataFrame:
        return occurrences.groupBy("hour").agg(F.expr(f"approx_top_k_accumulate(word, {self.capacity})").alias("summary"))

    def __call__(self, occurrences: DataFrame, batch_id: int) -> None:
        spark, table = occurrences.sparkSession, self._table(occurrences.sparkSession)
        added = self._summed(occurrences)
        before = table.read(spark, batch_id - 1 if batch_id else None)
        before = before.join(added.select("hour"), "hour", "left_semi")
        table.write(before.unionByName(added).groupBy("hour").agg(F.expr(_merged(self.capacity)).alias("summary")), batch_id)

    def top_tags(self, spark: SparkSession, batch_id: int | None, k: int = 10) -> DataFrame:
        """Top tags of each UTC day ('day') and of the whole feed ('all') after
        a trigger: period, start, rank, word, count (an estimate)."""
        hours = self._table(spark).read(spark, batch_id)
        day = F.floor(F.col("hour") / F.lit(trends.DAY)) * F.lit(trends.DAY)
        days = hours.groupBy(day.alias("first")).agg(F.expr(_merged(self.capacity)).alias("summary"))
        # Grouped by a constant, so that no day gives no feed.
        feed = days.groupBy(F.lit("all").alias("period")).agg(F.min("first").alias("first"), F.expr(_merged(self.capacity)).alias("summary"))
        periods = days.select(F.lit("day").alias("period"), "first", "summary").unionByName(feed)
        found = periods.select("period", "first", F.expr(f"inline(approx_top_k_estimate(summary, {k}))").alias("word", "count"))
        rank = F.row_number().over(Window.partitionBy("period", "first").orderBy(*ranking_order()))
        return found.select("period", trends.hour_start(F.col("first")).alias("start"), rank.cast("bigint").alias("rank"), "word", F.col("count").cast("bigint").alias("count"))
