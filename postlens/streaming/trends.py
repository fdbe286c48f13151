"""Rising tags of each hour, kept current while records arrive.

A stream counts tags by the hour of their record's own time. A trigger
changes some of these counts; only the hours that they can affect, their own
and the 24 after it, are ranked again. Late records thus correct the hours
they belong to, whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators import trends
from postlens.operators.hashtags import tag_occurrences
from postlens.streaming import runner
from postlens.streaming.analytics import distinct_record_stream
from postlens.streaming.changes import ChangeTable


def hourly_count_stream(records: DataFrame) -> DataFrame:
    """All-time tag occurrences by hour of record time: hour, word, count."""
    text = P.parse_post(F.col("value"))["text"]
    hour = trends.utc_hour(F.col("timestamp"))
    tagged = distinct_record_stream(records, hour.alias("hour"), H.tags(text).alias("tags"))
    return tag_occurrences(tagged, "hour").groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))


class RisingTagsSink:
    """``foreachBatch`` handler for the changed rows of the hourly counts.

    It keeps two tables below ``path``: the hourly counts, and one row for
    each hour with its ranking. The hours that a trigger touches are the only
    thing gathered on the driver, one number each.
    """

    def __init__(self, path: str, k: int = 10):
        self.k = k
        self.counts = ChangeTable(runner.sub(path, "counts"), ["hour", "word"], "hour BIGINT, word STRING, count BIGINT", "hour")
        entries = "ARRAY<STRUCT<rank: BIGINT, word: STRING, count: BIGINT, previous: BIGINT>>"
        self.rankings = ChangeTable(runner.sub(path, "rankings"), ["hour"], f"hour BIGINT, entries {entries}")

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        self.counts.write(changes, batch_id)
        touched = self.counts.changed(spark, batch_id).select("hour").distinct()
        ranked_hours = touched.select(F.explode(F.sequence("hour", F.col("hour") + trends.DAY)).alias("hour")).distinct()
        hours = {row.hour + i for row in touched.collect() for i in range(trends.DAY + 1)}
        needed = hours | {hour - trends.DAY for hour in hours}
        hourly = self.counts.read(spark, batch_id, F.col("hour").isin(*needed) if needed else F.lit(False))
        top = trends.rising_tags(hourly, self.k, F.col("hour").isin(*hours) if hours else F.lit(False))
        entries = top.groupBy("hour").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count", "previous"))).alias("entries"))
        # An hour in which nothing rises any more gets an empty ranking.
        empty = F.array().cast(entries.schema["entries"].dataType)
        rankings = ranked_hours.join(entries, "hour", "left").select("hour", F.coalesce("entries", empty).alias("entries"))
        # Not coalesced: one task would then rank all hours.
        self.rankings.write(rankings.repartition(1), batch_id)

    def rising(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The rankings after a trigger: hour (its start), rank, word, count, previous."""
        rows = self.rankings.read(spark, batch_id).select("hour", F.inline("entries"))
        return rows.withColumn("hour", trends.hour_start(F.col("hour")))
