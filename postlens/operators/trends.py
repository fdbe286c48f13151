"""Tags that rise fastest in an hour, against the day before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hours before an hour that it is compared with.
DAY = 24


def utc_hour(ts: Column) -> Column:
    """Whole UTC hours since the epoch; independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def hour_start(hour: Column) -> Column:
    """The time at which an hour (counted since the epoch) starts."""
    return F.timestamp_seconds(hour * 3600)


def rising_tags(hourly: DataFrame, k: int = 10, hours: Column | None = None) -> DataFrame:
    """The k tags that rise most in each hour: hour, rank, word, count, previous.

    ``hourly`` holds hour (since the epoch), word, count, one row for each
    tag and hour with occurrences. ``previous`` is the tag's count over the
    24 hours before; the rise is 24 * count - previous, and only tags with a
    rise above 0 are ranked, ties by tag. ``hours``, a condition on ``hour``,
    limits what is ranked to hours whose day before is in ``hourly`` as well.

    The window is that of one tag, whose rows are as many as hours, and the
    ranking keeps k rows of an hour in each task before they are shuffled.
    """
    day_before = Window.partitionBy("word").orderBy("hour").rangeBetween(-DAY, -1)
    previous = F.coalesce(F.sum("count").over(day_before), F.lit(0)).cast("bigint")
    rises = hourly.select("hour", "word", "count", previous.alias("previous"))
    if hours is not None:
        rises = rises.where(hours)
    rise = DAY * F.col("count") - F.col("previous")
    order = Window.partitionBy("hour").orderBy(rise.desc(), F.col("word"))
    ranked = rises.where(rise > 0).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("hour", "rank", "word", "count", "previous")
