"""Hashtag operators: tokens, qualifying tokens, tags, counts, rankings.

Each operator is a chain of built-in expressions (JSON parse, split,
filter, regexp_replace, generator) and hash aggregates: one codegen stage
runs from the scan to the partial de-duplication of records, and another
from the generator to the partial count, so a hot tag is folded map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators.records import distinct_records


def explode_values(df: DataFrame, array: Column, name: str, *keep: str) -> DataFrame:
    """One row per non-null element of ``array``, as column ``name``.

    The outer generator plus a null filter gives the rows of ``explode``
    without the ``size(array) > 0`` filter Spark would infer for ``explode``
    and push below the de-duplication, where it would evaluate the whole
    parse-split-clean chain a second time for every record.
    """
    rows = df.select(*keep, F.explode_outer(array).alias(name))
    return rows.where(F.col(name).isNotNull())


def tokenize(texts: DataFrame, id_cols=("partition", "offset")) -> DataFrame:
    """One row per space-separated token: id columns, pos (0-based), token.

    Empty text gives one empty token; null text gives none.
    """
    rows = texts.select(*id_cols, F.posexplode_outer(H.tokens(F.col("text"))).alias("pos", "token"))
    return rows.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("bigint"))


def hashtag_tokens(texts: DataFrame, id_cols=("partition", "offset")) -> DataFrame:
    """Tokens that qualify as hashtags, unchanged, with their positions."""
    return tokenize(texts, id_cols).where(H.is_hashtag(F.col("token")))


def hashtag_extract(texts: DataFrame, id_cols=("partition", "offset")) -> DataFrame:
    """One row per hashtag occurrence: id columns, pos, word (the clean tag)."""
    return hashtag_tokens(texts, id_cols).select(*id_cols, "pos", H.clean_tag(F.col("token")).alias("word"))


def record_tags(records: DataFrame) -> DataFrame:
    """Tags of every distinct post record: topic, partition, offset, tags.

    The tag array is derived before de-duplication so that only the tags,
    not the post text, are shuffled.
    """
    text = P.parse_post(F.col("value"))["text"]
    return distinct_records(records, H.tags(text).alias("tags"))


def tag_occurrences(tagged: DataFrame, *keep: str) -> DataFrame:
    """One row per tag occurrence (``word``) from a ``tags`` array column."""
    return explode_values(tagged, F.col("tags"), "word", *keep)


def text_tags(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per tag occurrence (``word``) of a ``text`` column."""
    return explode_values(texts, H.tags(F.col("text")), "word", *keep)


def count_tags(occurrences: DataFrame) -> DataFrame:
    """Occurrences per tag: word, count (exact strings, case kept)."""
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hashtag_counts(records: DataFrame) -> DataFrame:
    """Occurrences per tag over the distinct post records of a topic."""
    return count_tags(tag_occurrences(record_tags(records)))


def ranking_order(key: str = "word") -> list[Column]:
    """Count descending, then key ascending by code point."""
    return [F.col("count").desc(), F.col(key).asc()]


def top_k(counts: DataFrame, k: int, key: str = "word") -> DataFrame:
    """The k rows with the highest counts: rank (1 upward), key, count.

    ``orderBy`` + ``limit`` plans as a per-partition top-k followed by one
    merge of k rows per partition; the rank is numbered on those k rows.
    """
    top = counts.orderBy(*ranking_order(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(*ranking_order(key))).cast("bigint")
    return top.select(rank.alias("rank"), key, F.col("count").cast("bigint").alias("count"))


def top_k_per_group(counts: DataFrame, group: str, k: int, key: str = "word") -> DataFrame:
    """Top k per group: group, rank, key, count.

    A ``row_number() <= k`` filter lets Spark keep only k rows per group in
    each task before the shuffle, so a big group never gathers all its rows.
    """
    w = Window.partitionBy(group).orderBy(*ranking_order(key))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select(group, "rank", key, F.col("count").cast("bigint").alias("count"))
    )


def utc_day(ts: Column) -> Column:
    """Whole UTC days since the epoch; independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")


def _record_tags() -> Column:
    return H.tags(P.parse_post(F.col("value"))["text"])


def daily_tags(records: DataFrame) -> DataFrame:
    """One row per tag occurrence of the distinct records: day (UTC days
    since the epoch), word."""
    tagged = distinct_records(records, utc_day(F.col("timestamp")).alias("day"), _record_tags().alias("tags"))
    return tag_occurrences(tagged, "day")


def _daily_tables(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-(day, word) occurrences (word null for records without tags) and
    the batches: one row per day present with batch_id and n_batches."""
    tagged = distinct_records(records, utc_day(F.col("timestamp")).alias("day"), _record_tags().alias("tags"))
    # A record without tags still makes its day a batch: the outer generator
    # keeps it as a null word. The day list is aggregated from this one
    # per-(day, word) table, so the record scan and its shuffles run once
    # and are reused by every branch that needs them.
    per_day = tagged.select("day", F.explode_outer("tags").alias("word")).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    days = per_day.groupBy("day").agg(F.sum("n").alias("n"))
    batches = days.select(
        "day",
        (F.row_number().over(Window.orderBy("day")) - 1).cast("bigint").alias("batch_id"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("n_batches"),
    )
    return per_day, batches


def daily_batches(records: DataFrame) -> DataFrame:
    """The replay's micro-batches: day (UTC days since the epoch), batch_id."""
    return _daily_tables(records)[1].select("day", "batch_id")


def daily_snapshots(records: DataFrame, k: int = 10) -> DataFrame:
    """Running top-k tags after each UTC day of records, as a replay.

    Day d of the records present is micro-batch ``batch_id`` d (from 0, in
    day order); after each batch the top k tags over all records so far
    are reported: batch_id, rank, word, count.

    Each tag's running count only changes on days it occurs, so it is
    summed once per (tag, day) and then held over the following batches
    up to the tag's next day. Only the day's top k are held, so the rows
    before the per-batch top-k are at most k for each two days.
    """
    per_day, batches = _daily_tables(records)
    per_day = per_day.where(F.col("word").isNotNull())
    w = Window.partitionBy("word").orderBy("day")
    running = per_day.select(
        "word",
        "day",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.lead("day").over(w).alias("next_day"),
    )
    # Of the tags that changed on a day, those below its top k can't be in a
    # later top k before they change again: the k above them only grow.
    leading = F.row_number().over(Window.partitionBy("day").orderBy(*ranking_order()))
    running = running.withColumn("leading", leading).where(F.col("leading") <= k).drop("leading")
    start = batches.withColumnRenamed("batch_id", "first_batch")
    stop = batches.select(F.col("day").alias("next_day"), F.col("batch_id").alias("stop_batch"))
    held = (
        running.join(start, "day")
        .join(stop, "next_day", "left")
        .select(
            "word",
            "count",
            F.explode(
                F.sequence(F.col("first_batch"), F.coalesce(F.col("stop_batch"), F.col("n_batches")) - 1)
            ).alias("batch_id"),
        )
    )
    return top_k_per_group(held, "batch_id", k)
