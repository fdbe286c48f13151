"""Feed ingest: raw post-stream lines to post records.

A received line is an envelope ``{"data": <post>, "matching_rules": [...]}``.
It yields a post when, trimmed of surrounding white space, it parses as a
JSON object whose ``data`` member is a JSON object. Null or blank lines
(keep-alives), error objects, envelopes without data, and malformed or
truncated lines yield none and never fail the job. Each line_id counts
once (a line landed twice is a copy); an envelope received again under a
new line_id is a new message and yields another record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import domains, schemas
from postlens.functions import posts as P

# Lines the post-stream API is allowed to deliver per run before intake
# stops; the 400th message disconnects the stream and is not processed.
API_MESSAGE_QUOTA = 399


def _trimmed() -> Column:
    return P.trim_whitespace(F.col("raw"))


# A number with more digits than a double holds.
LONG_DECIMAL = r"\d\.\d{15}|\d{15}\d*\.\d"


def _data_text(trimmed: Column) -> Column:
    """The ``data`` member as JSON text. Texts with long decimals are read as
    variants, which keep up to 38 digits where doubles would round."""
    exact = F.to_json(F.try_variant_get(F.try_parse_json(trimmed), "$.data", "variant"))
    plain = F.get_json_object(trimmed, "$.data")
    return F.when(trimmed.rlike(LONG_DECIMAL), F.coalesce(exact, plain)).otherwise(plain)


def _reason(trimmed: Column) -> Column:
    """Why a line yields no post (null when it yields one)."""
    keys = P.object_keys(trimmed)
    data_is_object = P.parse_object(trimmed, schemas.ENVELOPE)["data"].isNotNull()

    def has(name: str) -> Column:
        return F.array_contains(keys, F.lit(name))

    return (
        F.when(trimmed.isNull() | (trimmed == ""), F.lit("blank"))
        .when(keys.isNull(), F.lit("not_json"))
        .when(has("errors") & ~has("data"), F.lit("error"))
        .when(~has("data") | ~data_is_object, F.lit("no_data"))
    )


def _distinct_lines(lines: DataFrame, *derived: Column) -> DataFrame:
    """One row per line_id with columns derived from its raw text.

    A line landed twice is a copy, so its derived values agree; deriving
    before the hash ``distinct`` keeps the raw text out of the shuffle.
    """
    return lines.select("line_id", *derived).distinct()


def yielding_lines(lines: DataFrame, *derived: Column) -> DataFrame:
    """One row per line that yields a post, with columns derived from its raw text."""
    return _distinct_lines(lines.where(_reason(_trimmed()).isNull()), *derived)


def opened_lines(lines: DataFrame) -> DataFrame:
    """Each line with what it holds: line_id, received_at, is_message,
    yields_post, data (the post object as JSON text, if it yields one).
    ``lines`` has each line_id once."""
    trimmed = _trimmed()
    yields = _reason(trimmed).isNull()
    return lines.select(
        "line_id", "received_at", (trimmed != "").alias("is_message"), yields.alias("yields_post"),
        F.when(yields, _data_text(trimmed)).alias("data"),
    )


def intake_counts() -> list[Column]:
    """Aggregates over lines with is_message and yields_post: lines, messages, posts."""
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_message"), F.lit(1))).alias("messages"),
        F.count(F.when(F.col("yields_post"), F.lit(1))).alias("posts"),
    ]


def unwrap_envelopes(lines: DataFrame) -> DataFrame:
    """One row per line that yields a post: line_id, received_at, id, text,
    edit_history_tweet_ids, and ``data`` (the post object as JSON text, all
    of its members kept, ready to be published as a record value)."""
    trimmed = _trimmed()
    post = P.parse_object(trimmed, schemas.ENVELOPE)["data"]
    return yielding_lines(
        lines,
        F.col("received_at"),
        post["id"].alias("id"),
        post["text"].alias("text"),
        post["edit_history_tweet_ids"].alias("edit_history_tweet_ids"),
        _data_text(trimmed).alias("data"),
    )


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that yield no post: line_id, reason (blank, not_json, error,
    no_data; the first that applies)."""
    return _distinct_lines(lines, _reason(_trimmed()).alias("reason")).where(F.col("reason").isNotNull())


def ingest_count(lines: DataFrame) -> DataFrame:
    """Totals over all lines: lines, messages (non-blank), posts (yielding)."""
    trimmed = _trimmed()
    flags = _distinct_lines(
        lines,
        (trimmed != "").alias("is_message"),
        _reason(trimmed).isNull().alias("yields_post"),
    )
    return flags.agg(*intake_counts())


def first_messages(lines: DataFrame, n: int = API_MESSAGE_QUOTA) -> DataFrame:
    """The lines of the first ``n`` messages (non-blank lines) in ascending
    line_id. A message that yields no post still uses up its place.

    Only line ids are de-duplicated and ranked (``orderBy`` + ``limit``
    keeps n ids per task and merges them once); the n chosen ids then
    select their lines.
    """
    ids = lines.where(_trimmed() != "").select("line_id").distinct().orderBy("line_id").limit(n)
    return lines.join(ids, "line_id", "left_semi")


def post_records(posts: DataFrame, topic: str = domains.POSTS_TOPIC, partition: int = 0) -> DataFrame:
    """Posts as unkeyed records of the posts topic in the broker layout.

    The value is the JSON of the post object; the line_id, a receipt
    sequence number, serves as the record offset and the receipt time as
    the record timestamp.
    """
    return posts.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("data").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        F.col("line_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def ingest_lag(lines: DataFrame, record_table: DataFrame) -> DataFrame:
    """Per UTC hour of receipt: lines, messages, posts, forwarded (posts
    whose id is on the posts topic) and the delay from receipt to the
    post's first record there, as lag_us_sum and lag_us_max (microseconds).

    Records are reduced to the first record time per post id before the
    join, so the join sees one row per post id on each side.
    """
    trimmed = _trimmed()
    yields = _reason(trimmed).isNull()
    post_id = P.parse_object(trimmed, schemas.ENVELOPE)["data"]["id"]
    received = _distinct_lines(
        lines,
        F.col("received_at"),
        (trimmed != "").alias("is_message"),
        yields.alias("yields_post"),
        F.when(yields, post_id).alias("id"),
    )
    value_id = P.parse_post(F.col("value"))["id"]
    first_record = (
        record_table.select(value_id.alias("id"), "timestamp")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("timestamp").alias("published_at"))
    )
    lag = F.unix_micros(F.col("published_at")) - F.unix_micros(F.col("received_at"))
    us = F.unix_micros(F.col("received_at"))
    # Lines without a post have no id; they skip the join, where they would all meet in one task.
    without = received.where(F.col("id").isNull()).withColumn("published_at", F.lit(None).cast("timestamp"))
    joined = received.where(F.col("id").isNotNull()).join(first_record, "id", "left").unionByName(without).select(
        F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int")).alias("day"),
        (F.floor(us / F.lit(3_600_000_000)) % 24).cast("int").alias("hour"),
        "is_message",
        "yields_post",
        F.when(F.col("yields_post") & F.col("published_at").isNotNull(), lag).alias("lag"),
    )
    return joined.groupBy("day", "hour").agg(
        *intake_counts(),
        F.count("lag").alias("forwarded"),
        F.sum("lag").cast("bigint").alias("lag_us_sum"),
        F.max("lag").cast("bigint").alias("lag_us_max"),
    )
