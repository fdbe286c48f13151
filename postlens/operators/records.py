"""Post records of the posts topic: decoding, parsing, quarantine, audit.

A record is identified by (topic, partition, offset). A record read twice
lands as two identical rows, so de-duplication is a hash ``distinct`` over
the key and the columns derived from the value: partial aggregation drops
copies inside each input partition before the shuffle, and only the
narrow derived columns cross it, never the raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import hashtags as H
from postlens.functions import posts as P

RECORD_KEY = ("topic", "partition", "offset")


def distinct_records(records: DataFrame, *derived: Column | str) -> DataFrame:
    """One row per record key, with the given columns derived per row.

    Rows that share a record key are copies of one record, so their
    derived values agree and a distinct over key and values keeps one.
    """
    return records.select(*RECORD_KEY, *derived).distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text; broker metadata kept."""
    return records.select(
        "topic",
        "partition",
        "offset",
        P.as_text(F.col("key")).alias("key"),
        P.as_text(F.col("value")).alias("value"),
        "timestamp",
    )


def parse_posts(records: DataFrame) -> DataFrame:
    """One row per distinct record: topic, partition, offset, id, text.

    id and text are the top-level members of the JSON value; other
    members, and a post nested under ``data``, are ignored.
    """
    post = P.parse_post(F.col("value"))
    return distinct_records(records, post["id"].alias("id"), post["text"].alias("text"))


def post_texts(records: DataFrame) -> DataFrame:
    """One row per distinct record: topic, partition, offset, text."""
    return distinct_records(records, P.parse_post(F.col("value"))["text"].alias("text"))


def record_quarantine(records: DataFrame) -> DataFrame:
    """Records without usable text, with the first reason that applies.

    ``null_value``: no value; ``not_json``: the value is not a JSON object;
    ``no_text``: an object without a top-level text member, or with a null
    one. Records with text, even empty or numeric, are not listed.
    """
    value = P.as_text(F.col("value"))
    text = P.parse_post(F.col("value"))["text"]
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(P.object_keys(value).isNull(), F.lit("not_json"))
        .when(text.isNull(), F.lit("no_text"))
    )
    return (
        distinct_records(records, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason")
    )


def offset_gap_audit(*record_tables: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, range, gaps and re-reads.

    Two aggregations, both with map-side partial aggregation: first per
    record key (rows per offset), then per partition. A hot partition is
    spread over many tasks by the first one, which hashes on the offset.
    """
    rows = None
    for table in record_tables:
        part = table.select(*RECORD_KEY)
        rows = part if rows is None else rows.unionByName(part)
    per_offset = rows.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def encode_records(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows as broker records: ``value`` is the row as a JSON object.

    ``key`` is ``key_col`` as UTF-8 bytes, or null for unkeyed records.
    Null members are left out of the JSON, and read back as null.
    """
    cols = [F.col(c) for c in df.columns]
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.to_json(F.struct(*cols)).cast("binary").alias("value"))


def read_back_posts(records: DataFrame) -> DataFrame:
    """Key text plus id and text parsed back from each record's JSON value."""
    post = P.parse_post(F.col("value"), schemas.POST_ID_TEXT)
    return records.select(
        P.as_text(F.col("key")).alias("key"), post["id"].alias("id"), post["text"].alias("text")
    )


def post_table(records: DataFrame) -> DataFrame:
    """The distinct post records, parsed once: topic, partition, offset,
    timestamp, day (UTC date of the record time), id, text, tags.

    Written partitioned by day, it lets every later analysis skip the
    parse and the record de-duplication shuffle, and read only the days it
    needs (partition pruning).
    """
    post = P.parse_post(F.col("value"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("timestamp")) / F.lit(86_400_000_000)).cast("int"))
    return distinct_records(
        records,
        F.col("timestamp"),
        day.alias("day"),
        post["id"].alias("id"),
        post["text"].alias("text"),
        H.tags(post["text"]).alias("tags"),
    )