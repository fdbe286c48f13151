"""Explicit schemas for every record the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Message-broker record layout (as Spark's Kafka source produces it).
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One post as published on the posts topic; only these members are read.
POST = T.StructType(
    [
        T.StructField("edit_history_tweet_ids", T.ArrayType(T.StringType())),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# The part of a post the analytics read: a narrow schema lets the JSON
# parser skip every other member.
POST_ID_TEXT = T.StructType([T.StructField("id", T.StringType()), T.StructField("text", T.StringType())])

# Envelope delivered by the post-stream API: a post under "data" plus the
# filter rules it matched.
ENVELOPE = T.StructType(
    [
        T.StructField("data", POST),
        T.StructField(
            "matching_rules",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("tag", T.StringType())])),
        ),
    ]
)

# Raw lines landed from the post-stream API.
FEED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)

# Bounded post table.
ARCHIVE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("edit_history_tweet_ids", T.ArrayType(T.StringType())),
    ]
)

# Hand labels for posts.
HAND_LABEL = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

# Payload of a result message: entry name to count, in payload order.
COUNTS = T.MapType(T.StringType(), T.LongType())
