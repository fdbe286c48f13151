"""Batch readers for the landed tables.

Every reader applies an explicit schema, so no file is sampled for schema
inference and the parquet scan reads only the columns a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas

TWEET_RECORDS = "tweet_records"
FEED_LINES = "feed_lines"
TWEET_ARCHIVE = "tweet_archive"
RESULT_RECORDS = "result_records"
TWEET_LABELS = "tweet_labels"

_SCHEMAS = {
    TWEET_RECORDS: schemas.RECORD,
    RESULT_RECORDS: schemas.RECORD,
    FEED_LINES: schemas.FEED_LINE,
    TWEET_ARCHIVE: schemas.ARCHIVE,
    TWEET_LABELS: schemas.HAND_LABEL,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the posts topic, in the broker record layout."""
    return read_table(spark, tables_dir, TWEET_RECORDS)


def result_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the three result topics, in the broker record layout."""
    return read_table(spark, tables_dir, RESULT_RECORDS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines received from the post-stream API."""
    return read_table(spark, tables_dir, FEED_LINES)


def tweet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounded post table."""
    return read_table(spark, tables_dir, TWEET_ARCHIVE)


def tweet_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand labels (topic, emotion) for some posts."""
    return read_table(spark, tables_dir, TWEET_LABELS)
