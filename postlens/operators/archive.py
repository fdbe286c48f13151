"""Edited posts resolved: versions of one post gathered, the latest kept.

An edit is stored as a row of its own, with a new id and the ids of all
versions so far; the first of these is the post's original id, whether or
not that version is in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_posts(archive: DataFrame) -> DataFrame:
    """Each post once, in its latest version: original_id, id, text, versions.

    The latest version is the one with the longest history; of equal ones,
    that with the greatest id as a number (the longer text, then the later).
    ``versions`` counts the ids stored for the post; rows with equal ids are
    copies. Copies are folded before the shuffle, and so are the versions.
    """
    history = F.col("edit_history_tweet_ids")
    original = F.coalesce(F.get(history, F.lit(0)), F.col("id")).alias("original_id")
    latest = F.struct(F.greatest(F.size(history), F.lit(0)).alias("edits"), F.length("id").alias("digits"), "id", "text")
    versions = archive.select(original, "id", latest.alias("version")).groupBy("original_id", "id").agg(F.max("version").alias("version"))
    posts = versions.groupBy("original_id").agg(F.max("version").alias("version"), F.count(F.lit(1)).alias("versions"))
    return posts.select("original_id", "version.id", "version.text", "versions")
