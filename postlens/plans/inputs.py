"""Inputs shared by several jobs: the decoded result log, post texts, tag
occurrences and the topic and emotion labelers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlens import domains
from postlens.operators import classify, hashtags, records, results
from postlens.operators.models import ModelStore, files_digest
from postlens.sources import tables, workspace

# Hand labels from this time on are held out to measure the learned
# classifiers; only earlier labels train them.
HOLDOUT_FROM = dt.datetime(2026, 12, 3, tzinfo=dt.timezone.utc)

# Spark setting that names the folder of the pretrained models, one subfolder for each kind.
MODELS_SETTING = "spark.postlens.models"


LABEL_COLUMNS = {domains.CLASSIFICATION: "topic", domains.EMOTION: "emotion"}


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id with text."""
    return classify.post_texts_by_id(tables.tweet_records(spark, tables_dir))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts that have hand labels: id, text. Others don't reach the shuffle."""
    labels = tables.tweet_labels(spark, tables_dir).select("id").distinct()
    return classify.post_texts_by_id(tables.tweet_records(spark, tables_dir), labels)


def examples(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """What the classifier of ``kind`` learns from: id, label, text of the
    usable hand labels given before ``HOLDOUT_FROM``."""
    labels = tables.tweet_labels(spark, tables_dir).where(F.col("labeled_at") < F.lit(HOLDOUT_FROM))
    usable = classify.usable_labels(labels, labelled_posts(spark, tables_dir), kind, LABEL_COLUMNS[kind])
    return usable.select("id", "label", "text")


def stored_model(spark: SparkSession, tables_dir: str, kind: str) -> tuple[ModelStore, Row]:
    """The store of fitted classifiers and its entry for the hand labels of
    ``kind``; the classifier is fitted if these have changed."""
    store = ModelStore(spark, workspace.kept_folder(spark, "models"), kind)
    files = files_digest(tables.tweet_records(spark, tables_dir), tables.tweet_labels(spark, tables_dir))
    return store, store.entry(files, lambda: examples(spark, tables_dir, kind))


def named_classifier(spark: SparkSession, kind: str, name: str) -> classify.LearnedClassifier:
    """A stored classifier by name."""
    store = ModelStore(spark, workspace.kept_folder(spark, "models"), kind)
    return store.load(store.named(name))


def learned_classifier(spark: SparkSession, tables_dir: str, kind: str) -> classify.LearnedClassifier:
    """The classifier of ``kind`` learned from the hand labels."""
    store, entry = stored_model(spark, tables_dir, kind)
    return store.load(entry)


def result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid messages of the result log, decoded."""
    return results.valid_messages(tables.result_records(spark, tables_dir))


def record_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct post record with non-null text."""
    return records.post_texts(tables.tweet_records(spark, tables_dir)).where(F.col("text").isNotNull())


def tag_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence of the distinct post records."""
    return hashtags.tag_occurrences(hashtags.record_tags(tables.tweet_records(spark, tables_dir)))


def pretrained(texts: DataFrame, kind: str, output_col: str) -> DataFrame:
    """Label texts with the pretrained model of a kind. Raises ``ValueError``
    if the session names no folder of models."""
    folder = texts.sparkSession.conf.get(MODELS_SETTING, None)
    if not folder:
        raise ValueError(f"set {MODELS_SETTING} to the folder that holds the pretrained models")
    return classify.classify_batched(texts, classify.folder_loader(f"{folder.rstrip('/')}/{kind}"), output_col)
