"""A training corpus from raw documents, in stages.

Each stage takes the documents that the last one kept and returns a table
that is written before the next begins, so a run can be watched, and
repeated, stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, disclosure, mixing, near_copies, quality, queries
from postlens.llm.storage import stored
from postlens.sources import tables


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with n_chars brought up to its changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules."""
    found = quality.assess(docs).where("kept")
    return _with_text(found.withColumn("text", F.col("cleaned")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    groups = near_copies.near_copies(docs)
    others = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_text(disclosure.sanitise(docs).withColumn("text", F.col("sanitised")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    _, mixed = mixing.mix(docs, queries.SOURCE_WEIGHTS)
    return _with_text(mixing.mixed_documents(docs, mixed), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode(docs, queries.tokenizer_path())
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("personal data", sanitise),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents in ``sf_dir`` to token ids."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
