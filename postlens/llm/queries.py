"""Ready-made jobs over a folder of tables: each applies one operation to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, disclosure, language, main_text, mixing, near_copies, quality, token_files, toxicity
from postlens.sources import tables, workspace

#: Weights that sources take in turn, by code point.
SOURCE_WEIGHTS = (5, 2, 1)

#: The id that ends each document in token files.
END_ID = 2


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "documents")


def _hex(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and the decoded text, of each document."""
    decoded = bpe.round_trip(_documents(spark, tables_dir).select("doc_id", "text"), tokenizer_path())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _hex(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _hex(F.col("decoded")).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, then read back where each starts, its length and checksum."""
    path = workspace.run_folder(spark, "token-files")
    token_files.write(_documents(spark, tables_dir), path, tokenizer_path(), END_ID)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document, found by pattern and by disclosure."""
    found = disclosure.sanitise(_documents(spark, tables_dir).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    return found.select("doc_id", *map(count, disclosure.PATTERNS), _hex(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    sized, mixed = mixing.mix(_documents(spark, tables_dir), SOURCE_WEIGHTS)
    return mixing.taken_words(sized, mixed).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = main_text.extract(tables.read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_copies.near_copies(_documents(spark, tables_dir), n=3, percent=90)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    found = quality.assess(_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels, and how many sentences make it so."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    model = toxicity.fit(docs, tables.read_table(spark, tables_dir, "labels").where(~held_out))
    found = toxicity.assess(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("offending").alias("offending_sentences"))
