"""A store of fitted classifiers, shared by all jobs that label posts.

A classifier is named after a fingerprint of its examples, so it is fitted
once for the same examples, whichever job asks first, and again when an
example is added, removed or changed. Telling that from the examples takes a
pass over the posts; the store therefore also notes which files they came
from, and while these are the same it answers from the note alone.

Below the store's folder, each kind has the tables ``fitted`` (one row for
each classifier) and ``inputs`` (files to classifier) and the saved models.
Rows are only ever appended, after what they point to is complete, so jobs
may fit at the same time: they then agree on the first by name.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlens import domains
from postlens.operators import classify

log = logging.getLogger(__name__)

# Part of every name: raise it when the classifier itself is changed.
VERSION = 1
FITTED = "name STRING, saved STRING, known ARRAY<DOUBLE>, posts ARRAY<BIGINT>"
INPUTS = "inputs STRING, name STRING"


def digest(rows: DataFrame, *columns: Column) -> str:
    """A digest of a set of rows, whatever their order: the exclusive or of
    their hashes. Repeated rows are to be dropped before."""
    row_hash = F.sha2(F.to_json(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)]), {"ignoreNullFields": "false"}), 256)
    parts = [F.bit_xor(F.conv(F.substring(row_hash, 1 + 15 * i, 15), 16, 10).cast("bigint")) for i in range(4)]
    found = rows.agg(F.count(F.lit(1)), *parts).first()
    return hashlib.sha256(repr(tuple(found)).encode()).hexdigest()[:32]


def files_digest(*file_tables: DataFrame) -> str:
    """A digest of the files that tables are read from: their paths, sizes and
    times of change. No column of the tables is read for it."""
    columns = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = None
    for table in file_tables:
        part = table.select(*columns).distinct()
        files = part if files is None else files.unionByName(part)
    return digest(files.distinct(), *map(F.col, ("file_path", "file_size", "file_modification_time")))


class ModelStore:
    """The fitted classifiers of one kind below ``folder``, which all jobs must reach."""

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        self.spark = spark
        self.kind = kind
        self.folder = f"{folder.rstrip('/')}/{kind}"

    def entry(self, inputs: str, examples: Callable[[], DataFrame]) -> Row:
        """The classifier of some examples (id, label, text), fitted if there
        is none yet: name, saved, known, and posts (examples of each label).

        ``inputs`` is a digest of the files they come from; ``examples`` is
        called only if it is new.
        """
        seen = self._rows("inputs", INPUTS).where(F.col("inputs") == inputs).agg(F.min("name")).first()[0]
        if seen:
            return self.named(seen)
        rows = examples().select("id", "label", "text").distinct().persist()
        try:
            name = f"{self.kind}-{VERSION}-{digest(rows, F.col('id'), F.col('label'), F.col('text'))}"
            if self.named(name) is None:
                self._fit(name, rows)
        finally:
            rows.unpersist()
        self._append("inputs", [(inputs, name)], INPUTS)
        return self.named(name)

    def named(self, name: str) -> Row | None:
        """The entry of a classifier by name."""
        found = self._rows("fitted", FITTED).where(F.col("name") == name)
        return found.orderBy("saved").first()

    def load(self, entry: Row) -> classify.LearnedClassifier:
        """The classifier of an entry, ready to label texts."""
        if not entry.known:
            return classify.LearnedClassifier(self.kind, None)
        return classify.LearnedClassifier(self.kind, PipelineModel.load(entry.saved), tuple(entry.known))

    def _fit(self, name: str, rows: DataFrame) -> None:
        log.info("fitting classifier %s", name)
        fitted = classify.LearnedClassifier.fit(rows, self.kind)
        saved = f"{self.folder}/models/{name}/{uuid.uuid4().hex}"
        counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
        if fitted.model is not None:
            fitted.model.save(saved)
        posts = [counts.get(float(i), 0) for i in range(len(domains.LABEL_DOMAINS[self.kind]))]
        self._append("fitted", [(name, saved, list(fitted.known) if fitted.model else [], posts)], FITTED)

    def _append(self, table: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/{table}")

    def _rows(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
