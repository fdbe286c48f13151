"""Toxicity: the noisy-or of sentences, held-out labels, offending sentences and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import queries, toxicity

# Words made up for the test; the last ones offend.
PLAIN = [f"{a}{b}" for a in ("ma", "ko", "ri", "tes", "lun") for b in ("la", "po", "ven", "dir", "su")]
BAD = ["grobbish", "grobbest", "zurk"]


def _texts(n, seed):
    """Texts of several sentences; one sentence of every third holds a bad word."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        parts = [draw.choices(PLAIN, k=draw.randrange(3, 9)) for _ in range(draw.randrange(1, 8))]
        if i % 3 == 0:
            draw.choice(parts).append(draw.choice(BAD))
        rows.append((i, ". ".join(" ".join(words) for words in parts), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = _texts(600, 1)
    return toxicity.learn([text for _, text, _ in rows], [label for _, _, label in rows])


def test_documents_and_their_sentences_are_told_apart(spark, model):
    rows = _texts(150, 2) + [(900, "Mala grobbing. Kopo rila", 1)]
    table = spark.createDataFrame(rows, "doc_id int, Text string, toxicity int")
    for row, (_, text, label) in zip(toxicity.assess(table, model).orderBy("doc_id").collect(), rows):
        assert (row.toxicity >= 0.5) == label, text
        offending = [text[span.start : span.end] for span in row.offending]
        assert len(offending) == label and all(any(word[:5] in part for word in BAD) or "grobb" in part for part in offending)


def test_a_text_is_as_toxic_as_its_sentences_together(model):
    text = "mala kopo. riven zurk! lunsu\n\ntespo grobbish mala. kopo"
    parts = [np.prod([1 - toxicity.Scorer(model).score(part)[0]]) for part in text.replace("!", ".").replace("\n", ".").split(".")]
    assert toxicity.Scorer(model).score(text)[0] == pytest.approx(1 - np.prod(parts))


def test_odd_texts_and_labels(spark, model):
    long_text = "mala kopo riven. " * 20_000
    rows = [(1, None), (2, ""), (3, "... !!"), (4, "mala " * 90_000), (5, long_text + "zurk mala"), (5, long_text + "zurk mala"), (None, "zurk")]
    found = toxicity.assess(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()
    assert sorted((r.doc_id or 0, r.toxicity == 0, len(r.offending)) for r in found if r.doc_id != 4) == [
        (0, False, 1), (1, True, 0), (2, True, 0), (3, True, 0), (5, False, 1), (5, False, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(2, 0), (5, None), (None, 1), (77, 1)], "doc_id int, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.assess(docs, toxicity.fit(docs, known)).agg(F.max("toxicity")).first()[0] < 0.5
    assert toxicity.assess(docs.limit(0), model).count() == 0


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == value] for value in (1, 0))
    assert sum(r.predicted for r in toxic) > 0.55 * len(toxic) and sum(r.predicted for r in clean) < 0.03 * len(clean)
    above = np.mean([[t.score > c.score for c in clean] for t in toxic])
    assert above > 0.93
