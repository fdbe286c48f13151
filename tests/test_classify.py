"""Learned classifiers: held-out quality, coverage and the batched route."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens import domains
from postlens.operators import classify
from postlens.plans import batch, inputs
from postlens.sources import tables

KINDS = [
    (domains.CLASSIFICATION, "topic", batch.topic_classify, batch.topic_distribution_learned, 0.6, 0.05),
    (domains.EMOTION, "emotion", batch.emotion_classify, batch.emotion_distribution_learned, 0.5, 0.2),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("kind,column,job,dist_job,min_acc,max_share_gap", KINDS)
def test_learned_classifier(spark, data_root, folder, kind, column, job, dist_job, min_acc, max_share_gap):
    sf001 = os.path.join(data_root, folder)
    labelled = job(spark, sf001).cache()
    posts = classify.post_texts_by_id(tables.tweet_records(spark, sf001))
    assert labelled.count() == posts.count() == labelled.select("id").distinct().count()
    labels = {r[0] for r in labelled.select(column).distinct().collect()}
    assert labels <= set(domains.LABEL_DOMAINS[kind])

    usable = classify.usable_labels(tables.tweet_labels(spark, sf001), posts, kind, column)
    usable = usable.withColumn("truth", classify.label_name(F.col("label"), kind))
    held = usable.where(F.col("labeled_at") >= F.lit(inputs.HOLDOUT_FROM))
    n_train = usable.where(F.col("labeled_at") < F.lit(inputs.HOLDOUT_FROM)).count()
    joined = held.join(labelled, "id")
    acc = joined.select(F.avg((F.col("truth") == F.col(column)).cast("double"))).first()[0]
    if n_train >= 200:
        assert acc >= min_acc

    dist = dist_job(spark, sf001).orderBy("position").collect()
    assert [r.label for r in dist] == list(domains.LABEL_DOMAINS[kind])
    total = sum(r["count"] for r in dist)
    assert total == labelled.count()
    truth = {r.truth: r["count"] for r in usable.groupBy("truth").count().collect()}
    n_usable = sum(truth.values())
    if n_usable >= 200:
        for r in dist:
            assert abs(r["count"] / total - truth.get(r.label, 0) / n_usable) <= max_share_gap


def test_batched_inference_route(spark):
    # A made-up keyword model stands in for a pretrained one.
    def make_predict_fn():
        def predict(texts):
            return np.array(["Sports" if "goal" in t else "Health" for t in texts], dtype=object)

        return predict

    df = spark.createDataFrame([("1", "what a goal"), ("2", "flu again"), ("3", None)], "id string, text string")
    got = {r.id: r.topic for r in classify.classify_batched(df, make_predict_fn, "topic", batch_size=2).collect()}
    assert got == {"1": "Sports", "2": "Health"}


def test_pretrained_jobs_need_a_model_folder(spark, sf001):
    with pytest.raises(ValueError, match=inputs.MODELS_SETTING):
        batch.topic_counts(spark, sf001)


def test_long_texts_are_labelled_in_pieces_that_hold_every_word():
    text = " ".join(f"w{i}" for i in range(1234))
    assert {w for piece in classify.text_pieces(text) for w in piece.split()} == set(text.split())
    assert classify.text_pieces("") == [""]

    def label_scores(pieces):  # a made-up model that knows one word
        return [{"Sports": 0.9, "Health": 0.1} if "goal" in p else {"Sports": 0.3, "Health": 0.35} for p in pieces]

    assert classify.label_pieces(["a " * 700 + "goal", "a " * 700, ""], label_scores) == ["Sports", "Health", "Health"]


def test_words_of_every_script_count(spark):
    # Made-up posts in Greek and Japanese.
    rows = [("υγεία γιατρός", 4.0), ("γκολ ομάδα", 5.0), ("医者 健康", 4.0)] * 3
    model = classify.LearnedClassifier.fit(spark.createDataFrame(rows, "text string, label double"), domains.CLASSIFICATION)
    got = model.label(spark.createDataFrame([("γκολ",), ("健康",)], "text string"), "topic").collect()
    assert [r.topic for r in got] == [domains.TOPIC_LABELS[5], domains.TOPIC_LABELS[4]]


def test_classifier_evaluation_totals(spark, sf001):
    rows = batch.classifier_evaluation(spark, sf001).collect()
    for kind, min_acc in ((domains.CLASSIFICATION, 0.6), (domains.EMOTION, 0.5)):
        part = [r for r in rows if r.kind == kind]
        assert [r.label for r in sorted(part, key=lambda r: r.position)] == list(domains.LABEL_DOMAINS[kind])
        support = sum(r.support for r in part)
        assert support == sum(r.predicted for r in part) > 0
        assert all(r.correct <= min(r.support, r.predicted) for r in part)
        assert sum(r.correct for r in part) / support >= min_acc
