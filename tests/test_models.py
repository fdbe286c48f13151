"""The store of fitted classifiers: what makes it fit, and what doesn't."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import domains, schemas
from postlens.operators import classify
from postlens.plans import batch, inputs, streams

EARLY, LATE = (dt.datetime(2026, 12, day, tzinfo=dt.timezone.utc) for day in (1, 5))
# Made-up posts and hand labels.
POSTS = {"1": "what a goal #cup", "2": "the doctor says rest", "3": "goal after goal #cup #a", "4": "see a doctor #a", "5": "a new goal #b"}
LABELS = [("1", "Sports", "joy"), ("2", " health", "FEAR"), ("3", "Sports", "joy"), ("4", "Health", None), ("9", "Health", "joy")]


@pytest.fixture
def fits(monkeypatch):
    """The kinds that were fitted, in order."""
    seen, fit = [], classify.LearnedClassifier.fit.__func__
    monkeypatch.setattr(classify.LearnedClassifier, "fit", classmethod(lambda cls, rows, kind: seen.append(kind) or fit(cls, rows, kind)))
    return seen


@pytest.fixture
def store(monkeypatch, tmp_path):
    monkeypatch.setattr(inputs.workspace, "kept_folder", lambda spark, name: str(tmp_path / name))


def _tables(spark, folder, posts=POSTS, labels=LABELS, copies=1):
    values = [(None, '{"id":"%s","text":"%s"}' % post) for post in posts.items()]
    rows = [(key, value.encode(), "twitter", 0, i, EARLY, 0) for i, (key, value) in enumerate(values)] * copies
    spark.createDataFrame(rows, schemas.RECORD).repartition(copies).write.mode("overwrite").parquet(f"{folder}/tweet_records.parquet")
    hand = [(*label, "ann", EARLY) for label in labels] * copies + [("5", "Sports", "joy", "ann", LATE)] * (copies - 1)
    spark.createDataFrame(hand, schemas.HAND_LABEL).write.mode("overwrite").parquet(f"{folder}/tweet_labels.parquet")
    return str(folder)


def _names(spark, folder):
    return {r.kind: r.model for r in batch.label_models(spark, folder).collect()}


def test_all_label_jobs_fit_once(spark, tmp_path, fits, store):
    folder = _tables(spark, tmp_path / "tables")
    jobs = (batch.topic_classify, batch.emotion_classify, batch.topic_distribution_learned, batch.emotion_distribution_learned,
            batch.classifier_evaluation, batch.hashtag_emotions, batch.label_models, streams.topic_trend_stream,
            streams.emotion_trend_stream, streams.analytics_shared_stream)
    for job in jobs:
        assert job(spark, folder).count() > 0
    assert sorted(fits) == ["classification", "emotion"]


def test_only_changed_examples_fit_again(spark, tmp_path, fits, store):
    first = _names(spark, _tables(spark, tmp_path / "first"))
    # Other files, order and copies, labels that are held out, and new posts without labels.
    same = _tables(spark, tmp_path / "same", POSTS | {"6": "more text"}, LABELS[::-1], copies=3)
    assert _names(spark, same) == first and len(fits) == 2
    other_text = _names(spark, _tables(spark, tmp_path / "text", POSTS | {"4": "another text"}))
    assert other_text["classification"] != first["classification"] and other_text["emotion"] == first["emotion"]
    fewer = _names(spark, _tables(spark, tmp_path / "fewer", labels=LABELS[1:]))
    assert len({first["emotion"], fewer["emotion"]}) == 2 and fits.count("emotion") == 2 and fits.count("classification") == 3
    # A table that is written anew in the same place.
    assert _names(spark, _tables(spark, tmp_path / "first", labels=LABELS[1:])) == fewer and len(fits) == 5


def test_examples_are_counted_by_label(spark, tmp_path, store):
    rows = batch.label_models(spark, _tables(spark, tmp_path / "tables", copies=2)).collect()
    assert [len([r for r in rows if r.kind == kind]) for kind in domains.LABEL_DOMAINS] == [10, 7]
    assert {(r.label, r.posts) for r in rows if r.posts} == {("Sports", 2), ("Health", 2), ("joy", 2), ("fear", 1)}


def test_no_examples_still_label(spark, tmp_path, store):
    folder = _tables(spark, tmp_path / "tables", labels=LABELS[4:])
    assert {r.topic for r in batch.topic_classify(spark, folder).collect()} == {domains.TOPIC_LABELS[0]}
    assert {r.posts for r in batch.label_models(spark, folder).collect()} == {0}


def test_streams_keep_the_classifiers_they_began_with(spark, tmp_path, fits, store):
    folder, state = _tables(spark, tmp_path / "tables"), str(tmp_path / "state")
    before = streams.topic_trend_stream(spark, folder, state).collect()
    _tables(spark, tmp_path / "tables", labels=LABELS[1:])
    assert streams.topic_trend_stream(spark, folder, state).collect() == before and len(fits) == 2


def test_tags_are_split_by_the_emotion_of_their_posts(spark, odd_dir):
    emotion = {r.id: r.emotion for r in batch.emotion_classify(spark, odd_dir).collect()}
    tagged = batch.tweet_parse(spark, odd_dir).join(batch.hashtag_extract(spark, odd_dir), ["partition", "offset"])
    carried = {(r.id, r.word) for r in tagged.where(F.col("id").isNotNull()).collect()}
    want = Counter((word, emotion[post]) for post, word in carried)
    rows = batch.hashtag_emotions(spark, odd_dir).collect()
    assert {(r.word, label): r[label] for r in rows for label in domains.EMOTION_LABELS if r[label]} == want
    assert all(r.posts == sum(r[label] for label in domains.EMOTION_LABELS) for r in rows)
