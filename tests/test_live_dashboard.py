"""The live dashboard: its boards don't depend on when its stages run, stop or fail."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postlens import domains
from postlens.plans import batch, streams
from postlens.sources import tables
from postlens.streaming import analytics, runner
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Tables whose feed lines lie in three files."""
    out = tmp_path_factory.mktemp("tables")
    for name in (tables.TWEET_RECORDS, tables.TWEET_LABELS):
        tables.read_table(spark, odd_dir, name).write.parquet(f"{out}/{name}.parquet")
    lines = tables.feed_lines(spark, odd_dir).orderBy("line_id").limit(400)
    for part in range(3):
        lines.where(F.col("line_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{out}/feed_lines.parquet")
    return str(out)


@pytest.fixture(scope="module")
def boards(spark, folder):
    found = streams.live_dashboard(spark, folder)
    return spark_rows(found)


def _drain(spark, folder, out, *stages):
    with runner.stream_settings(spark, state_partitions=2):
        starts = streams.dashboard_stages(spark, folder, out, max_files_per_trigger=1)
        for stage in stages:
            runner.drain(starts[stage]())


def test_boards_hold_every_post_and_the_top_tags(spark, folder, boards):
    rows = [dict(zip(boards[0], row)) for row in boards[1]]
    assert len(rows) == 27
    posts = batch.feed_backfill(spark, folder).where("text IS NOT NULL").count()
    for kind in domains.LABEL_DOMAINS:
        assert sum(r["count"] for r in rows if r["kind"] == kind) == posts
    top = {(r["rank"] - 1, r.word, r["count"]) for r in batch.feed_hashtag_top10(spark, folder).collect()}
    assert {(r["position"], r["label"], r["count"]) for r in rows if r["kind"] == domains.HASHTAG} == top


def test_stages_may_stop_and_fail_between_any_two_steps(spark, folder, boards, tmp_path, monkeypatch):
    out = str(tmp_path / "state")
    _drain(spark, folder, out, 2, 1, 0)
    publish, failed = analytics.LeadersPublisher.__call__, []

    def fail_once(self, changes, batch_id):
        publish(self, changes, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made up for this test")

    monkeypatch.setattr(analytics.LeadersPublisher, "__call__", fail_once)
    with pytest.raises(StreamingQueryException):
        _drain(spark, folder, out, 1)
    _drain(spark, folder, out, 2, 0, 1, 2)
    assert failed and spark_rows(streams._boards_read_back(spark, out)) == boards


def test_stages_run_side_by_side(spark, folder, boards, tmp_path):
    out = str(tmp_path / "state")
    with runner.stream_settings(spark, state_partitions=2):
        queries = [start() for start in streams.dashboard_stages(spark, folder, out, {"processingTime": "1 second"}, 1)]
    try:
        until = time.monotonic() + 120
        while time.monotonic() < until and not all(q.status["message"].startswith("Waiting") for q in queries):
            time.sleep(2)
        for q in queries:
            q.processAllAvailable()
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    assert spark_rows(streams._boards_read_back(spark, out)) == boards


def test_a_finished_write_is_not_replaced(spark, tmp_path):
    from postlens.sources.topics import FolderTopic

    topic = FolderTopic(str(tmp_path / "topic")).create(spark)
    assert topic.read(spark).count() == 0
    rows = spark.range(5).select(F.col("id").cast("string").alias("value"))
    for _ in range(2):
        topic.write_batch(rows, 0, topic="t")
        files = topic.read(spark).inputFiles()
    assert topic.read(spark).count() == 5 and topic.read(spark).inputFiles() == files
