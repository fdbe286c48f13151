"""Stream jobs equal their batch counterparts, whatever the trigger split,
and a restarted stream continues from its checkpoint."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import boards, hashtags, results
from postlens.plans import streams
from postlens.sources import tables, topics
from postlens.streaming import analytics, runner
from tests.compare import spark_rows


def _folder(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _split(df, path, parts, order_col=None):
    """Write ``df`` as ``parts`` separate appends (one or more files each).

    Rows go to parts at random, so copies of one record usually land in
    different triggers; with ``order_col`` the parts go in descending order
    of that column, so later records arrive first.
    """
    tagged = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    if order_col:
        tagged = df.withColumn("_part", parts - F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def odd_records(spark, odd_dir):
    return tables.tweet_records(spark, odd_dir).cache()


def test_hashtag_stream_equals_batch_across_triggers_and_restart(spark, odd_records, tmp_path):
    src = _folder(tmp_path, "records")
    first, second = odd_records.randomSplit([0.6, 0.4], seed=3)
    _split(first, src, 4)
    out = _folder(tmp_path, "out")
    topic = topics.FolderTopic(src, max_files_per_trigger=1)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_hashtag_counts(spark, topic.read_stream(spark), out))
    got = spark_rows(spark.read.parquet(runner.sub(out, "counts")))
    assert got == spark_rows(hashtags.hashtag_counts(first))
    n_messages = spark.read.parquet(runner.sub(out, "t1")).count()
    assert n_messages >= 4

    # More files land; the restarted query continues the counts.
    _split(second, src, 3)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_hashtag_counts(spark, topic.read_stream(spark), out))
    got = spark_rows(spark.read.parquet(runner.sub(out, "counts")))
    assert got == spark_rows(hashtags.hashtag_counts(odd_records))
    last = streams._last_snapshot(spark, topics.FolderTopic(runner.sub(out, "t1")), "hashtag", "word")
    assert spark_rows(last) == spark_rows(hashtags.top_k(hashtags.hashtag_counts(odd_records), 10))


def test_boards_stream_ignores_arrival_split(spark, odd_dir, tmp_path):
    log = tables.result_records(spark, odd_dir)
    src = _folder(tmp_path, "results")
    # Latest messages land first, in three triggers.
    _split(log, src, 3, order_col="offset")
    out = _folder(tmp_path, "boards")
    topic = topics.FolderTopic(src, max_files_per_trigger=1)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_boards(spark, topic.read_stream(spark), out))
    got = spark_rows(streams._boards_read_back(spark, out))
    want = spark_rows(boards.dashboard_boards(results.valid_messages(log)))
    assert got == want


def test_landing_is_exactly_once(spark, odd_records, tmp_path):
    src = _folder(tmp_path, "records")
    _split(odd_records, src, 5)
    topic = topics.FolderTopic(src, max_files_per_trigger=2)
    landed = streams._land(spark, topic.read_stream(spark), "landing-test")
    assert landed.count() == odd_records.select("topic", "partition", "offset").distinct().count()
    assert landed.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_feed_ingest_stream_equals_backfill(spark, odd_dir, tmp_path):
    from postlens.plans import batch

    lines = tables.feed_lines(spark, odd_dir)
    src = _folder(tmp_path, "feed")
    _split(lines, src, 3)
    out = _folder(tmp_path, "ingest")
    stream = spark.readStream.schema(schemas.FEED_LINE).option("maxFilesPerTrigger", 1).parquet(src)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_feed_ingest(spark, stream, out))
    got = spark_rows(streams._posts_read_back(spark, out))
    assert got == spark_rows(batch.feed_backfill(spark, odd_dir))
    from postlens.streaming.ingest import running_counts

    totals = running_counts(spark, runner.sub(out, "ingest_counts")).first()
    want = batch.ingest_count(spark, odd_dir).first()
    assert tuple(totals) == tuple(want)


def test_publisher_message_format(spark, tmp_path):
    counts = spark.createDataFrame([("hi", 5), ("11", 3), ("", 1)], "word string, count long")
    sink = topics.FolderTopic(_folder(tmp_path, "t1"))
    analytics.SnapshotPublisher("hashtag", "word", sink)(counts, 0)
    value = sink.read(spark).select(F.col("value").cast("string")).first()[0]
    assert value == "\"hashtag_result@@{'hi': 5, '11': 3, '': 1}\""
    assert os.path.isdir(sink.path)


def test_folder_topic_stream_append_lands_each_batch_once(spark, odd_records, tmp_path):
    src = _folder(tmp_path, "records")
    _split(odd_records, src, 3)
    sink = topics.FolderTopic(_folder(tmp_path, "copy"))
    stream = topics.FolderTopic(src, max_files_per_trigger=1).read_stream(spark)
    runner.drain(sink.write_stream(stream, _folder(tmp_path, "ck")))
    assert sink.read(spark).count() == odd_records.count()


def test_publisher_prints_sorted_table(spark, tmp_path, capsys):
    counts = spark.createDataFrame([("b", 1), ("a", 2)], "word string, count long")
    sink = topics.FolderTopic(_folder(tmp_path, "t1"))
    analytics.SnapshotPublisher("hashtag", "word", sink, console_rows=5)(counts, 0)
    printed = capsys.readouterr().out
    assert printed.index("|a   |2    |") < printed.index("|b   |1    |")


def test_shared_stream_equals_fan_out(spark, sf001):
    shared = spark_rows(streams.analytics_shared_stream(spark, sf001))
    fanout = spark_rows(streams.analytics_fanout_stream(spark, sf001))
    assert shared == fanout
    assert sum(shared[1].values()) == 27


def test_boards_stream_resumes_after_restart(spark, odd_dir, tmp_path):
    log = tables.result_records(spark, odd_dir)
    late, early = log.randomSplit([0.5, 0.5], seed=11)
    src = _folder(tmp_path, "results")
    out = _folder(tmp_path, "boards")
    topic = topics.FolderTopic(src, max_files_per_trigger=1)
    # Later messages may land in the first run and earlier ones after the restart.
    _split(late, src, 2)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_boards(spark, topic.read_stream(spark), out))
    _split(early, src, 2)
    with runner.stream_settings(spark, state_partitions=4):
        runner.drain(streams._start_boards(spark, topic.read_stream(spark), out))
    got = spark_rows(streams._boards_read_back(spark, out))
    assert got == spark_rows(boards.dashboard_boards(results.valid_messages(log)))


def test_serve_stops_the_others_when_one_ends(spark, odd_records, tmp_path):
    src = _folder(tmp_path, "records")
    _split(odd_records, src, 2)
    stream = topics.FolderTopic(src).read_stream(spark)
    sink = topics.FolderTopic(_folder(tmp_path, "copy"))
    finite = sink.write_stream(stream, _folder(tmp_path, "ck1"))
    endless = topics.FolderTopic(_folder(tmp_path, "copy2")).write_stream(
        stream, _folder(tmp_path, "ck2"), trigger={"processingTime": "1 second"}
    )
    runner.serve(finite, endless)
    assert not endless.isActive and not finite.isActive
    assert sink.read(spark).count() == odd_records.count()
