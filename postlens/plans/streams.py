"""Stream jobs over the landed tables.

Each job reads a landed table folder as a stream (new files are new
input), runs its queries with an available-now trigger so they drain the
input in micro-batches and stop, and returns what the sinks hold. Output
and checkpoints live in the folder given as ``state``: a later call with
the same folder reads only what has landed since and goes on from there.
Without it each call starts afresh, in a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import domains, schemas
from postlens.functions import posts as post_json
from postlens.operators import results
from postlens.plans import inputs
from postlens.sources import tables, topics, workspace
from postlens.streaming import analytics, landing, runner
from postlens.streaming import boards as board_stream
from postlens.streaming import ingest as ingest_stream
from postlens.streaming import periods as period_stream
from postlens.streaming import trends as trend_stream

COUNTS_SCHEMA = "word STRING, count BIGINT"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by a stream sink; empty when no trigger wrote it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _records(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topics.landed_stream(spark, tables_dir, tables.TWEET_RECORDS, schemas.RECORD, max_files_per_trigger)


def _last_snapshot(spark: SparkSession, topic: topics.FolderTopic, kind: str, key: str) -> DataFrame:
    """The last valid snapshot message of a kind on a result topic: rank, key, count."""
    msgs = results.valid_messages(_topic_records(spark, topic)).where(F.col("kind") == kind)
    last = msgs.agg(F.max_by(F.map_entries("counts"), results.arrival_order()).alias("entries"))
    return last.select(F.posexplode("entries").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("bigint").alias("rank"), F.col("e.key").alias(key), F.col("e.value").alias("count")
    )


def _topic_records(spark: SparkSession, topic: topics.FolderTopic) -> DataFrame:
    return _read(spark, topic.path, schemas.RECORD).select(*topics.RECORD_COLUMNS)


# Hashtags ---------------------------------------------------------------------


def _start_hashtag_counts(spark, records: DataFrame, out: str, trigger: dict | None = None):
    publisher = analytics.SnapshotPublisher(
        domains.HASHTAG, "word", topics.FolderTopic(runner.sub(out, "t1")),
        counts_path=runner.sub(out, "counts"), snapshots_path=runner.sub(out, "snapshots"),
    )
    return analytics.start_publishing(
        analytics.hashtag_count_stream(records), publisher, runner.sub(out, "checkpoints", "hashtags"), trigger
    )


def _start_hashtag_trend(spark, records: DataFrame, out: str, trigger: dict | None = None):
    """As ``_start_hashtag_counts``, without the count table: publishes from changed rows only."""
    counts = analytics.hashtag_count_stream(records).select(F.lit(domains.HASHTAG).alias("kind"), F.col("word").alias("key"), "count")
    sinks = {domains.HASHTAG: topics.FolderTopic(runner.sub(out, domains.RESULT_TOPICS[domains.HASHTAG]))}
    publisher = analytics.LeadersPublisher(sinks, runner.sub(out, "leaders"))
    return runner.start_foreach(counts, publisher, runner.sub(out, "checkpoints", "hashtags"), "update", trigger)


def hashtag_stream_counts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """All-time tag counts kept by a stream; the complete table after the last trigger."""
    out = state or workspace.run_folder(spark, "hashtag-stream-counts")
    with runner.stream_settings(spark):
        q = _start_hashtag_counts(spark, _records(spark, tables_dir), out)
    runner.drain(q)
    return _read(spark, runner.sub(out, "counts"), COUNTS_SCHEMA)


def hashtag_trend_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running top-10 tags published per trigger; the last published snapshot."""
    out = state or workspace.run_folder(spark, "hashtag-trend-stream")
    with runner.stream_settings(spark):
        q = _start_hashtag_trend(spark, _records(spark, tables_dir), out)
    runner.drain(q)
    return _last_snapshot(spark, topics.FolderTopic(runner.sub(out, "t1")), domains.HASHTAG, "word")


def _start_rising_tags(spark, records: DataFrame, out: str, trigger: dict | None = None):
    return runner.start_foreach(
        trend_stream.hourly_count_stream(records), trend_stream.RisingTagsSink(out), runner.sub(out, "checkpoint"),
        "update", trigger,
    )


def trending_hashtags(spark: SparkSession, tables_dir: str, state: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten tags that rise fastest in each hour against the day before it,
    kept by a stream that ranks again only the hours a trigger touches."""
    out = state or workspace.run_folder(spark, "trending-hashtags")
    with runner.stream_settings(spark):
        q = _start_rising_tags(spark, _records(spark, tables_dir, max_files_per_trigger), out)
    runner.drain(q)
    return trend_stream.RisingTagsSink(out).rising(spark, runner.last_batch(spark, runner.sub(out, "checkpoint")))


def _start_hourly_summaries(spark, records: DataFrame, out: str, trigger: dict | None = None):
    return runner.start_foreach(
        period_stream.hourly_tag_stream(records), period_stream.HourlySummariesSink(out), runner.sub(out, "checkpoint"),
        "append", trigger,
    )


def period_hashtags(spark: SparkSession, tables_dir: str, state: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ten tags of each day and of the whole feed, estimated from the
    hourly summaries that a stream keeps."""
    out = state or workspace.run_folder(spark, "period-hashtags")
    with runner.stream_settings(spark):
        q = _start_hourly_summaries(spark, _records(spark, tables_dir, max_files_per_trigger), out)
    runner.drain(q)
    return period_stream.HourlySummariesSink(out).top_tags(spark, runner.last_batch(spark, runner.sub(out, "checkpoint")))


# Topics and emotions ------------------------------------------------------------


def _labelers(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Topic and emotion labelers of a stream job, from the store of fitted
    classifiers. The job notes which ones it began with in its own folder and
    keeps them when it goes on, so its counts all come from the same ones."""
    noted = runner.sub(out, "classifiers")
    names = {row.kind: row.name for row in _read(spark, noted, "kind STRING, name STRING").collect()}
    if not names:
        names = {kind: inputs.stored_model(spark, tables_dir, kind)[1].name for kind in inputs.LABEL_COLUMNS}
        spark.createDataFrame(list(names.items()), "kind STRING, name STRING").coalesce(1).write.mode("overwrite").parquet(noted)
    return {kind: inputs.named_classifier(spark, kind, name).label for kind, name in names.items()}


def _start_label_trend(spark, records: DataFrame, kind: str, labeler, out: str, trigger: dict | None = None):
    label_col = domains.prefix(kind)
    counts = analytics.label_count_stream(records, labeler, label_col)
    publisher = analytics.SnapshotPublisher(
        kind, label_col, topics.FolderTopic(runner.sub(out, domains.RESULT_TOPICS[kind])),
        counts_path=runner.sub(out, f"{kind}_counts"),
    )
    return analytics.start_publishing(counts, publisher, runner.sub(out, "checkpoints", kind), trigger)


def _label_trend(spark: SparkSession, tables_dir: str, kind: str, state: str | None) -> DataFrame:
    out = state or workspace.run_folder(spark, f"{kind}-trend-stream")
    labeler = _labelers(spark, tables_dir, out)[kind]
    with runner.stream_settings(spark):
        q = _start_label_trend(spark, _records(spark, tables_dir), kind, labeler, out)
    runner.drain(q)
    topic = topics.FolderTopic(runner.sub(out, domains.RESULT_TOPICS[kind]))
    return _last_snapshot(spark, topic, kind, "label")


def topic_trend_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running posts per topic, top 10 published per trigger; the last snapshot."""
    return _label_trend(spark, tables_dir, domains.CLASSIFICATION, state)


def emotion_trend_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running posts per emotion, all 7 published per trigger; the last snapshot."""
    return _label_trend(spark, tables_dir, domains.EMOTION, state)


def analytics_fanout_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Hashtag, topic and emotion analyses run concurrently over one post
    stream, each with its own state and result topic; the last snapshot of
    each: kind, rank, key, count."""
    out = state or workspace.run_folder(spark, "analytics-fanout")
    records = _records(spark, tables_dir)
    labelers = _labelers(spark, tables_dir, out)
    with runner.stream_settings(spark):
        queries = [
            _start_hashtag_trend(spark, records, out),
            *[_start_label_trend(spark, records, kind, labeler, out) for kind, labeler in labelers.items()],
        ]
    runner.drain(*queries)
    parts = []
    for kind in (domains.HASHTAG, domains.CLASSIFICATION, domains.EMOTION):
        snap = _last_snapshot(spark, topics.FolderTopic(runner.sub(out, domains.RESULT_TOPICS[kind])), kind, "key")
        parts.append(snap.select(F.lit(kind).alias("kind"), "rank", "key", "count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _result_topics(out: str) -> dict:
    return {kind: topics.FolderTopic(runner.sub(out, name)) for kind, name in domains.RESULT_TOPICS.items()}


def _start_analyses(records: DataFrame, labelers: dict, out: str, trigger: dict | None = None):
    """Hashtags, topics and emotions counted by one query and published from the changed rows."""
    publisher = analytics.LeadersPublisher(_result_topics(out), runner.sub(out, "leaders"))
    counts = analytics.shared_count_stream(records, labelers)
    return runner.start_foreach(counts, publisher, runner.sub(out, "checkpoints", "analyses"), "update", trigger)


def analytics_shared_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The three analyses of the fan-out from one scan, one de-duplication
    and one aggregation state; the last snapshot of each kind: kind, rank,
    key, count (the same rows as the fan-out)."""
    out = state or workspace.run_folder(spark, "analytics-shared")
    labelers = _labelers(spark, tables_dir, out)
    with runner.stream_settings(spark):
        q = _start_analyses(_records(spark, tables_dir), labelers, out)
    runner.drain(q)
    parts = [
        _last_snapshot(spark, sink, kind, "key").select(F.lit(kind).alias("kind"), "rank", "key", "count")
        for kind, sink in _result_topics(out).items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Landing and scanning the posts topic ----------------------------------------------

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def _land(spark: SparkSession, records: DataFrame, job: str, state: str | None = None) -> DataFrame:
    out = state or workspace.run_folder(spark, job)
    table = runner.sub(out, "table")
    with runner.stream_settings(spark):
        q = runner.start_files(landing.landed_records(records), table, runner.sub(out, "checkpoint"))
    runner.drain(q)
    return _read(spark, table, LANDED_SCHEMA)


def topic_stream_scan(spark: SparkSession, tables_dir: str, state: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The posts topic read as a stream of decoded records, one per record key."""
    return _land(spark, _records(spark, tables_dir, max_files_per_trigger), "topic-stream-scan", state)


def topic_landing(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The posts topic landed into a table, each record exactly once."""
    return _land(spark, _records(spark, tables_dir), "topic-landing", state)


# Feed ingest ------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topics.landed_stream(spark, tables_dir, tables.FEED_LINES, schemas.FEED_LINE, max_files_per_trigger)


def _start_feed_ingest(spark, lines: DataFrame, out: str, trigger: dict | None = None):
    sink = ingest_stream.FeedIngestSink(topics.FolderTopic(runner.sub(out, "posts")), runner.sub(out, "ingest_counts"))
    return runner.start_foreach(
        ingest_stream.distinct_lines(lines), sink, runner.sub(out, "checkpoints", "ingest"), "append", trigger
    )


def _posts_read_back(spark: SparkSession, out: str) -> DataFrame:
    recs = _topic_records(spark, topics.FolderTopic(runner.sub(out, "posts")))
    post = post_json.parse_post(F.col("value"), schemas.POST)
    return recs.select(
        F.col("offset").alias("line_id"), post["id"].alias("id"), post["text"].alias("text"),
        post["edit_history_tweet_ids"].alias("edit_history_tweet_ids"),
    )


def feed_ingest(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Feed lines unwrapped continuously into post records on the posts
    topic; the posts read back from the topic."""
    out = state or workspace.run_folder(spark, "feed-ingest")
    with runner.stream_settings(spark):
        q = _start_feed_ingest(spark, _feed(spark, tables_dir), out)
    runner.drain(q)
    return _posts_read_back(spark, out)


# Boards -----------------------------------------------------------------------


def _start_boards(spark, result_log: DataFrame, out: str, trigger: dict | None = None):
    return runner.start_foreach(
        board_stream.board_state(result_log), board_stream.BoardTablesSink(runner.sub(out, "boards")),
        runner.sub(out, "checkpoints", "boards"), "complete", trigger,
    )


BOARD_SCHEMA = "position BIGINT, label STRING, count BIGINT, kind STRING"


def _boards_read_back(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, runner.sub(out, "boards"), BOARD_SCHEMA).select("kind", "position", "label", "count")


def boards_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The three boards kept current from the result log read as a stream."""
    out = state or workspace.run_folder(spark, "boards-stream")
    log = topics.landed_stream(spark, tables_dir, tables.RESULT_RECORDS, schemas.RECORD)
    with runner.stream_settings(spark):
        q = _start_boards(spark, log, out)
    runner.drain(q)
    return _boards_read_back(spark, out)


def live_hashtag_board(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Feed lines ingested, hashtags ranked and published, messages folded
    into the hashtag board, as three chained streams; the board at the end."""
    out = state or workspace.run_folder(spark, "live-hashtag-board")
    with runner.stream_settings(spark):
        runner.drain(_start_feed_ingest(spark, _feed(spark, tables_dir), out))
        posts = topics.FolderTopic(runner.sub(out, "posts")).read_stream(spark)
        runner.drain(_start_hashtag_trend(spark, posts, runner.sub(out, "hashtags")))
        t1 = topics.FolderTopic(runner.sub(out, "hashtags", "t1")).read_stream(spark)
        runner.drain(_start_boards(spark, t1, out))
    board = _boards_read_back(spark, out).where(F.col("kind") == domains.HASHTAG)
    return board.select((F.col("position") + 1).alias("rank"), F.col("label").alias("word"), "count")


# The whole system ---------------------------------------------------------------


def dashboard_stages(spark: SparkSession, tables_dir: str, out: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> list:
    """The stages of the live dashboard, in order, as functions that start
    their query: feed ingest, analyses, boards.

    They share nothing but the topics below ``out``, and each keeps its own
    checkpoint there. They may run side by side (with a processing-time
    trigger) or one after another, and be stopped and started in any order:
    every topic is read from where its reader left off, and repeated records
    are dropped by their key.
    """
    posts = topics.FolderTopic(runner.sub(out, "posts"), max_files_per_trigger).create(spark)
    published = [topic.create(spark) for topic in _result_topics(out).values()]
    labelers = _labelers(spark, tables_dir, out)
    return [
        lambda: _start_feed_ingest(spark, _feed(spark, tables_dir, max_files_per_trigger), out, trigger),
        lambda: _start_analyses(posts.read_stream(spark), labelers, out, trigger),
        lambda: _start_boards(spark, results.merge_topics(*[topic.read_stream(spark) for topic in published]), out, trigger),
    ]


def live_dashboard(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Feed lines ingested, hashtags, topics and emotions analysed, results
    published and all three boards kept current; the boards at the end."""
    out = state or workspace.run_folder(spark, "live-dashboard")
    with runner.stream_settings(spark):
        for start in dashboard_stages(spark, tables_dir, out):
            runner.drain(start())
    return _boards_read_back(spark, out)
