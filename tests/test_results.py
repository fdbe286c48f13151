"""Result messages: hand-written result logs folded into boards."""

import datetime as dt

from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import boards, results
from postlens.plans import batch

TS = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)

LOG = [
    ("t1", 0, "\"hashtag_result@@{'old': 2, 'hi': 1}\""),
    ("t1", 1, "\"hashtag_result@@{'hi': 5, '11': 3, '': 1}\""),
    ("t1", 2, '"no delimiter"'),
    ("t1", 3, '"hashtag_result@@"'),
    ("t1", 4, "\"other_result@@{'x': 9}\""),
    ("t1", 5, "hashtag_result@@{'x': 9}"),
    ("classification", 0, "\"classification_result@@{'Sports': 2, 'Health': 1}\""),
    ("classification", 1, "\"classification_result@@{'Weather': 7, 'Sports': 4}\""),
    ("emotion", 0, "\"emotion_result@@{'joy': 3}\""),
    ("emotion", 1, '"emotion_result@@{}"'),
]


def records(spark, rows):
    data = [(None, v.encode() if v is not None else None, t, 0, o, TS, 0) for t, o, v in rows]
    return spark.createDataFrame(data, schemas.RECORD)


def test_boards_from_hand_log(spark):
    msgs = results.valid_messages(records(spark, LOG))
    hashtag = [(r.rank, r.word, r["count"]) for r in boards.hashtag_board(msgs).orderBy("rank").collect()]
    assert hashtag == [(1, "hi", 5), (2, "11", 3), (3, "", 1)]
    topics = {r.label: r["count"] for r in boards.label_board(msgs, "classification").collect()}
    assert len(topics) == 10 and topics["Health"] == 1 and topics["Sports"] == 4
    assert sum(topics.values()) == 5
    emotions = [(r.position, r.label, r["count"]) for r in boards.label_board(msgs, "emotion").orderBy("position").collect()]
    assert emotions == [(0, "anger", 0), (1, "disgust", 0), (2, "fear", 0), (3, "joy", 3), (4, "neutral", 0),
                        (5, "sadness", 0), (6, "surprise", 0)]


def test_empty_snapshot_empties_the_hashtag_board(spark):
    msgs = results.valid_messages(records(spark, LOG + [("t1", 6, '"hashtag_result@@{}"')]))
    assert boards.hashtag_board(msgs).count() == 0


def test_quarantine_reasons(spark):
    extra = [("t1", 7, None), ("t1", 8, "\"hashtag_result@@{'a': 1.5}\""), ("t1", 9, "\"hashtag_result@@{'a': null}\"")]
    got = {(r.topic, r.offset): r.reason for r in results.quarantine(records(spark, LOG + extra)).collect()}
    assert got == {
        ("t1", 2): "no_delimiter",
        ("t1", 3): "bad_payload",
        ("t1", 4): "unknown_prefix",
        ("t1", 5): "unquoted",
        ("t1", 7): "null_value",
        ("t1", 8): "bad_payload",
        ("t1", 9): "bad_payload",
    }


def test_kind_follows_prefix_not_topic(spark):
    rows = [("classification", 0, "\"emotion_result@@{'fear': 2}\"")]
    routed = results.route_messages(results.valid_messages(records(spark, rows))).collect()
    assert [(r.topic, r.kind, r.entries) for r in routed] == [("classification", "emotion", 1)]


def test_encode_then_decode_round_trip(spark):
    snaps = spark.createDataFrame(
        [(0, 1, "hi", 5), (0, 2, "11", 3), (0, 3, "", 1), (1, 1, "x", 1)],
        "batch_id long, rank long, word string, count long",
    )
    encoded = results.encode_snapshots(snaps)
    values = {r.batch_id: r.value for r in encoded.collect()}
    assert values[0] == "\"hashtag_result@@{'hi': 5, '11': 3, '': 1}\""
    recs = encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.col("batch_id").alias("offset"), F.lit(TS).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = results.message_entries(results.valid_messages(recs))
    got = sorted((r.offset, r.position + 1, r.key, r["count"]) for r in back.collect())
    assert got == sorted(tuple(r) for r in snaps.collect())


def test_board_history_label_rows(spark, sf001):
    hist = batch.board_history(spark, sf001)
    per_message = hist.where("kind <> 'hashtag'").groupBy("topic", "partition", "offset", "kind").count()
    sizes = {r.kind: r["count"] for r in per_message.select("kind", "count").distinct().collect()}
    assert sizes == {"classification": 10, "emotion": 7}


def test_backfill_twice_replaces_output(spark, odd_dir, tmp_path):
    from postlens.sources import tables

    lines = tables.feed_lines(spark, odd_dir)
    path = str(tmp_path / "posts")
    first = sorted(map(tuple, batch.backfill(lines, path).collect()), key=repr)
    second = sorted(map(tuple, batch.backfill(lines, path).collect()), key=repr)
    assert first == second and len(first) > 0


def test_empty_snapshot_is_published_as_an_empty_object(spark, tmp_path):
    from postlens.sources import topics
    from postlens.streaming import analytics

    empty = spark.createDataFrame([], "word string, count long")
    sink = topics.FolderTopic(str(tmp_path / "t1"))
    analytics.SnapshotPublisher("hashtag", "word", sink)(empty, 3)
    rows = sink.read(spark).select(F.col("value").cast("string").alias("v"), "offset").collect()
    assert [(r.v, r.offset) for r in rows] == [('"hashtag_result@@{}"', 3)]


def test_days_without_tags_still_get_a_message(spark):
    from postlens.operators import hashtags

    # Made-up records: day 0 has a post without tags, day 1 one with a tag.
    day = 86_400
    rows = [
        (None, b'{"id": "1", "text": "no tags here"}', "twitter", 0, 0, dt.datetime.fromtimestamp(0, dt.timezone.utc), 0),
        (None, b'{"id": "2", "text": "#hi"}', "twitter", 0, 1, dt.datetime.fromtimestamp(day, dt.timezone.utc), 0),
    ]
    recs = spark.createDataFrame(rows, schemas.RECORD)
    msgs = results.encode_snapshots(hashtags.daily_snapshots(recs), batches=hashtags.daily_batches(recs))
    assert sorted((r.batch_id, r.value) for r in msgs.collect()) == [
        (0, '"hashtag_result@@{}"'), (1, "\"hashtag_result@@{'hi': 1}\"")
    ]


def test_later_entry_of_a_label_wins_within_a_message(spark):
    rows = [("classification", 0, "\"classification_result@@{'Health': 1, 'Health': 7}\"")]
    msgs = results.valid_messages(records(spark, rows))
    topics = {r.label: r["count"] for r in boards.label_board(msgs, "classification").collect()}
    assert topics["Health"] == 7


def test_history_takes_the_later_entry_of_a_label(spark):
    rows = [("emotion", 0, "\"emotion_result@@{'joy': 1, 'joy': 4}\""), ("emotion", 1, "\"emotion_result@@{'fear': 2}\"")]
    hist = boards.board_history(results.valid_messages(records(spark, rows)))
    got = {(r.offset, r.label): r["count"] for r in hist.where("label in ('joy', 'fear')").collect()}
    assert got == {(0, "joy"): 4, (0, "fear"): 0, (1, "joy"): 4, (1, "fear"): 2}


def test_ingest_lag_counts_forwarded_posts(spark):
    from postlens.operators import ingest

    # Made-up feed lines and records: post 7 is received at 00:00:01 and
    # first published at 00:00:03; post 8 never reaches the topic.
    t0 = dt.datetime(2026, 11, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [(1, t0, '{"data": {"id": "7", "text": "a"}}'), (2, t0, '{"data": {"id": "8", "text": "b"}}'), (3, t0, " ")],
        schemas.FEED_LINE,
    )
    recs = spark.createDataFrame(
        [(None, b'{"id": "7", "text": "a"}', "twitter", 0, 5, t0 + dt.timedelta(seconds=2), 0),
         (None, b'{"id": "7", "text": "a"}', "twitter", 0, 9, t0 + dt.timedelta(seconds=4), 0)],
        schemas.RECORD,
    )
    row = ingest.ingest_lag(lines, recs).first()
    assert (row.hour, row.lines, row.messages, row.posts, row.forwarded) == (0, 3, 2, 2, 1)
    assert row.lag_us_sum == row.lag_us_max == 2_000_000
