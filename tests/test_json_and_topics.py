"""Strict JSON parsing, topic writing, folder tables and streams that go on where they stopped."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.functions import messages, posts
from postlens.operators import ingest
from postlens.plans import batch, streams
from postlens.sources import topics

# Made-up values that hold a post, and ones that only look like it.
POSTS = ['{"id":"1","text":"a"}', ' {"text":"a","id":"1"}\n', '{"id":1,"text":"a","x":{"y":[1]}}']
NOT_POSTS = ['{"text":"a"} junk', "{'text':'a'}", '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', '{"text":"a\tb"}', '{"text":"a\nb"}',
             '{"text":"a"}] junk', '{"text":"a"}] {"x":1}', '{"text":"a"} ] ', '{"text":"a"}} junk', '{"text":"a"},"x":1', '{"text":"a"},{}]',
             '["a"]', '"a"', "", "{", None]


def _column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_posts_are_parsed_strictly(spark):
    assert _column(spark, POSTS, lambda v: posts.parse_post(v)["text"]) == ["a"] * 3
    assert _column(spark, NOT_POSTS, lambda v: posts.parse_post(v)["text"]) == [None] * len(NOT_POSTS)
    assert _column(spark, NOT_POSTS, posts.object_keys) == [None] * len(NOT_POSTS)


def test_envelopes_need_an_object_as_data(spark):
    # Made-up feed lines; only the first yields a post.
    lines = ['{"data":{"id":"1","text":"a"}}\r\n', '{"data":"{\\"id\\":\\"1\\"}"}', '{"data":{"id":"1"}} {"data":{"id":"2"}}', "{'data':{'id':'1'}}",
             '{"data":{"id":"1"}} x', '{"data":[1]}', '{"errors":[]}', " "]
    table = spark.createDataFrame([(i, raw) for i, raw in enumerate(lines)], "line_id long, raw string").withColumn("received_at", F.current_timestamp())
    assert [r.line_id for r in ingest.unwrap_envelopes(table).collect()] == [0]
    assert {r.line_id: r.reason for r in ingest.feed_quarantine(table).collect()} == {
        1: "no_data", 2: "not_json", 3: "not_json", 4: "not_json", 5: "no_data", 6: "error", 7: "blank"}


def test_posts_keep_their_members_and_decimals(spark):
    # Made-up feed lines whose numbers have more digits than a double.
    raws = ['{"data":{"id":"1","at":0.12345678901234567890123}}', '{"data":{"id":"1","at":0.5,"entities":[{"a":[1]}]}}']
    table = spark.createDataFrame([(i, raw) for i, raw in enumerate(raws)], "line_id long, raw string").withColumn("received_at", F.current_timestamp())
    data = {r.line_id: json.loads(r.data, parse_float=str) for r in ingest.unwrap_envelopes(table).collect()}
    assert data == {0: {"id": "1", "at": "0.12345678901234567890123"}, 1: {"id": "1", "at": "0.5", "entities": [{"a": [1]}]}}


@pytest.mark.parametrize("value,content", [
    ('"a@@{}"', "a@@{}"), (' "a" ', "a"), ('"a" x', None), ('"a"] x', None), ('"a","b"', None), ('{"a":1}', None), ("1", None), ("", None), (None, None)])
def test_messages_are_one_json_string(spark, value, content):
    assert _column(spark, [value], posts.parse_string) == [content]


@pytest.mark.parametrize("payload,counts", [("{'a': 1}] x", None), ("{'a': 1}]", None),
    ("{'a': 1, '': 2}", {"a": 1, "": 2}), ("{'a': 1}\n", {"a": 1}), ("{}", {}), ("{'a': 1} x}", None), ("{'a': 'b'}", None), ("[1]", None), ("", None)])
def test_payloads_are_objects_of_counts(spark, payload, counts):
    assert _column(spark, [payload], messages.parse_counts) == [counts]


def test_writes_share_no_record_key(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    rows = spark.range(40).select(F.col("id").cast("string").alias("value"))
    for _ in range(2):
        topic.write(rows, topic="t")
    assert topic.read(spark).select("topic", "partition", "offset").distinct().count() == 80


def test_producer_rows_stream_into_a_topic(spark, tmp_path):
    source = str(tmp_path / "source")
    for _ in range(3):
        spark.range(10).select(F.col("id").cast("string").alias("value")).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(source)
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    topic.write_stream(stream, str(tmp_path / "checkpoint"), topic="t").awaitTermination()
    assert topic.read(spark).select("topic", "partition", "offset").distinct().count() == 30


def test_kafka_gets_no_partition_unless_asked(spark):
    records = spark.createDataFrame([(b"a", 0)], "value binary, partition int")
    assert topics.KafkaTopic("b", "t")._sent(records).columns == ["value"]
    assert topics.KafkaTopic("b", "t", keep_partitions=True)._sent(records).columns == ["value", "partition"]


JOBS = [
    ("tweet_records", streams.hashtag_stream_counts, batch.hashtag_counts),
    ("tweet_records", streams.hashtag_trend_stream, batch.hashtag_top10),
    ("tweet_records", streams.topic_landing, None),
    ("feed_lines", streams.feed_ingest, batch.feed_backfill),
    ("feed_lines", streams.live_hashtag_board, batch.feed_hashtag_top10),
    ("result_records", streams.boards_stream, batch.dashboard_boards),
]


@pytest.mark.parametrize("table,stream,twin", JOBS, ids=lambda x: getattr(x, "__name__", x))
def test_folder_tables_are_read_whole_and_streams_go_on(spark, odd_dir, tmp_path, table, stream, twin):
    whole = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    folder = str(tmp_path / f"{table}.parquet")
    key = "line_id" if table == "feed_lines" else "offset"
    middle = whole.agg(F.percentile_approx(key, 0.5)).first()[0]
    state = str(tmp_path / "state")
    whole.where(F.col(key) <= middle).repartition(2).write.parquet(folder)
    stream(spark, str(tmp_path), state).count()
    whole.where(F.col(key) > middle).repartition(2).write.mode("append").parquet(folder)
    rows = [tuple(map(str, r)) for r in stream(spark, str(tmp_path), state).collect()]
    if twin is None:
        assert len(rows) == whole.select("topic", "partition", "offset").distinct().count()
    else:
        assert sorted(rows) == sorted(tuple(map(str, r)) for r in twin(spark, str(tmp_path)).collect())
