"""Filter rules in lists of mixed entries, edited posts, and label boards carried over blocks."""

import datetime as dt
import json
import random

from postlens import domains, schemas
from postlens.operators import archive, boards, rules
from postlens.sources import topics
from postlens.streaming import ingest as ingest_stream

AT = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _lines(spark, envelopes):
    """Made-up feed lines, each landed twice."""
    rows = [(i, AT, text) for i, text in enumerate(envelopes)] * 2
    return spark.createDataFrame(rows, schemas.FEED_LINE)


def test_entries_of_other_types_dont_hide_a_rule(spark):
    entries = [{"id": 7, "tag": "a"}, 5, "x", '{"id":"8"}', None, [{"id": 9}], {"tag": "b"}, {"id": None}, {"id": "7", "tag": "a"}, {"id": "6"}]
    envelopes = [json.dumps({"data": {"id": "1", "text": "#x #y #x"}, "matching_rules": rule_list})
                 for rule_list in (entries, [], {"id": "1"}, None, [{"id": "7", "tag": "a"}], [{"id": "7", "tag": ""}])]
    envelopes.append(json.dumps({"errors": [], "matching_rules": [{"id": "5"}]}))
    found = rules.rule_report(_lines(spark, envelopes)).collect()
    assert {(r.rule_id, r.rule_tag): (r.posts, r.hashtags) for r in found} == {
        ("7", "a"): (2, ["x", "y"]), ("6", None): (1, ["x", "y"]), ("7", ""): (1, ["x", "y"]),
    }


def test_a_rule_on_every_post_ranks_its_own_tags(spark):
    draw = random.Random(2)
    posts = [" ".join(f"#t{int(draw.expovariate(0.1))}" for _ in range(draw.randrange(4))) for _ in range(400)]
    envelopes = [json.dumps({"data": {"text": text}, "matching_rules": [{"id": "all", "tag": "t"}] + [{"id": "few"}] * (i % 50 == 0)})
                 for i, text in enumerate(posts)]
    found = {r.rule_id: r for r in rules.rule_report(_lines(spark, envelopes)).collect()}
    for rule, texts in (("all", posts), ("few", posts[::50])):
        tags = [t[1:] for text in texts for t in text.split(" ") if t]
        assert found[rule].posts == len(texts)
        assert found[rule].hashtags == sorted(set(tags), key=lambda t: (-tags.count(t), t))[:10]


def test_the_longest_history_is_current(spark):
    rows = [
        ("12", "second", ["9", "12"]), ("9", "first", ["9"]), ("100", None, ["9", "12", "100"]), ("100", None, ["9", "12", "100"]),
        ("31", "edit of a post that isn't there", ["30", "31"]), ("40", "alone", []), ("41", "unknown", [None, "41"]),
        ("7", "shorter id", ["5", "7"]), ("10", "longer id", ["5", "10"]),
    ]
    found = archive.current_posts(spark.createDataFrame(rows, "id STRING, text STRING, edit_history_tweet_ids ARRAY<STRING>"))
    assert {tuple(r) for r in found.collect()} == {
        ("9", "100", None, 3), ("30", "31", "edit of a post that isn't there", 1), ("40", "40", "alone", 1),
        ("41", "41", "unknown", 1), ("5", "10", "longer id", 2),
    }


def test_label_values_are_carried_over_blocks(spark):
    draw, labels = random.Random(3), domains.LABEL_DOMAINS[domains.EMOTION]
    messages = [("e", p, offset, domains.EMOTION, {x: draw.randrange(99) for x in draw.sample(labels, draw.choice([0, 0, 1, 3]))})
                for offset in draw.sample(range(500), 90) for p in (0, 1)]
    table = spark.createDataFrame(messages, "topic STRING, partition INT, offset BIGINT, kind STRING, counts MAP<STRING, BIGINT>")
    board, want = dict.fromkeys(labels, 0), set()
    for topic, partition, offset, kind, counts in sorted(messages, key=lambda m: (m[2], m[1])):
        board |= counts
        want |= {(topic, partition, offset, kind, i, x, board[x]) for i, x in enumerate(labels)}
    for block in (7, 10_000):
        assert {tuple(r) for r in boards.label_history(table, domains.EMOTION, block).collect()} == want


def test_intake_counts_survive_a_restart_after_the_posts_were_written(spark, tmp_path):
    lines = _lines(spark, ['{"data":{"id":"1"}}', "", "not json"]).dropDuplicates(["line_id"])
    sink = ingest_stream.FeedIngestSink(topics.FolderTopic(str(tmp_path / "posts")), str(tmp_path / "counts"))
    sink(lines, 0)
    sink(lines, 1)
    again = ingest_stream.FeedIngestSink(sink.posts_sink, str(tmp_path / "recounted"))
    again(lines, 0)
    again(lines, 1)
    for path in (sink.counts_path, again.counts_path):
        assert tuple(ingest_stream.running_counts(spark, path).first()) == (6, 4, 2)
