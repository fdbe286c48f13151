"""Properties: codec round trips and independence from partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import hashtags, results
from tests.compare import spark_rows

TS = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
TAG = st.text(alphabet="abcXYZ019_", max_size=8)
# Made-up text after a value, also such as would close what the value is read in.
AFTER = st.sampled_from(["", "", "", "]", "}", "] x", "}]", ", {}]", '] {"text": "b"}', "]]", "} x", "\"", "\"]"])


def test_snapshot_messages_decode_to_their_snapshots(spark):
    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.lists(st.tuples(TAG, st.integers(0, 10**12)), max_size=10, unique_by=lambda e: e[0]),
                    min_size=1, max_size=4))
    def check(batches):
        rows = [(b, r + 1, w, c) for b, entries in enumerate(batches) for r, (w, c) in enumerate(entries)]
        snaps = spark.createDataFrame(rows, "batch_id long, rank long, word string, count long")
        encoded = results.encode_snapshots(snaps)
        records = encoded.select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
            F.lit(0).alias("partition"), F.col("batch_id").alias("offset"), F.lit(TS).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        decoded = results.message_entries(results.valid_messages(records))
        got = sorted((r.offset, r.position + 1, r.key, r["count"]) for r in decoded.collect())
        assert got == sorted(rows)

    check()


def test_counts_do_not_depend_on_partitioning(spark, odd_dir):
    from postlens.sources import tables

    recs = tables.tweet_records(spark, odd_dir)
    # A third of all rows are copies of one record: the hot group must
    # still count once.
    hot = recs.where(F.col("value").isNotNull()).limit(1)
    n = recs.count()
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("copy")).drop("copy")
    skewed = recs.unionByName(copies)
    want = spark_rows(hashtags.hashtag_counts(recs))
    for parts in (1, 3, 17):
        got = spark_rows(hashtags.hashtag_counts(skewed.repartition(parts)))
        assert got == want


def test_record_schema_is_the_broker_layout():
    assert [f.name for f in schemas.RECORD.fields] == [
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    ]


# Brute-force statement of the feed rule, for the property test below.
def _python_feed(raw):
    import json

    text = raw.strip(" \t\r\n\f\v") if raw is not None else None
    if not text:
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if "errors" in obj and "data" not in obj:
        return "error", None
    if not isinstance(obj.get("data"), dict):
        return "no_data", None
    data = obj["data"]

    def as_text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    return None, (as_text(data.get("id")), as_text(data.get("text")))


def test_feed_rule_matches_brute_force(spark):
    import json

    from postlens.operators import ingest

    values = st.one_of(st.none(), st.text(alphabet="ab #é", max_size=6), st.integers(0, 999))
    datas = st.fixed_dictionaries({}, optional={"id": values, "text": values, "lang": st.just("en")})
    envelopes = st.one_of(
        datas.map(lambda d: {"data": d, "matching_rules": []}),
        st.just({"errors": [{"title": "x"}]}),
        st.just({"matching_rules": []}),
        st.sampled_from(["x", 5, None, [1]]).map(lambda v: {"data": v}),
    )
    raws = st.one_of(
        st.none(),
        st.sampled_from(["", "  ", "\r\n", "not json"]),
        st.tuples(envelopes, AFTER, st.sampled_from(["", " ", "\r\n"]), st.booleans()).map(
            lambda t: (json.dumps(t[0]) + t[1] + t[2]) if not t[3] else json.dumps(t[0])[:-3]
        ),
    )

    @settings(max_examples=8, deadline=None)
    @given(st.lists(raws, min_size=1, max_size=30))
    def check(lines):
        df = spark.createDataFrame([(i, TS, r) for i, r in enumerate(lines)], schemas.FEED_LINE)
        posts = {r.line_id: (r.id, r.text) for r in ingest.unwrap_envelopes(df).collect()}
        reasons = {r.line_id: r.reason for r in ingest.feed_quarantine(df).collect()}
        for i, raw in enumerate(lines):
            reason, post = _python_feed(raw)
            assert reasons.get(i) == reason, raw
            assert posts.get(i) == post, raw

    check()


# Brute-force statement of the message rule, for the property test below.
def _python_message(value):
    import json

    if value is None:
        return "null_value", None
    try:
        content = json.loads(value)
    except ValueError:
        return "unquoted", None
    if not isinstance(content, str):
        return "unquoted", None
    if "@@" not in content:
        return "no_delimiter", None
    prefix, payload = content.split("@@", 1)
    kinds = {"hashtag_result": "hashtag", "classification_result": "classification", "emotion_result": "emotion"}
    if prefix not in kinds:
        return "unknown_prefix", None
    try:
        parsed = json.loads(payload.replace("'", '"'), object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        return "bad_payload", None
    is_object = isinstance(parsed, tuple) and parsed[0] == "object"
    pairs = parsed[1] if is_object else []
    ok = is_object and all(
        isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 for _, v in pairs
    )
    if not payload or not ok:
        return "bad_payload", None
    return None, (kinds[prefix], [(k, v) for k, v in pairs])


def test_message_rule_matches_brute_force(spark):
    import json

    keys = st.text(alphabet="ab1_ &", max_size=5)
    counts = st.one_of(st.integers(0, 10**6), st.just(1.5), st.none(), st.just("x"))
    payload = st.one_of(
        st.tuples(st.lists(st.tuples(keys, counts), max_size=4, unique_by=lambda e: e[0]), AFTER).map(
            lambda t: "{" + ", ".join(f"'{k}': {json.dumps(v)}" for k, v in t[0]) + "}" + t[1]
        ),
        st.sampled_from(["", "{", "[1]", "nope"]),
    )
    prefix = st.sampled_from(["hashtag_result", "classification_result", "emotion_result", "other_result"])
    content = st.one_of(st.tuples(prefix, payload).map(lambda t: f"{t[0]}@@{t[1]}"), st.just("no delimiter"))
    value = st.one_of(st.none(), st.tuples(content.map(json.dumps), AFTER).map("".join), content)

    @settings(max_examples=8, deadline=None)
    @given(st.lists(value, min_size=1, max_size=30))
    def check(values):
        rows = [(None, v.encode() if v is not None else None, "t1", 0, i, TS, 0) for i, v in enumerate(values)]
        recs = spark.createDataFrame(rows, schemas.RECORD)
        decoded = {r.offset: (r.reason, r.kind) for r in results.decode_messages(recs).collect()}
        entries = {}
        for r in results.message_entries(results.valid_messages(recs)).orderBy("offset", "position").collect():
            entries.setdefault(r.offset, []).append((r.key, r["count"]))
        for i, v in enumerate(values):
            reason, want = _python_message(v)
            assert decoded[i][0] == reason, v
            if want is not None:
                assert decoded[i][1] == want[0] and entries.get(i, []) == want[1], v

    check()
