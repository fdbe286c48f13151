"""The hashtag rule, tokenization and JSON parsing on hand-written rows."""

from pyspark.sql import functions as F

from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators import hashtags

CASES = [
    ("@someone #hi #iran #11", ["hi", "iran", "11"]),
    ("#hi #hi", ["hi", "hi"]),
    ("#Iran #iran", ["Iran", "iran"]),
    ("#hi, (#hi)", ["hi", "hi"]),
    ("a # b", [""]),
    ("#_ #_foo", []),
    ("#_foo#bar", ["_foobar"]),
    ("##_x", ["_x"]),
    ("C#", ["C"]),
    ("#a#b", ["ab"]),
    ("end\n#tag", ["endtag"]),
    ("#café", ["caf"]),
    ("#سلام", [""]),
    ("#سلام_دنیا", ["_"]),
    ("https://x.io/p#top", ["httpsxioptop"]),
    ("#a  #b", ["a", "b"]),
    ("plain", []),
    ("", []),
    (None, []),
]


def test_tag_cases(spark):
    df = spark.createDataFrame(list(enumerate(t for t, _ in CASES)), "i int, text string")
    got = {r.i: (r.tags or []) for r in df.select("i", H.tags(F.col("text")).alias("tags")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_tokens_keep_empty_tokens_and_other_whitespace(spark):
    df = spark.createDataFrame([(1, " a  b\tc "), (2, ""), (3, None)], "offset int, text string")
    rows = hashtags.tokenize(df.withColumn("partition", F.lit(0)), ("partition", "offset")).collect()
    got = sorted((r.offset, r.pos, r.token) for r in rows)
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b\tc"), (1, 4, ""), (2, 0, "")]


def test_repeated_texts_all_count(spark):
    # The same post text on ten rows counts ten times.
    df = spark.createDataFrame([("1", "@someone #hi #iran #11")] * 10, "id string, text string")
    counts = {r.word: r["count"] for r in hashtags.count_tags(hashtags.text_tags(df)).collect()}
    assert counts == {"hi": 10, "iran": 10, "11": 10}


JSON_CASES = [
    ('{"text":"a","id":"1"}', "a"),
    ('{"id":"1"}', None),
    ("nope", None),
    ('{"text":5}', "5"),
    ('{"data":{"text":"a"}}', None),
    ('{"Text":"a"}', None),
    (None, None),
    ('{"text": "caf\\u00e9"}', "café"),
    ('{"edit_history_tweet_ids": ["1"], "id": "1', None),
]


def test_post_json_rule(spark):
    df = spark.createDataFrame(list(enumerate(v for v, _ in JSON_CASES)), "i int, v string")
    got = {r.i: r.text for r in df.select("i", P.parse_post(F.col("v"))["text"].alias("text")).collect()}
    for i, (_, expected) in enumerate(JSON_CASES):
        assert got[i] == expected, JSON_CASES[i]


# Brute-force statement of the rule, for the property test below.
def _python_tags(text):
    if text is None:
        return []
    return [
        "".join(c for c in tok if (c.isascii() and c.isalnum()) or c == "_")
        for tok in text.split(" ")
        if "#" in tok.replace("#_", "")
    ]


ALPHABET = "#_ aZ9é\n\tسلام😀.,/:!"


def test_tags_match_brute_force_on_random_texts(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts_strategy = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=25)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(texts_strategy)
    def check(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
        got = {r.i: (r.tags or []) for r in df.select("i", H.tags(F.col("text")).alias("tags")).collect()}
        for i, text in enumerate(texts):
            assert got[i] == _python_tags(text), text
        tokens = {
            (r.offset, r.pos): r.token
            for r in hashtags.tokenize(df.select(F.lit(0).alias("partition"), F.col("i").alias("offset"), "text")).collect()
        }
        want = {(i, p): tok for i, t in enumerate(texts) if t is not None for p, tok in enumerate(t.split(" "))}
        assert tokens == want

    check()
