"""Related tags against brute force, with a tag in a third of all posts and posts of many tags."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from postlens.operators import related


def _posts(seed, sizes):
    """Made-up posts: sets of tags, with ``sizes`` tags beside the frequent one."""
    rnd = random.Random(seed)
    vocabulary = ["", "A", "a", *[f"t{i}" for i in range(120)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    posts = []
    for size in sizes:
        tags = set(rnd.choices(vocabulary, weights, k=size))
        posts.append(sorted(tags | ({"hot"} if rnd.random() < 0.34 else set())))
    return [tags for tags in posts if tags]


def _brute_force(posts, k):
    held, both = Counter(), Counter()
    for tags in posts:
        held.update(tags)
        both.update(permutations(tags, 2))
    found = {}
    for (word, other), shared in both.items():
        found.setdefault(word, []).append((-shared / (held[word] + held[other] - shared), other, shared))
    return {(word, rank, other, shared, -similarity) for word, others in found.items()
            for rank, (similarity, other, shared) in enumerate(sorted(others)[:k], 1)}


def _sets(spark, posts):
    return spark.createDataFrame([(tags,) for tags in posts], "tags array<string>").groupBy("tags").agg(F.count("*").alias("posts"))


@pytest.mark.parametrize("sizes,k,near", [([0, 1, 2, 3, 4] * 60, 10, 16), ([0, 1, 2, 3, 40, 90] * 25, 3, 2), ([2, 60] * 30, 10, 1)])
def test_related_tags_equal_brute_force(spark, sizes, k, near):
    posts = _posts(len(sizes) + k, sizes)
    found = related.related_tags(_sets(spark, posts), k, near).collect()
    assert {(r.word, r["rank"], r.related, r.shared, r.similarity) for r in found} == _brute_force(posts, k)


def test_no_posts_give_no_rows(spark):
    assert related.related_tags(_sets(spark, [["a"]]).where("posts > 1")).count() == 0


def test_rare_pairs_of_large_posts_are_not_counted(spark):
    posts = _posts(3, [2] * 200 + [90] * 20)
    sets = _sets(spark, posts)
    all_pairs = len({frozenset(pair) for tags in posts for pair in permutations(tags, 2)})
    close = related.posts_per_tag(sets).withColumn("least", F.lit(0.8))
    held = sum(map(len, posts))
    assert related._far_pairs(sets, close, 2, held).count() < all_pairs / 2


def test_a_frequent_tag_is_spread_over_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("t"), "id")).alias("left"), "id")
    tags = rows.groupBy(F.col("left").alias("word")).agg(F.count("*").alias("posts"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = related.with_tag_columns(rows, "left", tags, {"posts": "n"}, 3000)
        assert {(r.left == "hot", r.n) for r in joined.select("left", "n").distinct().collect()} == {(True, 1000), (False, 1)}
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 3000 / 8 * 1.5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
