"""Bounded-memory statistics against exact answers."""

from pyspark.sql import functions as F

from postlens.operators import approx, hashtags
from postlens.plans import batch, inputs


def _exact(occurrences):
    return {r.word: r["count"] for r in hashtags.count_tags(occurrences).collect()}


def _check_topk(result, exact, n, slack_est=0.001, slack_rank=0.002):
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[min(10, len(counts)) - 1]
    rows = result.collect()
    assert len(rows) == min(10, len(exact))
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    returned = {r.word for r in rows}
    for r in rows:
        assert abs(r["count"] - exact[r.word]) <= slack_est * n
        assert exact[r.word] >= c10 - slack_rank * n
    for w, c in exact.items():
        if c > c10 + slack_rank * n:
            assert w in returned


def test_topk_and_distinct_on_feed(spark, sf001):
    occ = inputs.tag_occurrences(spark, sf001)
    exact = _exact(occ)
    n = sum(exact.values())
    _check_topk(batch.hashtag_topk_approx(spark, sf001), exact, n)
    row = batch.hashtag_distinct_approx(spark, sf001).first()
    assert row.occurrences == n
    assert abs(row.distinct_tags - len(exact)) <= 0.02 * len(exact)


def test_topk_with_a_hot_tag_and_small_sketches(spark):
    # One tag holds a third of all occurrences; sketches of 1024 tags must
    # still find the frequent tags among 5000 rare ones.
    rows = spark.range(0, 60000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 1, F.concat(F.lit("warm"), (F.col("id") % 5).cast("string")))
        .otherwise(F.concat(F.lit("rare"), (F.col("id") % 5000).cast("string")))
        .alias("word")
    )
    top = approx.approx_top_tags(rows, 6, capacity=1024).collect()
    assert top[0].word == "hot"
    assert {r.word for r in top} == {"hot", "warm0", "warm1", "warm2", "warm3", "warm4"}


def test_topk_within_the_summary_bound_when_summaries_overflow(spark, sf001):
    # 256 counters per task against thousands of distinct tags: counters are
    # decremented, and every estimate must stay within N / 257 of the truth.
    occ = inputs.tag_occurrences(spark, sf001)
    exact = _exact(occ)
    assert len(exact) > 256
    n = sum(exact.values())
    bound = 1 / 257
    _check_topk(approx.approx_top_tags(occ, 10, capacity=256), exact, n, slack_est=bound, slack_rank=bound)
