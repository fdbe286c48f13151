"""Physical plans: pruning, pushdown and shuffle shape of the hot paths."""

from postlens.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top10_plan_is_jvm_only_and_pruned(spark, sf001):
    plan = _plan(batch.hashtag_top10(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "SortAggregate" not in plan


def test_record_dedupe_is_a_hash_aggregate(spark, sf001):
    plan = _plan(batch.tweet_parse(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_label_board_broadcasts_only_the_bounded_side(spark, sf001):
    plan = _plan(batch.topic_board(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_post_table_serves_the_analyses_without_a_record_shuffle(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from postlens.operators import hashtags, records
    from postlens.sources import tables
    from tests.compare import spark_rows

    recs = tables.tweet_records(spark, odd_dir)
    posts = batch.land_post_table(recs, str(tmp_path / "posts"))
    counts = hashtags.count_tags(hashtags.tag_occurrences(posts))
    assert spark_rows(counts) == spark_rows(hashtags.hashtag_counts(recs))
    assert spark_rows(hashtags.tokenize(posts)) == spark_rows(hashtags.tokenize(records.post_texts(recs)))
    plan = _plan(counts)
    assert "Exchange hashpartitioning(word" in plan and "hashpartitioning(topic" not in plan
    one_day = posts.where(F.col("day") == F.lit("2026-11-03").cast("date"))
    assert "PartitionFilters: [isnotnull(day" in _plan(one_day)
