"""Batch jobs over the landed tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; jobs that must write (publish to a topic folder,
rewrite a table) do so under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import domains, schemas
from postlens.functions import posts as post_json
from postlens.operators import approx, archive, boards, classify, hashtags, ingest, records, related, results, rules
from postlens.plans import inputs
from postlens.plans.inputs import HOLDOUT_FROM
from postlens.sources import tables, topics, workspace

TOP_K = domains.SNAPSHOT_SIZES[domains.HASHTAG]


# Bounded post table ---------------------------------------------------------


def tweet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounded post table as (id, text), every row kept as stored."""
    return spark.read.schema("id STRING, text STRING").parquet(tables.table_path(tables_dir, tables.TWEET_ARCHIVE))


def archive_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the post table as records keyed by post id, the row (id, text)
    as JSON value; returns key, id and text read back from the topic."""
    rows = tweet_scan(spark, tables_dir)
    out = workspace.run_folder(spark, "archive-to-topic")
    sink = topics.FolderTopic(out)
    sink.write(records.encode_records(rows, key_col="id"), topic=domains.POSTS_TOPIC)
    return records.read_back_posts(sink.read(spark))


def archive_hashtag_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Top-10 tags over every row of the post table, printed as a report."""
    texts = tweet_scan(spark, tables_dir)
    top = hashtags.top_k(hashtags.count_tags(hashtags.text_tags(texts)), TOP_K)
    if show:
        top.printSchema()
        top.show(TOP_K, truncate=False)
    return top


def archive_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post of the bounded post table once, in its latest version."""
    return archive.current_posts(tables.read_table(spark, tables_dir, tables.TWEET_ARCHIVE))


# Posts topic ------------------------------------------------------------------


def tweet_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct post record parsed to partition, offset, id, text."""
    return records.parse_posts(tables.tweet_records(spark, tables_dir)).select("partition", "offset", "id", "text")


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post records without usable text, with the reason."""
    return records.record_quarantine(tables.tweet_records(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, re-reads."""
    return records.offset_gap_audit(
        tables.tweet_records(spark, tables_dir), tables.result_records(spark, tables_dir)
    )


def land_post_table(records_df: DataFrame, path: str) -> DataFrame:
    """Write the parsed, de-duplicated post table partitioned by day at
    ``path`` (replacing it) and return it read back."""
    records.post_table(records_df).write.mode("overwrite").partitionBy("day").parquet(path)
    return records_df.sparkSession.read.parquet(path)


def post_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts topic parsed and de-duplicated once, as a day-partitioned
    table that later analyses read without re-parsing or shuffling records."""
    return land_post_table(tables.tweet_records(spark, tables_dir), workspace.run_folder(spark, "post-table"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every distinct post record, with its position."""
    return hashtags.tokenize(records.post_texts(tables.tweet_records(spark, tables_dir)))


def hashtag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens that qualify as hashtags, unchanged."""
    return hashtags.hashtag_tokens(records.post_texts(tables.tweet_records(spark, tables_dir)))


def hashtag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence as its cleaned tag."""
    return hashtags.hashtag_extract(records.post_texts(tables.tweet_records(spark, tables_dir)))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every tag over the posts topic."""
    return hashtags.hashtag_counts(tables.tweet_records(spark, tables_dir))


def hashtag_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tags over the posts topic."""
    return hashtags.top_k(hashtag_counts(spark, tables_dir), TOP_K)


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tag, the ten tags most closely used together with it."""
    workspace.checkpoint_root(spark)
    sets = related.tag_sets(tables.tweet_records(spark, tables_dir)).checkpoint()
    return related.related_tags(sets, TOP_K)


def hashtag_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running top-10 after each UTC day of records, as the stream publishes it."""
    return hashtags.daily_snapshots(tables.tweet_records(spark, tables_dir), TOP_K)


def result_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily hashtag snapshot rendered as its published message; a day
    whose snapshot is still empty publishes ``{}``."""
    recs = tables.tweet_records(spark, tables_dir)
    return results.encode_snapshots(
        hashtags.daily_snapshots(recs, TOP_K), batches=hashtags.daily_batches(recs)
    )


# Feed ingest ----------------------------------------------------------------


POST_COLUMNS = ["line_id", "id", "text", "edit_history_tweet_ids"]


def backfill(lines: DataFrame, path: str) -> DataFrame:
    """Re-ingest feed lines into the post table at ``path``, replacing
    whatever an earlier run left there; returns the table read back."""
    ingest.unwrap_envelopes(lines).select(*POST_COLUMNS).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def feed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-ingest all landed feed lines as a batch, replacing earlier output."""
    return backfill(tables.feed_lines(spark, tables_dir), workspace.run_folder(spark, "feed-backfill"))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that yield no post, with the reason."""
    return ingest.feed_quarantine(tables.feed_lines(spark, tables_dir))


def ingest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, messages and posts received by the feed ingest."""
    return ingest.ingest_count(tables.feed_lines(spark, tables_dir))


def feed_ingest_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ingest that stops after the first 399 messages: their posts are
    published to a posts folder as records and read back."""
    first = ingest.first_messages(tables.feed_lines(spark, tables_dir))
    posts = topics.FolderTopic(workspace.run_folder(spark, "feed-ingest-capped"))
    posts.write(ingest.post_records(ingest.unwrap_envelopes(first)))
    value = post_json.parse_post(F.col("value"), schemas.POST)
    return posts.read(spark).select(
        F.col("offset").alias("line_id"), value["id"].alias("id"), value["text"].alias("text"),
        value["edit_history_tweet_ids"].alias("edit_history_tweet_ids"),
    )


def feed_hashtag_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 tags of the posts ingested from the raw feed lines."""
    posts = ingest.unwrap_envelopes(tables.feed_lines(spark, tables_dir))
    return hashtags.top_k(hashtags.count_tags(hashtags.text_tags(posts)), TOP_K)


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and top tags of each filter rule of the feed."""
    return rules.rule_report(tables.feed_lines(spark, tables_dir), TOP_K)


# Result log and boards --------------------------------------------------------


def result_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every valid result message, typed."""
    return results.message_entries(inputs.result_messages(spark, tables_dir))


def result_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages the dashboard cannot use, with the reason."""
    return results.quarantine(tables.result_records(spark, tables_dir))


def result_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid result message routed by its payload prefix."""
    return results.route_messages(inputs.result_messages(spark, tables_dir))


def hashtag_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current hashtag board."""
    return boards.hashtag_board(inputs.result_messages(spark, tables_dir))


def topic_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current topic board (10 fixed labels)."""
    return boards.label_board(inputs.result_messages(spark, tables_dir), domains.CLASSIFICATION)


def emotion_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current emotion board (7 fixed labels)."""
    return boards.label_board(inputs.result_messages(spark, tables_dir), domains.EMOTION)


def dashboard_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three current boards, also written as three board tables."""
    msgs = inputs.result_messages(spark, tables_dir)
    out = workspace.run_folder(spark, "dashboard-boards")
    return boards.write_boards(boards.dashboard_boards(msgs), out)


def board_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The affected board after each valid result message."""
    return boards.board_history(inputs.result_messages(spark, tables_dir))


# Classification ---------------------------------------------------------------

def topic_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post labelled with a topic by the classifier learned from hand labels."""
    model = inputs.learned_classifier(spark, tables_dir, domains.CLASSIFICATION)
    return classify.label_posts(tables.tweet_records(spark, tables_dir), model, "topic")


def emotion_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post labelled with an emotion by the classifier learned from hand labels."""
    model = inputs.learned_classifier(spark, tables_dir, domains.EMOTION)
    return classify.label_posts(tables.tweet_records(spark, tables_dir), model, "emotion")


def label_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic and emotion classifiers, fitted if their examples are
    new: kind, position, label, posts (examples with the label), model (name)."""
    parts = []
    for kind in inputs.LABEL_COLUMNS:
        _, entry = inputs.stored_model(spark, tables_dir, kind)
        posts = F.get(F.array(*map(F.lit, entry.posts)), F.col("position").cast("int")).cast("bigint")
        parts.append(boards.domain_frame(spark, kind).select(
            F.lit(kind).alias("kind"), "position", "label", posts.alias("posts"), F.lit(entry.name).alias("model")
        ))
    return parts[0].unionByName(parts[1])


def hashtag_emotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts that carry each tag, split by the emotion of the learned classifier."""
    model = inputs.learned_classifier(spark, tables_dir, domains.EMOTION)
    return classify.tag_labels(tables.tweet_records(spark, tables_dir), model)


def topic_distribution_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per topic of the learned classifier, as the topic board shows them."""
    return classify.label_distribution(topic_classify(spark, tables_dir), domains.CLASSIFICATION, "topic")


def emotion_distribution_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per emotion of the learned classifier, as the emotion board shows them."""
    return classify.label_distribution(emotion_classify(spark, tables_dir), domains.EMOTION, "emotion")


def topic_classify_pretrained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post labelled with the top topic of the pretrained topic model."""
    posts = inputs.post_texts(spark, tables_dir)
    return inputs.pretrained(posts, domains.CLASSIFICATION, "topic").select("id", "topic")


def emotion_classify_pretrained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post labelled with the top emotion of the pretrained emotion model."""
    posts = inputs.post_texts(spark, tables_dir)
    return inputs.pretrained(posts, domains.EMOTION, "emotion").select("id", "emotion")


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic the model assigns, over every distinct post record."""
    labelled = inputs.pretrained(inputs.record_texts(spark, tables_dir), domains.CLASSIFICATION, "classification_result")
    return classify.label_counts(labelled, "classification_result")


def emotion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per emotion the model assigns, over every distinct post record."""
    labelled = inputs.pretrained(inputs.record_texts(spark, tables_dir), domains.EMOTION, "emotion_result")
    return classify.label_counts(labelled, "emotion_result")


# Bounded-memory statistics ------------------------------------------------------


def hashtag_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tag occurrences and an estimate of the distinct tags."""
    return approx.distinct_tags(inputs.tag_occurrences(spark, tables_dir))


def hashtag_topk_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 tags in bounded memory."""
    return approx.approx_top_tags(inputs.tag_occurrences(spark, tables_dir), TOP_K)


# Trend and label-quality reports -----------------------------------------------


def hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every tag per UTC day of record time (not running):
    day, word, count; the series behind a trend chart."""
    tagged = hashtags.daily_tags(tables.tweet_records(spark, tables_dir))
    return tagged.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "word", "count"
    )


def classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out check of the learned classifiers, per kind and label:
    support (held-out usable labels naming it), predicted (of those rows,
    how many the classifier gave this label) and correct."""
    parts = []
    posts = inputs.labelled_posts(spark, tables_dir)
    for kind, column in inputs.LABEL_COLUMNS.items():
        model = inputs.learned_classifier(spark, tables_dir, kind)
        usable = classify.usable_labels(tables.tweet_labels(spark, tables_dir), posts, kind, column)
        held = usable.where(F.col("labeled_at") >= F.lit(HOLDOUT_FROM))
        scored = model.label(held, "predicted").select(
            classify.label_name(F.col("label"), kind).alias("truth"), "predicted"
        )
        parts.append(classify.evaluation_table(scored, kind))
    return parts[0].unionByName(parts[1])


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often annotators agree on posts labelled more than once, per
    kind: posts (labelled by at least two usable rows) and agreeing (all
    of those rows name the same label)."""
    labels = tables.tweet_labels(spark, tables_dir)
    parts = []
    for kind, column in ((domains.CLASSIFICATION, "topic"), (domains.EMOTION, "emotion")):
        parts.append(classify.agreement(labels, kind, column))
    return parts[0].unionByName(parts[1])


def ingest_lag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of receipt: lines, messages, posts, posts found on the
    posts topic and the receipt-to-topic delay."""
    return ingest.ingest_lag(tables.feed_lines(spark, tables_dir), tables.tweet_records(spark, tables_dir))
