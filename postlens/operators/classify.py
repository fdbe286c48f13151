"""Post classification: topic (10 labels) and emotion (7 labels).

Two routes label a post's text:

* A classifier learned on the cluster from hand labels (Spark ML:
  tokenizer, word counts, naive Bayes on the words present). Training
  is one distributed pass over the labelled posts and scoring is a narrow
  JVM-side transform, with no Python in the loop.
* A pretrained model run through Arrow-batched inference
  (``predict_batch_udf``): each Python worker loads the model once from a
  loader function and labels whole batches of texts.

Both return one of the fixed domain labels, spelled as in the domain.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import domains
from postlens.functions import hashtags as H
from postlens.functions import posts as P
from postlens.operators.boards import domain_frame

log = logging.getLogger(__name__)

# Most words that the learned classifier knows, the commonest of the labelled posts.
MOST_WORDS = 1 << 17
# Mentions, hashtags and links carry no topic or emotion of their own.
NOISE_TOKENS = r"(^|\s)[@#]\S*|https?://\S*"
# Words of any script.
WORDS = r"[\p{L}\p{M}']+"


def _posts(record_table: DataFrame) -> DataFrame:
    """Every record of a post: id, text, neither of them null."""
    post = P.parse_post(F.col("value"))
    return record_table.select(post["id"].alias("id"), post["text"].alias("text")).where(
        F.col("id").isNotNull() & F.col("text").isNotNull()
    )


def post_texts_by_id(record_table: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per post id with non-null text: id, text; with ``ids`` only those.

    Repeated records and re-sent posts give one post. The text of a post
    id is the same in every record of it; ``min`` picks one deterministically.
    """
    posts = _posts(record_table)
    if ids is not None:
        posts = posts.join(ids, "id", "left_semi")
    return posts.groupBy("id").agg(F.min("text").alias("text"))


def label_posts(record_table: DataFrame, classifier: LearnedClassifier, output_col: str) -> DataFrame:
    """One row per post id with non-null text: id, ``output_col``.

    Records are labelled as they are read and then reduced to one row for
    each id, so that labels cross the shuffle and texts don't.
    """
    return classifier.label(_posts(record_table), output_col).groupBy("id").agg(F.min(output_col).alias(output_col))


def label_index(raw: Column, kind: str) -> Column:
    """Domain position of a hand label, trimmed and compared without case;
    null when it names no domain label."""
    lowered = F.array(*[F.lit(x.lower()) for x in domains.LABEL_DOMAINS[kind]])
    pos = F.array_position(lowered, F.lower(F.trim(raw)))
    return F.when(pos > 0, pos - 1)


def label_name(index: Column, kind: str) -> Column:
    """The domain label at a position."""
    labels = F.array(*[F.lit(x) for x in domains.LABEL_DOMAINS[kind]])
    return F.element_at(labels, index.cast("int") + 1)


def usable_labels(hand_labels: DataFrame, posts: DataFrame, kind: str, column: str) -> DataFrame:
    """Hand labels that name a domain label for a known post: id,
    labeled_at, label (domain position as double), text. Rows landed
    twice count once."""
    named = hand_labels.select("id", "labeled_at", label_index(F.col(column), kind).alias("label")).distinct()
    return named.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double")).join(posts, "id")


def text_pipeline() -> Pipeline:
    """Features and model of the learned classifier, reading column ``text``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=WORDS, gaps=False),
            CountVectorizer(inputCol="words", outputCol="features", vocabSize=MOST_WORDS, binary=True),
            NaiveBayes(),
        ]
    )


def _clean(df: DataFrame) -> DataFrame:
    return df.withColumn("clean_text", F.regexp_replace(F.lower(F.col("text")), NOISE_TOKENS, " "))


class LearnedClassifier:
    """A text classifier trained from hand labels for one label kind."""

    def __init__(self, kind: str, model: PipelineModel | None, known: tuple[float, ...] = (0.0,)):
        self.kind = kind
        self.model = model
        # Domain positions of the labels that were learned; the model numbers them from 0.
        self.known = known

    @classmethod
    def fit(cls, training: DataFrame, kind: str) -> LearnedClassifier:
        """Train on usable labels: text, label (position in the domain)."""
        training = _clean(training.select("text", "label")).persist()
        try:
            known = tuple(sorted(row.label for row in training.select("label").distinct().collect()))
            if not known:
                log.warning("no usable %s labels to learn from; every post gets the first label", kind)
                return cls(kind, None)
            number = F.array_position(F.array(*map(F.lit, known)), F.col("label")) - 1
            return cls(kind, text_pipeline().fit(training.withColumn("label", number.cast("double"))), known)
        finally:
            training.unpersist()

    def label(self, texts: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the predicted label; other columns kept."""
        if self.model is None:
            return texts.withColumn(output_col, label_name(F.lit(self.known[0]), self.kind))
        scored = self.model.transform(_clean(texts))
        keep = [c for c in texts.columns]
        position = F.element_at(F.array(*map(F.lit, self.known)), F.col("prediction").cast("int") + 1)
        return scored.select(*keep, label_name(position, self.kind).alias(output_col))


def tag_labels(record_table: DataFrame, classifier: LearnedClassifier) -> DataFrame:
    """Per tag, the posts that carry it in any of their records, and how many
    of them have each label: word, posts, one column for each domain label.

    A post's label is that of ``label_posts``. Records are first reduced to
    one row for each post, with its label and its set of tags.
    """
    labelled = classifier.label(_posts(record_table), "label").select("id", "label", H.tags(F.col("text")).alias("tags"))
    posts = labelled.groupBy("id").agg(
        F.min("label").alias("label"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags")
    )
    carried = posts.select("label", F.explode("tags").alias("word"))
    counts = [F.count_if(F.col("label") == label).alias(label) for label in domains.LABEL_DOMAINS[classifier.kind]]
    return carried.groupBy("word").agg(F.count(F.lit(1)).alias("posts"), *counts)


def label_counts(labelled: DataFrame, label_col: str) -> DataFrame:
    """Number of rows per label: label_col, count, largest first."""
    return labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col(label_col)
    )


def label_distribution(labelled: DataFrame, kind: str, label_col: str) -> DataFrame:
    """Rows per label of the fixed domain: position, label, count (0 when
    no row has the label); always one row per domain label."""
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    domain = domain_frame(labelled.sparkSession, kind)
    return domain.join(counts.withColumnRenamed(label_col, "label"), "label", "left").select(
        "position", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")
    )


def evaluation_table(scored: DataFrame, kind: str) -> DataFrame:
    """Per domain label of held-out rows (``truth``, ``predicted``): kind,
    position, label, support, predicted, correct."""
    support = scored.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("truth") == F.col("predicted"), F.lit(1))).alias("correct"),
    )
    predicted = scored.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    domain = domain_frame(scored.sparkSession, kind)
    zero = F.lit(0).cast("bigint")
    return (
        domain.join(support, "label", "left")
        .join(predicted, "label", "left")
        .select(
            F.lit(kind).alias("kind"),
            "position",
            "label",
            F.coalesce(F.col("support"), zero).alias("support"),
            F.coalesce(F.col("predicted"), zero).alias("predicted"),
            F.coalesce(F.col("correct"), zero).alias("correct"),
        )
    )


def agreement(hand_labels: DataFrame, kind: str, column: str) -> DataFrame:
    """Posts with at least two usable label rows and how many of them have
    a single label across those rows: kind, posts, agreeing."""
    rows = hand_labels.select("id", "annotator", "labeled_at", label_index(F.col(column), kind).alias("label"))
    per_post = (
        rows.where(F.col("label").isNotNull())
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels"))
        .where(F.col("n") >= 2)
    )
    return per_post.agg(
        F.lit(kind).alias("kind"),
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("labels") == 1, F.lit(1))).alias("agreeing"),
    )


# Pretrained models through batched inference -----------------------------------


# Words in a piece of text that a pretrained model labels, and words that
# two neighbouring pieces share. With common subword vocabularies a piece
# stays below a model's 512 tokens.
PIECE_WORDS, SHARED_WORDS = 250, 50


def text_pieces(text: str) -> list[str]:
    """A text in overlapping pieces that together hold all of its words."""
    words = text.split()
    step = PIECE_WORDS - SHARED_WORDS
    return [" ".join(words[i : i + PIECE_WORDS]) for i in range(0, max(1, len(words) - SHARED_WORDS), step)]


def label_pieces(texts, label_scores) -> list[str]:
    """One label for each text: the one with the highest score summed over its pieces.

    ``label_scores`` gives a mapping of label to score for each piece.
    """
    pieces = [text_pieces(str(t)) for t in texts]
    scores = iter(label_scores([p for own in pieces for p in own]))
    labels = []
    for own in pieces:
        total: dict[str, float] = {}
        for _ in own:
            for label, score in next(scores).items():
                total[label] = total.get(label, 0.0) + score
        labels.append(max(total, key=total.get))
    return labels


def folder_loader(model_folder: str, batch_size: int = 64):
    """A ``make_predict_fn`` for a text-classification model saved in a
    folder that every worker can read. ``transformers`` is imported on the
    worker, so the driver needs neither the library nor the weights."""

    def make_predict_fn():
        import numpy as np
        from transformers import pipeline

        model = pipeline("text-classification", model=model_folder, top_k=None)

        def label_scores(pieces):
            return [{x["label"]: x["score"] for x in found} for found in model(pieces, batch_size=batch_size)]

        return lambda texts: np.array(label_pieces(texts, label_scores), dtype=object)

    return make_predict_fn


def classify_batched(df: DataFrame, make_predict_fn, output_col: str, batch_size: int = 64,
                     text_col: str = "text") -> DataFrame:
    """Label ``text_col`` with a model loaded once per Python worker and run
    on Arrow batches of ``batch_size`` texts. Rows with null text are left
    out, since there is nothing to label."""
    from pyspark.ml.functions import predict_batch_udf

    predict = predict_batch_udf(make_predict_fn, return_type=T.StringType(), batch_size=batch_size)
    return df.where(F.col(text_col).isNotNull()).withColumn(output_col, predict(F.col(text_col)))
