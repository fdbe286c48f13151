"""Toxic documents, and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences, each sentence
has a probability of being toxic, and the document is toxic if any of them
is (noisy-or). Only documents are labelled; the weights of words that
explain these labels best also tell which sentences offend.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import packed, unpacked

#: Labelled documents to learn from: so many toxic ones and twice as many others, drawn by
#: the hash of their key, each of at most so many characters. This bounds what is learned from.
EXAMPLES = 4000
EXAMPLE_CHARS = 20_000

#: Words in a sentence at most; longer ones are cut.
SENTENCE_WORDS = 40

#: Weights that features are hashed to, and the lengths of the word beginnings that are
#: features beside the word, so that other endings of a known word count.
WEIGHTS = 1 << 18
BEGINNINGS = (4, 5, 6)

#: Passes over the examples, their step, and the pull of all weights towards 0.
PASSES, STEP, DECAY = 150, 0.1, 1e-4

#: From this probability on a sentence offends.
OFFENDS = 0.5

#: Words whose weight a worker remembers.
REMEMBERED = 1 << 20

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")

SPANS = "array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Model:
    """Weights of hashed features, and the logit of a sentence without any."""

    weights: np.ndarray
    base: float


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each sentence; the end is exclusive."""
    for sentence in _SENTENCE.finditer(text):
        words = [(m.start(), m.end(), m[0].lower()) for m in _WORD.finditer(text, *sentence.span())]
        for i in range(0, len(words), SENTENCE_WORDS):
            part = words[i : i + SENTENCE_WORDS]
            yield part[0][0], part[-1][1], [word for _, _, word in part]


def features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings, those it is too short for being itself."""
    return [zlib.crc32(b"=" + word.encode()) % WEIGHTS] + [zlib.crc32(word[:n].encode()) % WEIGHTS for n in BEGINNINGS]


def learn(texts: list[str], toxic: list[int], weight_of_others: float = 1.0) -> Model:
    """Fit the noisy-or of sentence probabilities to the labels of whole texts."""
    known: dict[str, int] = {}
    tokens, sentence_starts, text_starts, labels = [], [], [], []
    for text, label in zip(texts, toxic):
        parts = [words for _, _, words in sentences(text)]
        if not parts:
            continue
        text_starts.append(len(sentence_starts))
        labels.append(label)
        for words in parts:
            sentence_starts.append(len(tokens))
            tokens.extend(known.setdefault(word, len(known)) for word in words)
    if len(set(labels)) < 2:
        # One kind of example says nothing about the other: all texts are like those seen.
        return Model(np.zeros(WEIGHTS, np.float32), 30.0 if labels and labels[0] else -30.0)
    token, first_token, first_sentence = (np.array(a, np.int32) for a in (tokens, sentence_starts, text_starts))
    word_features = np.array([features(word) for word in known], np.int32)
    words_in = np.diff(np.append(first_token, len(token)))
    sentences_in = np.diff(np.append(first_sentence, len(first_token)))
    label = np.array(labels, float)
    importance = np.where(label == 1, 1.0, weight_of_others)
    importance /= importance.sum()

    parameters = np.zeros(WEIGHTS + 1)
    parameters[-1] = -np.log(2 * sentences_in.mean())
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, PASSES + 1):
        word_weight = parameters[word_features].sum(axis=1)
        logit = np.add.reduceat(word_weight[token], first_token) + parameters[-1]
        none_toxic = -np.add.reduceat(np.logaddexp(0, logit), first_sentence)
        # A sentence's share in the slope of the log-likelihood of its text's label.
        odds_left = np.exp(none_toxic) / np.maximum(-np.expm1(none_toxic), 1e-12)
        slope = np.repeat(importance * np.where(label == 1, -odds_left, 1.0), sentences_in) / (1 + np.exp(-np.clip(logit, -30, 30)))
        by_word = np.bincount(token, np.repeat(slope, words_in), len(known))
        gradient = np.bincount(word_features.ravel(), np.repeat(by_word, word_features.shape[1]), WEIGHTS + 1)
        gradient[-1] = slope.sum()
        gradient[:-1] += DECAY * parameters[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        parameters -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(parameters[:-1].astype(np.float32), float(parameters[-1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        examples: int = EXAMPLES) -> Model:
    """Learn from labelled documents.

    ``labels`` holds ``key`` and ``label`` (1: toxic, 0: not). Rows with a
    null in either, keys without a document and null texts are left out.
    The examples are drawn from the labels, which are narrow, and only they
    reach the one task that learns.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key IS NOT NULL AND label IN (0, 1)")
    drawn = known.distinct().withColumn("draw", F.xxhash64("key"))
    toxic, others = (drawn.where(F.col("label") == value).orderBy("draw", "key").limit(n) for value, n in ((1, examples), (0, 2 * examples)))
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    # Toxic documents are drawn more often than they occur; the others make up for it by weight.
    most, least = max(counts.get(0, 0), 1), max(counts.get(1, 0), 1)
    weight = (most / min(most, 2 * examples)) / (least / min(least, examples))
    short = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= EXAMPLE_CHARS)
    sample = short.join(F.broadcast(toxic.union(others).select("key", "label")), "key").repartition(1).sortWithinPartitions("key", "label", "text")

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(t, y) for batch in batches for t, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist())]
        model = learn([t for t, _ in rows], [y for _, y in rows], weight)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "base": [model.base]})

    found = sample.select("text", "label").mapInArrow(learned, "weights binary, base double").first()
    # Spark plans no task for a table that it knows to be empty.
    return learn([], []) if found is None else Model(np.frombuffer(found.weights, np.float32), found.base)


class Scorer:
    """Scores texts with a model, remembering the weights of words."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        found = float(self.model.weights[features(word)].sum())
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[word] = found
        return found

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and its offending sentences."""
        none_toxic, spans, known = 0.0, [], self.known
        for start, end, words in sentences(text or ""):
            logit = self.model.base
            for word in words:
                weight = known.get(word)
                logit += self._weight(word) if weight is None else weight
            odds = math.exp(min(logit, 30.0))
            none_toxic -= math.log1p(odds)
            if odds >= OFFENDS / (1 - OFFENDS):
                spans.append({"start": start, "end": end, "score": odds / (1 + odds)})
        return -math.expm1(none_toxic), spans


def assess(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending`` to each document.

    ``offending`` lists the sentences that are toxic by themselves, with
    start, end (exclusive, in code points) and score. A null or empty text,
    or one without a word, has a toxicity of 0. Columns of ``docs`` with
    these names are replaced.
    """
    kind = pa.struct([("toxicity", pa.float64()), ("offending", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

    @F.arrow_udf(f"toxicity double, offending {SPANS}")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in texts:
            found = (scorer.score(value.as_py()) for value in batch)
            yield pa.array([{"toxicity": score, "offending": spans} for score, spans in found], kind)

    found = docs.select(packed(docs), scored(F.col(text)).alias("__found"))
    return found.select(*unpacked(docs, {"toxicity": F.col("__found.toxicity"), "offending": F.col("__found.offending")}))
