"""Toxicity scores from a classifier that identity terms cannot sway.

A logistic regression over the words and word beginnings of a text is trained on labelled
documents; beginnings let it know an insult in forms it has not met.
Classifiers like it learn to distrust mere mentions of groups that are often insulted. So
each identity term in a labelled text is swapped for others of its kind, and the change of
the score is penalised, which pulls the weights of such terms together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Terms that may replace each other in a sentence without making it more or less toxic.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("woman", "man"), ("women", "men"), ("female", "male"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled"), ("old", "young"),
)
_TERMS = {term for kind in IDENTITY_TERMS for term in kind}
#: Most labelled documents to train on, and the fewest of them that must hold a word for it to count.
TRAINING_DOCUMENTS = 12_000
MIN_DOCUMENTS = 5
#: Words are used if the labels of texts with and without them differ by so many standard errors.
MIN_EVIDENCE = 3.0
#: Length of a word's beginning that counts as a feature of its own.
STEM = 4
#: Strength of the pull to zero and of the penalty on score changes under swaps.
RIDGE = 3e-4
SWAP_PENALTY = 1.0
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|/\\-_~`«»“”‘’…¿¡"


def distinct_words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text without signs at their edges."""
    words = {word.strip(_EDGES) for word in set((text or "").lower().split())}
    words.discard("")
    return words


def with_beginnings(words: set[str]) -> set[str]:
    """The words, and ``abcd-`` for those starting so.

    Identity terms have no such beginnings, so that swapping one changes one feature.
    """
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM and word not in _TERMS}


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and an offset; a text's score is the logistic function of their sum."""

    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        get = self.weights.get
        total = self.offset + sum(get(word, 0.0) for word in with_beginnings(distinct_words(text)))
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -30.0, 30.0))))


def train(documents: Iterable[set[str]], labels: list[int], ridge: float = RIDGE, swap_penalty: float = SWAP_PENALTY,
          min_documents: int = MIN_DOCUMENTS, steps: int = 300) -> ToxicityModel:
    """Fits the model to the distinct words of each document by accelerated gradient descent; the loss is convex.

    Loss: mean logistic loss + ridge + ``swap_penalty`` times the mean squared change of
    the score when an identity term is replaced by each other term of its kind. A term that no
    document holds has weight 0, so swaps with it pull the others of its kind to 0. Without
    documents, or with one label only, the model gives the same score to every text.
    Documents are read once and held as word numbers only.
    """
    number: dict[str, int] = {}
    found = [np.fromiter((number.setdefault(word, len(number)) for word in with_beginnings(words)), np.int32) for words in documents]
    rows = np.repeat(np.arange(len(found)), np.array([len(f) for f in found], np.int64))
    features = np.concatenate([np.empty(0, np.int32), *found])
    y = np.asarray(labels, float)
    counts = np.bincount(features, minlength=len(number))
    toxic = np.bincount(features, y[rows], len(number))
    share = (y.sum() + 0.5) / (len(y) + 1)
    telling = (counts >= min_documents) & (np.abs(toxic - counts * share) >= MIN_EVIDENCE * np.sqrt(counts * share * (1 - share)))
    index = {word: i for i, word in enumerate(sorted(w for w, i in number.items() if w in _TERMS or telling[i]))}
    if not index or len(set(labels)) < 2:
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    n = len(index)
    place = np.full(len(number), n)
    place[[number[word] for word in index]] = np.arange(n)
    columns = place[features]
    rows, columns = rows[columns < n], columns[columns < n]
    order = np.lexsort((columns, rows))  # sums in one order, whatever order sets have
    rows, columns = rows[order], columns[order]
    # place n stands for terms that no document holds
    swaps = [(index[a], index.get(b, n), counts[number[a]]) for kind in IDENTITY_TERMS for a in kind for b in kind if a != b and a in index]
    a, b, often = (np.array(x, np.int64) for x in zip(*swaps, strict=True)) if swaps else (np.empty(0, np.int64),) * 3
    often = often / max(1, often.sum())
    scale = 1.0 / np.sqrt(np.bincount(columns, minlength=n) / len(y) + 0.01)  # common words move slowly
    weight, offset, momentum, offset_momentum = np.zeros(n), np.log(share / (1 - share)), np.zeros(n), 0.0

    def swap_slope(w: np.ndarray) -> np.ndarray:
        weights = np.append(w * scale, 0.0)
        change = 2 * swap_penalty * often * (weights[a] - weights[b])
        return scale * (np.bincount(a, change, n + 1) - np.bincount(b, change, n + 1))[:n]

    # the largest curvature of the loss, by power iteration, bounds the step
    w, o, curve = np.ones(n) / np.sqrt(n + 1), 1 / np.sqrt(n + 1), 1.0
    for _ in range(30):
        pull = 0.25 * (np.bincount(rows, (w * scale)[columns], len(y)) + o) / len(y)
        w, o = scale * np.bincount(columns, pull[rows], n) + swap_slope(w) + 2 * ridge * w, pull.sum()
        curve = np.sqrt((w ** 2).sum() + o ** 2)
        w, o = w / curve, o / curve
    rate = 0.9 / curve
    for step in range(steps):
        ahead = step / (step + 3)
        w, o = weight + ahead * momentum, offset + ahead * offset_momentum
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(rows, (w * scale)[columns], len(y)) + o, -30, 30))) - y
        slope = scale * np.bincount(columns, miss[rows], n) / len(y) + swap_slope(w) + 2 * ridge * w
        new, new_offset = w - rate * slope, o - rate * miss.mean()
        momentum, offset_momentum, weight, offset = new - weight, new_offset - offset, new, new_offset
    return ToxicityModel({word: float((weight * scale)[i]) for word, i in index.items() if abs((weight * scale)[i]) > 1e-3}, float(offset))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth by the checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Trains on at most ``most`` labelled documents, drawn by a hash of their keys.

    Held-out documents and rows without a label or key are never used. The drawn labels,
    ``most`` rows at most, are broadcast to find their texts, whose distinct words reach the
    Spark driver.
    """
    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([sorted(distinct_words(value.as_py())) for value in batch.column(0)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([words, batch.column(1)], ["words", "y"])

    chosen = (labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
              .where(F.col("k").isNotNull() & F.col("y").isin(0, 1) & ~held_out(F.col("k")))
              .orderBy(F.xxhash64("k"), "k", "y").limit(most))
    found = (documents.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(chosen), "k").select("text", "y")
             .mapInArrow(words_of, "words array<string>, y int").toArrow())
    return train((set(words.as_py()) for words in found.column(0)), found.column(1).to_pylist())


def scored(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """All rows and columns of ``documents`` plus the score of each text, in one pass without a shuffle.

    Null and empty texts get the score of a text without known words. The model is
    broadcast; its size is bounded by the vocabulary of the training documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = pa.array([score(value.as_py()) for value in batch.column(place)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return documents.mapInArrow(score_batches, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def toxicity_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` per document; predicted is 1 from a score of 0.5."""
    narrow = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return scored(narrow, fit(documents, labels, key, text)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
