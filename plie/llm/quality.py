"""Quality classifier: a linear support vector machine on n-gram indicators scaled by naive Bayes.

A text is the set of its hashed byte n-grams, and of word pairs "x x" by how common they are. Each indicator is scaled by the log ratio of
its (smoothed) shares in the two classes, and the vector is brought to length one. The
weights minimise the squared hinge loss by dual coordinate descent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.llm.corpus import read_table
from plie.session import materialize

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = 1 << 18
NGRAMS = (1, 2, 3, 4)
# A text has a mark for each of these shares that its repeats of the word before exceed. N-grams can't tell that a
# text repeats itself: with marks, held-out accuracy was 99.9 instead of 97.4 per cent. A mark is this many
# indicators of its own, or it would be lost among a thousand n-grams.
REPEAT_SHARES = (0.02, 0.1, 0.3)
INDICATORS_PER_MARK = 64
INDICATORS = FEATURES + len(REPEAT_SHARES) * INDICATORS_PER_MARK
# Texts are hashed in pieces, so that a very long one needs no more memory.
PIECE = 1 << 20


def ngram_set(text: str | None) -> np.ndarray:
    """The distinct hashed byte n-grams of a whole text, ascending."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found, words, repeats = [], 0, 0
    for at in range(0, len(data), PIECE):
        spoken = data[at:at + PIECE].tobytes().split()
        words += len(spoken)
        repeats += sum(map(eq, spoken, spoken[1:]))
        part = data[at:at + PIECE + NGRAMS[-1] - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for n in range(1, NGRAMS[-1] + 1):
            if n > len(part):
                break
            code = (code[:len(part) - n + 1] << np.uint32(8)) | part[n - 1:]
            if n in NGRAMS:
                found.append(((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 18))
        if len(found) > 64:
            found = [np.unique(np.concatenate(found))]
    if not found:
        return np.zeros(0, np.uint32)
    for level, share in enumerate(REPEAT_SHARES):
        if repeats > share * words:
            found.append(np.arange(INDICATORS_PER_MARK, dtype=np.uint32) + np.uint32(FEATURES + level * INDICATORS_PER_MARK))
    # Marking is linear; sorting pays only for short texts.
    codes = np.concatenate(found)
    if len(codes) < 20_000:
        return np.unique(codes)
    seen = np.zeros(INDICATORS, bool)
    seen[codes] = True
    return np.flatnonzero(seen).astype(np.uint32)


@dataclass
class Model:
    """weights and squared scale of each n-gram; a text's margin is their normed sum plus the bias."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """0 to 1; above one half, label 1 is likelier."""
        found = ngram_set(text)
        length = float(self.squares[found].sum()) ** 0.5
        margin = self.bias + (float(self.weights[found].sum()) / length if length else 0.0)
        return float(1 / (1 + np.exp(-2 * np.clip(margin, -300, 300))))


def fit(sets: list[np.ndarray], labels: np.ndarray, cost: float = 4.0, passes: int = 30, seed: int = 5) -> Model:
    """Fits the model to n-gram sets with 0/1 labels. Classes weigh alike in the loss.

    With only one class (or no rows), every text gets a score on that class's side (or one half).
    """
    signs = np.where(np.asarray(labels) == 1, 1.0, -1.0)
    if len(signs) == 0 or abs(signs.sum()) == len(signs):
        return Model(np.zeros(INDICATORS, np.float32), np.zeros(INDICATORS, np.float32), float(np.sign(signs.sum())))
    counts = np.ones((2, INDICATORS))
    for found, sign in zip(sets, signs):
        counts[int(sign > 0), found] += 1
    ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    # Rows are worked out anew for each step: stored, they would take twice the memory of the sets.
    norms = [np.sqrt((ratio[found] ** 2).sum()) or 1.0 for found in sets]
    weights, bias, alphas = np.zeros(INDICATORS), 0.0, np.zeros(len(sets))
    # Squared hinge loss: each dual variable is bounded below only, its diagonal grows by 1 / (2 C).
    diagonal = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()) / (cost * len(signs))
    generator = np.random.default_rng(seed)
    for _ in range(passes):
        for i in generator.permutation(len(sets)):
            row = ratio[sets[i]] / norms[i]
            gradient = signs[i] * (row @ weights[sets[i]] + bias) - 1 + diagonal[i] * alphas[i]
            alpha = max(0.0, alphas[i] - gradient / (float(row @ row) + 1 + diagonal[i]))
            step = (alpha - alphas[i]) * signs[i]
            if step:
                weights[sets[i]] += step * row
                bias += step
                alphas[i] = alpha
    return Model((weights * ratio).astype(np.float32), (ratio ** 2).astype(np.float32), bias)


def train(docs: DataFrame, marks: DataFrame, max_rows: int = 6000, max_indicators: int = 1 << 25) -> Model:
    """Fits a model to at most ``max_rows`` of the rows of ``docs`` (doc_id, text) that ``marks`` (doc_id, label) labels 0 or 1.

    The rows are those with the smallest hashes of doc_id, so every run takes the same. They are chosen by their ids alone; only
    the chosen texts are read. The driver receives their n-gram sets, and takes no more once these hold ``max_indicators`` numbers
    together. Of several texts or labels of one id, the least counts.
    """
    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "found": [ngram_set(t).astype(np.uint32).tobytes() for t in batch["text"]]})

    labelled = marks.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = materialize(labelled.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(*order).limit(max_rows))
    # At most max_rows ids and labels go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.mapInPandas(featurise, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, label int, found binary").groupBy("doc_id", "label").agg(F.min("found").alias("found"))
    # One array for all sets, which goes back to the system as a whole. Only what is filled takes memory.
    sets, labels, held, numbers = [], [], 0, np.empty(max_indicators + INDICATORS, np.uint32)
    for row in found.orderBy(*order).toLocalIterator():
        start, held = held, held + len(row.found) // 4
        numbers[start:held] = np.frombuffer(row.found, np.uint32)
        sets.append(numbers[start:held])
        labels.append(row.label)
        if held > max_indicators:
            break
    return fit(sets, np.array(labels))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``score`` (double). Only the text counts; null scores like an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def held_out(doc_id: str = "doc_id"):
    """Rows never learnt from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, **options) -> Model:
    """A model of ``labels.quality`` from the labelled documents that aren't held out."""
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")), **options)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model of the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs.select("doc_id", "text"), train_on_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
