"""Score texts for toxicity after reading disguised words back.

The words of a text are restored by a noisy-channel model first. A logistic model over words and
word beginnings, fitted on labelled documents, then scores what the text says.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.deobfuscation import Restorer, character_model
from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, type_of
from tickframe.sources.interim import stored

#: Labelled documents of each class that the model is fitted on, drawn by a hash of their ids.
ROWS_PER_CLASS = 4000
#: Words and word beginnings that the model weighs, those that tell the classes apart best.
FEATURES = 1000
BEGINNINGS = (4, 5, 6)
SURE_LOG_ODDS = 1.0
#: Words that a task remembers, which bounds its memory.
WORDS_KEPT = 250_000


def features_of(word: str) -> list[str]:
    """A word and its beginnings; the sign after it keeps whole words apart from beginnings."""
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def features_in(text: str, restorer: Restorer, known: dict[str, tuple[str, ...]], among: dict[str, float] | None = None) -> set[str]:
    """The distinct features of a text, or those ``among`` them that the model weighs.

    ``known`` remembers the features of words seen before.
    """
    def features(words: Iterable[str]) -> tuple[str, ...]:
        return tuple(f for w in words for f in features_of(w) if among is None or f in among)

    text, found = text.lower(), set()
    if len(known) > WORDS_KEPT:
        known.clear()
    for word in set(text.split()):
        held = known.get(word)
        if held is None:
            held = known[word] = features(restorer.restore(word))
        if held:
            found.update(held)
    found.update(features(restorer.spaced_words(text)))
    return found


class ToxicityModel:
    """Weights of features and the score without any."""

    def __init__(self, costs: np.ndarray, weights: dict[str, float], bias: float):
        self.costs, self.weights, self.bias = costs, weights, bias


def sample_labelled(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """Texts of up to ``rows_per_class`` documents of each class, as ``row``, ``toxic`` and ``text``."""
    ordered = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("row"), F.col("toxic").cast("int").alias("toxic"))
    drawn = [ordered.where(F.col("toxic") == c).orderBy(F.xxhash64("row"), "row").limit(rows_per_class) for c in (0, 1)]
    picks = F.broadcast(drawn[0].union(drawn[1]))
    return docs.join(picks, F.col("doc_id") == F.col("row")).select("row", "toxic", "text")


def fit_weights(rows: list[list[int]], toxic: np.ndarray, features: int, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression with a small quadratic penalty, by accelerated gradient steps.

    Both classes weigh the same in sum, however rare one is.
    """
    x = np.zeros((len(rows), features + 1), np.float32)
    x[:, features] = 1
    for at, held in enumerate(rows):
        x[at, held] = 1
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1)).astype(np.float32)
    # The loss curves by at most a quarter of the largest squared norm of a row.
    rate = 4 / float(x.sum(1).max())
    w = ahead = np.zeros(features + 1, np.float32)
    penalty = np.full(features + 1, 1e-5, np.float32)
    penalty[features] = 0
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        moved = ahead - rate * (x.T @ ((p - toxic) * share) + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    return w[:features], float(w[features])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit the model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    The character model counts all texts; the classifier reads a bounded sample of labelled ones.
    Where a class has no labels, every text gets the other's score, and 0 without any labels.
    """
    costs = character_model(docs)
    sample = sample_labelled(docs, labels, rows_per_class)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(costs), {}
        for batch in slices(batches):
            found = [sorted(features_in(text or "", restorer, known)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             names=["row", "toxic", "features"])

    rows = stored(sample.mapInArrow(extract, f"row {type_of(sample, 'row')}, toxic int, features array<string>"))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return ToxicityModel(costs, {}, 30.0 if size.get(1) else -30.0)
    each = rows.select("row", "toxic", F.explode("features").alias("feature"))
    counts = each.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    # The log odds ratio less twice its standard error: what a feature surely tells.
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    sure = F.log(bad / (size[1] + 1)) - F.log(good / (size[0] + 1)) - 2 * F.sqrt(1 / bad + 1 / good)
    chosen = [r["feature"] for r in counts.where(sure > SURE_LOG_ODDS).orderBy(F.desc("bad"), "feature").limit(FEATURES).collect()]
    place = {f: i for i, f in enumerate(chosen)}
    held = rows.select("toxic", F.array_intersect("features", F.lit(chosen) if chosen else F.array().cast("array<string>")).alias("held")).collect()
    weights, bias = fit_weights([[place[f] for f in r["held"]] for r in held], np.array([r["toxic"] for r in held], np.float32), len(chosen))
    return ToxicityModel(costs, dict(zip(chosen, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text, empty ones too."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known, weights = Restorer(model.costs), {}, model.weights
        for batch in slices(batches):
            sums = []
            for text in batch.column("text").to_pylist():
                sums.append(model.bias + sum(map(weights.__getitem__, features_in(text.decode(), restorer, known, weights))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))],
                                             names=["doc_id", "score"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(score, f"doc_id {type_of(docs, 'doc_id')}, score double")


def is_held_out(doc_id: str) -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels no model reads."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fifth of them that is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~is_held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
