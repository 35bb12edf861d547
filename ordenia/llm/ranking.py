"""Score document quality with a Bradley-Terry model learned from pairs of a good and a bad document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, stored
from ordenia.llm.rules import text_measures

#: What a text is judged by; rates are per hundred, so that length alone hardly counts.
FEATURES = {
    "length": "ln(1 + n_words)",
    "symbols": "least(50, 100 * n_symbols / greatest(n_words, 1))",
    "capitals": "least(50, 100 * n_capitals / greatest(word_chars, 1))",
    "exclamations": "least(50, 100 * n_exclamations / greatest(n_words, 1))",
    "repeats": "100 * n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "100 * n_dup_lines / greatest(n_lines, 1)",
    "word_length": "least(30, word_chars / greatest(n_words, 1))",
}


@dataclass(frozen=True)
class Ranking:
    """Weights of the features and the score at which the good part of the documents begins."""

    weights: tuple[float, ...]
    threshold: float

    def probability(self) -> Column:
        """Chance, 0 to 1, that a document beats one at the threshold."""
        score = sum((F.expr(e) * w for e, w in zip(FEATURES.values(), self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), self.threshold - score))))


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs_each: int = 20, ridge: float = 1e-3, seed: int = 1) -> Ranking:
    """Learn weights from pairs of one good and one bad row, by logistic loss on feature differences.

    Every row of the rarer kind meets ``pairs_each`` random rows of the other.
    The threshold is the quantile of all scores that leaves as many rows below it
    as are bad. Without both kinds nothing can be learned: all weights are 0 and
    every document reaches the threshold.
    """
    n = features.shape[1]
    if good.all() or not good.any():
        return Ranking((0.0,) * n, 0.0)
    spread = features.std(axis=0)
    spread[spread == 0] = 1
    scaled = features / spread
    rng = np.random.default_rng(seed)
    good_rows, bad_rows = scaled[good], scaled[~good]
    n_pairs = pairs_each * min(len(good_rows), len(bad_rows))
    better = good_rows[np.resize(rng.permutation(len(good_rows)), n_pairs)]
    ahead = better - bad_rows[rng.permutation(np.resize(np.arange(len(bad_rows)), n_pairs))]
    weights = np.zeros(n)
    for _ in range(50):
        lost = 1 / (1 + np.exp(np.clip(ahead @ weights, -700, 700)))
        slope = ahead.T @ lost / n_pairs - ridge * weights
        curve = (ahead * (lost * (1 - lost))[:, None]).T @ ahead / n_pairs + ridge * np.eye(n)
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    scores = np.sort(scaled @ weights)
    n_bad = len(bad_rows)
    return Ranking(tuple((weights / spread).tolist()), float(scores[n_bad - 1 : n_bad + 1].mean()))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, most_labelled: int = 20_000) -> DataFrame:
    """``row``, with the columns of ``docs`` (doc_id, text and others), and its score from 0 to 1.

    The model learns from rows of ``labels`` (doc_id, quality; 1 good) for which
    ``learn`` holds, from at most ``most_labelled`` of them, picked by a hash of
    their id. Every whole text is scored, empty and null ones too, and repeated
    rows each. Null labels are left out; a document labelled both ways is bad.
    """
    known = stored(
        labels.where("doc_id is not null and quality is not null").where(learn)
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled),
        "ranking-labels",
    )
    learned = text_measures(docs.select("doc_id", "text").join(known, "doc_id"))
    sample = learned.select(*map(F.expr, FEATURES.values()), F.col("row.quality") == 1).toPandas().to_numpy(float)
    order = np.lexsort(sample.T)  # rows arrive in any order, and the pairs drawn depend on it
    model = fit_ranking(sample[order, :-1], sample[order, -1] > 0)
    return text_measures(docs).select("row", model.probability().alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents kept from learning, to measure on: a third, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = read_rows(spark, sf_dir, "labels")
    docs = read_rows(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, labels, ~held_out(F.col("doc_id")))
    return scored.select("row.doc_id", "score").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
