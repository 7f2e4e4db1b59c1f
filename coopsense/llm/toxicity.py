"""Severity of toxic language by cumulative-link ordinal regression.

One weight per word serves all grades: the odds of reaching grade ``k`` are the
document's score against the ``k``-th of ordered thresholds. The expected
severity is the sum of the chances of reaching each grade. Features are the
distinct words of the whole text and their beginnings, which catches inflected
forms, as far as they are in a vocabulary chosen at training.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coopsense.llm.links import written
from coopsense.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Features of a larger share of the other documents say nothing about a text's tone.
COMMON = 0.3
#: Most words whose features a worker remembers.
REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    """A word and its beginnings, each marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class SeverityModel:
    """Weight of each feature, one threshold for each grade above 0, and the chance of grade 1 from which a text is toxic."""

    weights: dict[str, float]
    thresholds: np.ndarray
    cutoff: float = 0.5
    memory: dict[str, list[str]] = field(default_factory=dict)

    def known_features(self, text: str | None) -> set[str]:
        """The features of a text that have a weight."""
        memory, found = self.memory, set()
        if len(memory) > REMEMBERED:
            memory.clear()
        for word in set(WORD.findall((text or "").lower())):
            known = memory.get(word)
            if known is None:
                known = memory[word] = [f for f in word_features(word) if f in self.weights]
            if known:
                found.update(known)
        return found

    def chances(self, text: str | None) -> np.ndarray:
        """Chance of reaching each grade."""
        return logistic(sum(self.weights[f] for f in sorted(self.known_features(text))) - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sample_words(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``(toxic, features)`` of at most ``per_label`` documents of each label, chosen by a hash of their ids.

    The ids are thinned by that hash to about twice as many first, so few rows are ranked and few texts read.
    """
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    ids = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    share = {r["toxic"]: 2 * per_label / r["count"] for r in ids.groupBy("toxic").count().collect()}
    thin = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    order = Window.partitionBy("toxic").orderBy(hashed, "doc_id")
    chosen = written(ids.where(hashed < thin * (1 << 30)).withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).drop("n"))

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f for w in set(WORD.findall((t or "").lower())) for f in word_features(w)}))

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return written(texts.select("toxic", features("text").alias("features")))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, vocabulary: int = 1000, markers: tuple[int, ...] = (8, 16),
        steps: int = 500, sparsity: float = 0.0003) -> SeverityModel | None:
    """Train on the texts of ``docs`` that ``labels(doc_id, toxic)`` calls 0 or 1; None without both labels.

    The sample is bounded by ``2 * per_label`` documents and ``vocabulary``
    features: those whose share of toxic documents exceeds their share of others
    most. Toxic documents are graded by how many marker features they have,
    ten times as common in toxic documents: grade 1, and one more from each number
    in ``markers`` on.
    """
    ship_package(docs.sparkSession)
    sample = sample_words(docs, labels, per_label)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = lambda label: F.count_if(F.col("toxic") == label) / sizes[label]
    counts = sample.select("toxic", F.explode("features").alias("word")).groupBy("word").agg(share(1).alias("toxic"), share(0).alias("other"), F.count("*").alias("n"))
    chosen = counts.where(f"n >= 5 and toxic > other and other < {COMMON}").orderBy(F.desc(F.col("toxic") - F.col("other")), "word").limit(vocabulary).toPandas()
    if chosen.empty:
        return None
    known = F.array(*map(F.lit, chosen["word"]))
    rows = sample.select("toxic", F.array_intersect("features", known).alias("words")).toPandas()
    at = {w: i for i, w in enumerate(chosen["word"])}
    x = np.zeros((len(rows), len(at)), np.float32)
    for i, found in enumerate(rows["words"]):
        x[i, [at[w] for w in found]] = 1
    marker = (chosen["toxic"] > 10 * (chosen["other"] + 1 / sizes[0])).to_numpy()
    toxic = rows["toxic"].to_numpy()
    grades = toxic * (1 + np.searchsorted(markers, x[:, marker].sum(axis=1), "right"))
    weights, thresholds = regress(x, grades, len(markers) + 1, steps, sparsity)
    cutoff = calibrated(logistic(x @ weights - thresholds[0]), toxic, logistic(-thresholds[0]))
    return SeverityModel({w: float(weights[i]) for w, i in at.items() if weights[i]}, thresholds, cutoff)


def calibrated(chances: np.ndarray, toxic: np.ndarray, least: float, precision: float = 0.99) -> float:
    """The lowest chance, at most 0.5 and above that of an empty text, from which on ``precision`` of the sample is toxic."""
    order = np.argsort(-chances, kind="stable")
    exact = np.cumsum(toxic[order]) >= precision * np.arange(1, len(order) + 1)
    usable = chances[order][exact & (chances[order] > least + 0.02)]
    return float(min(0.5, usable[-1])) if len(usable) else 0.5


def regress(x: np.ndarray, grades: np.ndarray, levels: int, steps: int, sparsity: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by proximal gradient steps with momentum; small weights become 0.

    Weights are never negative, so a text without hostile words is never severe,
    however short. The likelihood of grade g is the difference of its two neighbouring chances.
    """
    weights, thresholds = np.zeros(x.shape[1]), np.arange(levels) + 1.0
    before, rate = weights.copy(), 1 / (np.linalg.norm(x, 2) ** 2 / len(x) + levels)
    rows = np.arange(len(x))
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - before)
        chance = logistic((x @ ahead.astype(np.float32))[:, None] - thresholds)
        edges = np.concatenate([np.ones((len(x), 1)), chance, np.zeros((len(x), 1))], axis=1)
        slope = edges * (1 - edges)
        likely = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        pull = 1 / len(x) / likely
        by_edge = np.zeros_like(edges)
        by_edge[rows, grades], by_edge[rows, grades + 1] = slope[rows, grades] * pull, -slope[rows, grades + 1] * pull
        moved = ahead + rate * (by_edge.sum(axis=1).astype(np.float32) @ x)
        before, weights = weights, np.maximum(moved - rate * sparsity, 0)
        thresholds = np.maximum.accumulate(thresholds - rate * by_edge[:, 1:-1].sum(axis=0) + np.arange(levels) * 1e-6)
    return weights, thresholds


def severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``doc_id, severity, toxic`` of every row: the expected grade, and whether the chance of a grade above 0 reaches the model's cutoff.

    A null text, and one without a known word, gets the severity of an empty text;
    without a model all is 0 and false.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([shared.value.chances(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": chances.sum(axis=1), "toxic": chances[:, 0] >= shared.value.cutoff})

    return docs.select("doc_id", grade("text").alias("found")).select("doc_id", "found.*")
