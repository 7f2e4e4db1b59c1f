"""Language identification with a byte convolutional network.

The network reads windows of ``WINDOW`` bytes: filters of two, three and four
bytes slide over byte embeddings, each filter keeps its largest response, and a
softmax over the languages follows. It is trained in numpy on the driver from a
bounded sample of labelled windows and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coopsense.session import ship_package

WINDOW, DEPTH, WIDTHS, FILTERS = 256, 8, (2, 3, 4), 8
TAPS = max(WIDTHS)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Trained weights, and per pair of bytes the summed response of every filter's first and last two taps."""

    languages: list[str]
    first: np.ndarray  # 65536 x filters
    last: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    offset: np.ndarray

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of each filter within each window of bytes. Places come first in memory, which makes the maximum cheap."""
        x = windows.T.astype(np.intp)
        pairs, size = x[:-1] * 256 + x[1:], windows.shape[1] - TAPS + 1
        total = self.first.take(pairs[:size], axis=0, mode="clip")
        total += self.last.take(pairs[2:], axis=0, mode="clip")
        return np.maximum(total.reshape(size, -1).max(axis=0).reshape(len(windows), -1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        x = np.concatenate([self.features(windows[i:i + 16]) for i in range(0, len(windows), 16)]) @ self.head + self.offset
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def mean_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean of each text's windows, whatever its length."""
        result = np.zeros((len(texts), len(self.languages)))
        batch, owner = [], []
        for i, text in enumerate(texts):
            for w in text_windows(text):
                batch.append(w)
                owner.append(np.full(len(w), i))
            if sum(map(len, owner)) >= 4096 or i == len(texts) - 1:
                np.add.at(result, np.concatenate(owner), self.probabilities(np.concatenate(batch)))
                batch, owner = [], []
        return result / result.sum(axis=1, keepdims=True)


def text_windows(text: bytes, most: int = 4096) -> Iterator[np.ndarray]:
    """Consecutive windows over the whole text; the last one ends with it, and a short text is padded with blanks."""
    if len(text) < WINDOW:
        text = text.ljust(WINDOW)
    raw, whole = np.frombuffer(text, np.uint8), len(text) // WINDOW
    for i in range(0, whole, most):
        yield raw[i * WINDOW:min(whole, i + most) * WINDOW].reshape(-1, WINDOW)
    if len(text) % WINDOW:
        yield raw[-WINDOW:][None]


def training_windows(docs: DataFrame, per_language: int, languages: int) -> pd.DataFrame:
    """At most ``per_language`` windows ``(lang, piece)`` of each of the most frequent ``languages``.

    Pieces start anywhere in a text, and every fourth is cut short so that brief
    texts are learned too. Documents are chosen by a hash, so reruns agree.
    """
    h = F.xxhash64("doc_id", "text")
    start = F.pmod(h, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    size = F.when(F.pmod(F.shiftright(h, 8), F.lit(4)) == 0, F.pmod(F.shiftright(h, 16), F.lit(60)) + 4).otherwise(WINDOW).cast("int")
    usable = docs.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    pieces = usable.select("lang", h.alias("h"), F.substring("text", start, size).alias("piece"))
    chosen = pieces.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "piece"))).where(F.col("n") <= per_language)
    return chosen.orderBy("n", "lang").limit(per_language * languages).select("lang", "piece").toPandas()


def train(sample: pd.DataFrame, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy; the gradient of a maximum goes to the place that gave it."""
    rng = np.random.default_rng(seed)
    languages = sorted(sample["lang"].unique())
    x = np.concatenate([next(text_windows(t.encode()[:WINDOW])) for t in sample["piece"]])
    y = np.searchsorted(languages, sample["lang"])
    columns = len(WIDTHS) * FILTERS
    reach = np.concatenate([np.arange(TAPS)[:, None] < np.full(FILTERS, w) for w in WIDTHS], axis=1)[:, None, :]
    weights = {
        "embedding": rng.normal(0, 0.5, (256, DEPTH)), "filters": rng.normal(0, 0.3, (TAPS, DEPTH, columns)) * reach,
        "bias": np.zeros(columns), "head": rng.normal(0, 0.1, (columns, len(languages))), "offset": np.zeros(len(languages))}
    (mean, square), step = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2)), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(order), batch):
            rows = x[order[i:i + batch]]
            e, f = weights["embedding"], weights["filters"]
            responses = np.einsum("bd,tdf->tbf", e, f)
            size = WINDOW - TAPS + 1
            total = sum(responses[t].take(rows[:, t:t + size], axis=0) for t in range(TAPS))
            place = total.argmax(axis=1)
            top = np.take_along_axis(total, place[:, None], axis=1)[:, 0] + weights["bias"]
            seen = np.maximum(top, 0)
            p = seen @ weights["head"] + weights["offset"]
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[order[i:i + batch]]] -= 1
            p /= len(rows)
            back = (p @ weights["head"].T) * (top > 0)
            by_byte = np.zeros_like(responses)
            for t in range(TAPS):
                np.add.at(by_byte[t], (np.take_along_axis(rows, place + t, axis=1), np.arange(columns)), back)
            slopes = {"embedding": np.einsum("tbf,tdf->bd", by_byte, f), "filters": np.einsum("bd,tbf->tdf", e, by_byte) * reach,
                      "bias": back.sum(axis=0), "head": seen.T @ p, "offset": p.sum(axis=0)}
            step += 1
            for k, g in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    responses = np.einsum("bd,tdf->tbf", weights["embedding"], weights["filters"])
    paired = lambda a, b: (responses[a][:, None] + responses[b][None]).reshape(65536, -1)
    return ByteNetwork(languages, *(v.astype(np.float32) for v in (paired(0, 1), paired(2, 3), weights["bias"], weights["head"], weights["offset"])))


def fit(labelled: DataFrame, per_language: int = 1000, languages: int = 32) -> ByteNetwork | None:
    """Train on ``labelled(doc_id, text, lang)``; None if no row has a language and a letter.

    The sample is bounded by ``per_language * languages`` windows of 256 bytes.
    """
    sample = training_windows(labelled, per_language, languages)
    return train(sample) if len(sample) else None


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, from ``text`` alone.

    A null text, one without a letter, and every text when nothing was learned
    get ``und`` with score 0.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = texts.notna().to_numpy()
        result = pd.DataFrame({"lang_pred": np.full(len(texts), UNKNOWN, object), "score": 0.0})
        if known.any():
            mean = shared.value.mean_probabilities([t.encode() for t in texts[known]])
            result.loc[known, "lang_pred"] = np.array(shared.value.languages, object)[mean.argmax(axis=1)]
            result.loc[known, "score"] = mean.max(axis=1)
        return result

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select(*own, predict(lettered).alias("_found")).select(*own, "_found.*")
