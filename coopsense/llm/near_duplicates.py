"""Near-duplicate documents by MinHash bands and odd sketches.

A document is its set of distinct word shingles (A-Z lower-cased). Its MinHash
samples serve twice: five at a time they are the block keys that bring
candidates together, and folded into a parity bitmap (an odd sketch) they let
the XOR population count of two bitmaps estimate high similarities closely, so
that only pairs near the threshold are compared on their full sets.

With 32 bands of 5 samples, a pair of similarity 0.8 shares no band with
probability 3e-6. The screen lets pass what the sketches put at 0.62 or more,
over four standard deviations below the threshold of 0.8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopsense.llm import words
from coopsense.llm.links import linked_groups, narrow, written
from coopsense.session import ship_package

BANDS, ROWS, BITS = 32, 5, 512
SAMPLES = BANDS * ROWS
SCREEN = 0.62
_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_FOLD = _rng.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_KEY = _rng.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in words.chunks(texts):
        found, sizes = words.shingle_hashes(*words.word_hashes(*words.text_bytes(part), lower=True), width)
        at = 0
        for n in sizes:
            yield np.unique(found[at:at + n])
            at += n


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the ``SAMPLES`` permutations over a non-empty set."""
    x, best = (shingles >> np.uint64(32)).astype(np.uint32)[:, None], np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(best, (x[i:i + 2048] * _FACTOR + _SHIFT).min(axis=0), out=best)
    return best


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One parity bitmap per row of samples, as ``BITS / 64`` longs."""
    place = (samples * _FOLD) >> np.uint32(32 - int(math.log2(BITS)))
    rows = np.arange(len(samples))[:, None] * BITS
    parity = np.bincount((rows + place).ravel(), minlength=len(samples) * BITS) & 1
    return np.packbits(parity.astype(bool).reshape(len(samples), BITS), axis=1).view(np.int64)


def most_flipped(similarity: float) -> int:
    """The XOR population count that estimates ``similarity``; fewer bits mean more alike."""
    return int(BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / BITS)))


def lists(values: np.ndarray) -> pa.Array:
    """A list column from a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, keys, sketch)`` of each document; no keys for an empty set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums, samples = [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                sums.append([int(s.sum()), int(words.mixed(s ^ words._BASE).sum())])
                samples.append(min_samples(s) if len(s) else np.zeros(SAMPLES, np.uint32))
            if not n:
                continue
            samples = np.array(samples)
            keys = words.mixed((samples.reshape(-1, BANDS, ROWS).astype(np.uint64) * _KEY).sum(axis=2, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), lists(np.array(sums, np.uint64).view(np.int64)),
                 lists(keys.view(np.int64)), lists(odd_sketches(samples))],
                ["doc_id", "n_shingles", "set_hash", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash array<long>, keys array<long>, sketch array<long>")


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)``: the full set of each document, for the exact comparison."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in words.chunks(batch.column(1)):
                sets = list(shingle_sets(part, width))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), values], ["id", "shingles"])
                at += len(part)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collect, "id long, shingles array<long>")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` similarity, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs(doc_id, text, ...)``. ``component_id`` is the smallest doc_id of the
    group and ``kept`` marks that document. A text with fewer words than
    ``width`` counts as one shingle; a null text or one without words has none
    and links with nothing. Exact copies are one class from the start, whatever
    their number. Rows that repeat a doc_id count as one document with several
    texts. A row without a doc_id links with nothing, has no component and is kept.
    """
    ship_package(docs.sparkSession)
    signed = written(signatures(docs, width))
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = written(worded.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id")))
    chosen = signed.join(classes.withColumnRenamed("id", "doc_id"), ["set_hash", "n_shingles", "doc_id"], "left_semi").dropDuplicates(["set_hash", "n_shingles"])

    def details(ids: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "text").join(narrow(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
        return with_shingles(texts, width).dropDuplicates(["id"]).select("id", F.struct("shingles").alias("item"))

    def alike(a: str, b: str):
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        flipped = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(BITS // 64)), F.lit(0))
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (flipped <= most_flipped(percent / 100 - 0.8 + SCREEN))

    def same(a: str, b: str):
        common = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
        return 100 * common >= percent * (F.size(f"{a}.shingles") + F.size(f"{b}.shingles") - common)

    bits = [F.col("sketch")[i].alias(f"s{i}") for i in range(BITS // 64)]
    marks = chosen.select(F.col("doc_id").alias("id"), F.struct(F.col("n_shingles").alias("n"), *bits).alias("mark"))
    groups = linked_groups(chosen.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")), marks, alike, details, same)
    named = classes.join(groups, "id", "left").select("set_hash", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
