"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudo-rotations (random signs and a Hadamard transform, three times) turn
unit vectors; the nearest signed axis is the hash. Every vector is stored in one
bucket of each table, and a query probes the buckets of its next best axes too.
How many it probes is measured: a sample of the queries is compared with all
vectors, and the probes are raised until they reach the neighbours found there.
Candidates are reranked by their exact cosine, bucket by bucket, so no pair ever
leaves a task unless it is among a query's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coopsense.llm.links import narrow, written
from coopsense.session import ship_package

#: Hash tables, and the buckets that a query probes in each at least.
TABLES, PROBES = 12, 12
#: Queries that are compared with all vectors, and the share of their neighbours that the probes must reach.
SAMPLE, REACHED = 200, 0.97
#: Vectors that a bucket is meant to hold on average, and those that one task compares at most.
BUCKET_ROWS, BLOCK_ROWS = 500, 4000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, size, step = *x.shape, 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(n, size)
        step *= 2
    return x / np.sqrt(size)


def rotated(units: np.ndarray, table: int, turn: int) -> np.ndarray:
    """One pseudo-rotation of every row, padded with zeros to a power of two."""
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    x = np.zeros((len(units), size))
    x[:, :units.shape[1]] = units
    signs = np.random.default_rng([table, turn, size]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        x = hadamard(x * row)
    return x


def buckets(units: np.ndarray, table: int, second_axes: int, probes: int | None) -> np.ndarray:
    """The ``probes`` best buckets of each row in one table, best first; all for None.

    A bucket is a signed axis of the first rotation and, where ``second_axes`` is
    not 0, one of as many axes of a second rotation. The loss of an axis is how
    far its coordinate is below the best one.
    """
    def ranked(x: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([x, -x], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :most]
        value = np.take_along_axis(both, order, axis=1)
        return order, (value[:, :1] - value) ** 2

    axis, loss = ranked(rotated(units, table, 0), probes)
    if second_axes:
        other, more = ranked(rotated(units, table, 1)[:, :second_axes], probes)
        total = (loss[:, :, None] + more[:, None, :]).reshape(len(units), -1)
        order = np.argsort(total, axis=1, kind="stable")[:, :probes]
        axis = np.take_along_axis((axis[:, :, None] * 2 * second_axes + other[:, None, :]).reshape(len(units), -1), order, axis=1)
    return axis


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def probes_needed(pairs: pd.DataFrame, tables: int, second_axes: int) -> int:
    """The probes with which the share ``REACHED`` of ``pairs(query_vector, vector)`` would be found."""
    ranks = []
    for _, part in pairs.groupby(pairs["vector"].map(len)):
        q, x = unit_rows(part["query_vector"]), unit_rows(part["vector"])
        best = np.full(len(part), np.iinfo(np.int64).max)
        for t in range(tables):
            for i in range(0, len(part), 256):
                order = buckets(q[i:i + 256], t, second_axes, None)
                best[i:i + 256] = np.minimum(best[i:i + 256], (order == buckets(x[i:i + 256], t, second_axes, 1)).argmax(axis=1))
        ranks.append(best)
    return 1 + int(np.quantile(np.concatenate(ranks), REACHED, method="higher")) if ranks else 1


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_in_blocks(rows: DataFrame, blocks: list[str], keep: int) -> DataFrame:
    """``(query, id, score)``: the ``keep`` nearest of each query within each block.

    ``rows`` holds candidates and queries as ``(*blocks, id, vector, asks)``.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query": [], "id": [], "score": []})
        vectors, ids = np.stack(group["vector"]).astype(np.float64), group["id"].to_numpy()
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / np.exp2(np.floor(np.log2(largest)))  # exact, and keeps squares finite
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        units, c, found = vectors / lengths[:, None], np.flatnonzero(~asks), []
        for q in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // 256)):
            close = units[q] @ units[c].T
            last = min(len(c), keep) - 1
            least = -np.partition(-close, last, axis=1)[:, last]
            row, column = np.nonzero(close >= least[:, None] - 1e-9)  # with all that tie with the last one kept
            x, y = q[row], c[column]
            parts = [slice(i, i + 65536) for i in range(0, len(x), 65536)]
            score = np.concatenate([np.einsum("ij,ij->i", vectors[x[p]], vectors[y[p]]) for p in parts]) / (lengths[x] * lengths[y])
            order = np.lexsort((ids[y], -score, row))
            place = np.arange(len(order)) - np.searchsorted(row, row)  # rows keep their places, as they sort first
            order = order[place < keep]
            found.append(pd.DataFrame({"query": ids[x[order]], "id": ids[y[order]], "score": score[order]}))
        return pd.concat(found)

    return rows.groupBy(*blocks).applyInPandas(compare, "query long, id long, score double").distinct()


def neighbours(table: DataFrame, asks: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
               tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``asks`` selects.

    Returns ``query_id, rank, vec_id, score`` with the exact cosine as score, ties
    to the smaller id. Rows whose id or vector is null, and vectors that are zero
    or hold a null or non-finite component, take no part. Vectors meet only others
    of the same length. Whole copies of a row count once. Equal vectors are hashed
    and compared once, whatever their number. ``probes`` is the least number of
    buckets to probe in each table. A query for which the buckets hold
    fewer than ``k`` others is compared with all vectors, in blocks.
    """
    spark = table.sparkSession
    ship_package(spark)
    points = written(table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), asks.alias("asks"))
                     .where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct())
    same = Window.partitionBy("vector").orderBy("id")
    firsts = points.select("id", "vector").withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    classes = written(firsts.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("members")))
    queries = written(points.where("asks").select("vector", F.col("id").alias("query_id")).join(classes.select("vector", F.col("id").alias("query")), "vector").select("query_id", "query"))
    wanted = queries.select(F.col("query").alias("id")).distinct()

    count = classes.count()
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = 2 << max(1, (width - 1).bit_length())
    second = min(axes // 2, max(0, round(count / BUCKET_ROWS / axes / 2)))

    def hashed(rows: DataFrame, most: int) -> DataFrame:
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for size, part in batch.groupby(batch["vector"].map(len)):
                    x = unit_rows(part["vector"])
                    for t in range(tables):
                        b = buckets(x, t, second, most)
                        repeated = part.loc[part.index.repeat(b.shape[1]), ["id", "vector"]]
                        yield repeated.assign(size=size, tab=t, bucket=b.ravel())

        kind = rows.schema["vector"].dataType.simpleString()
        return rows.select("id", "vector").mapInPandas(place, f"id long, vector {kind}, size int, tab int, bucket long")

    parts = max(1, -(-count // BLOCK_ROWS))
    everyone = classes.select("id", "vector", F.size("vector").alias("size"))

    def scanned(ids: DataFrame) -> DataFrame:
        """The nearest of all vectors to each of ``ids``."""
        stored = everyone.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(parts)), "asks": F.lit(False)})
        asking = everyone.join(ids, "id", "left_semi").withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))), "asks": F.lit(True)})
        return best_in_blocks(stored.unionByName(asking), ["size", "block"], k + 1)

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    sample = written(wanted.orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    known = scanned(sample).withColumn("n", F.row_number().over(nearest)).where((F.col("n") <= k + 1) & (F.col("query") != F.col("id")))
    pairs = known.join(everyone.select("id", "vector"), "id").join(everyone.select(F.col("id").alias("query"), F.col("vector").alias("query_vector")), "query")
    probes = max(probes, probes_needed(pairs.select("query_vector", "vector").toPandas(), tables, second))

    key = ["size", "tab", "bucket"]
    stored = written(hashed(classes, 1))
    full = narrow(stored.groupBy(*key).count().where(F.col("count") > BLOCK_ROWS).select(*key, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1)).cast("long")
    candidates = stored.join(full, key, "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    probing = hashed(classes.join(wanted, "id", "left_semi"), probes).join(full, key, "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    columns = [*key, "block", "id", "vector"]
    found = best_in_blocks(candidates.select(*columns, F.lit(False).alias("asks")).unionByName(probing.select(*columns, F.lit(True).alias("asks"))), [*key, "block"], k + 1)
    found = written(found)

    sizes = classes.select("id", F.size("members").alias("members"))
    reached = wanted.join(found.withColumnRenamed("id", "other").join(sizes.withColumnRenamed("id", "other"), "other").groupBy(F.col("query").alias("id")).agg(F.sum("members").alias("n")), "id", "left")
    short = written(reached.where(F.coalesce("n", F.lit(0)) <= k).select("id"))
    if not short.isEmpty():
        found = found.unionByName(scanned(short)).distinct()

    best = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    members = best.join(classes.select("id", "members"), "id").select("query", "score", F.explode("members").alias("vec_id"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(members, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
