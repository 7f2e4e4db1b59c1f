"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

MLlib has no isolation forest, so it is built from its definition:

* **Sample.** A row's rank key is an xxHash of ``(seed, id)``. One filter on that
  key keeps a candidate set slightly above ``trees x psi`` rows
  (``psi = min(max_samples, n)``); the exact pool is the candidates with the
  smallest keys. The pool's size is fixed by the model settings, never by the
  data, so it is safe to broadcast.
* **Grow.** ``spark.range(trees)`` spreads the trees over tasks; each task grows
  its trees with NumPy from the broadcast pool. Tree ``t`` draws ``psi`` pool
  rows without replacement and picks features and cut points from a random
  stream seeded by ``(seed, t)``, so the forest does not depend on
  partitioning. Node ``k`` has children ``2k`` (value ``<= split``) and ``2k + 1``.
* **Score.** A pandas UDF walks all trees for one Arrow batch of rows at a time
  and returns the sum of the leaves' path lengths, stored as integers scaled
  by 10^9 so sums are exact in any order. The score formula itself runs in
  Spark SQL.

The forest is kept as two small tables: one row per node, and one row of
settings (features, trees, sample size, seed, contamination, offset).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coopsense.operators.quantiles import exact_quantiles
from coopsense.session import ship_package
from coopsense.schema import CONTAMINATION, FEATURES, FOREST_MAX_SAMPLES, FOREST_SEED, FOREST_TREES

EULER_GAMMA = 0.5772156649015329

NODES_SCHEMA = ("tree_id int, node_id int, feature_index int, split double, size int, path_length_e9 bigint")
META_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("trees", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("contamination", T.DoubleType()),
    T.StructField("offset", T.DoubleType()),
])


def average_path_length(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of ``n`` rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def hash_uniform(*cols) -> Column:
    """A uniform number in [0, 1) from the 64-bit xxHash of the values (52 low bits)."""
    digest = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return digest.bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / F.lit(float(2 ** 52))


class Forest:
    """A fitted forest: node arrays plus settings, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame, features: list[str], trees: int, sample_size: int,
                 seed: int, contamination: float, offset: float | None):
        self.nodes = nodes
        self.features = list(features)
        self.trees = int(trees)
        self.sample_size = int(sample_size)
        self.seed = int(seed)
        self.contamination = float(contamination)
        self.offset = None if offset is None else float(offset)

    def arrays(self):
        """Per-tree arrays indexed by node id: feature (-1 at a leaf), split, path length.

        Index 0 is never a node (the root is 1); it stands for a node missing
        from the table and contributes nothing, like a leaf without a length.
        """
        nodes = self.nodes
        width = int(nodes["node_id"].max()) + 1
        feat = np.full((self.trees, width), -1, dtype=np.int64)
        split = np.full((self.trees, width), np.nan, dtype=np.float64)
        plen = np.zeros((self.trees, width), dtype=np.int64)
        ok = ((nodes["tree_id"] >= 0) & (nodes["tree_id"] < self.trees) & (nodes["node_id"] >= 1)).to_numpy()
        nodes = nodes[ok]
        t = nodes["tree_id"].to_numpy(dtype=np.int64)
        k = nodes["node_id"].to_numpy(dtype=np.int64)
        fi = pd.to_numeric(nodes["feature_index"], errors="coerce")
        internal = fi.notna().to_numpy()
        feat[t[internal], k[internal]] = fi[internal].to_numpy(dtype=np.int64)
        split[t[internal], k[internal]] = pd.to_numeric(nodes["split"], errors="coerce")[internal].to_numpy(
            dtype=np.float64, na_value=np.nan)
        leaf = ~internal
        lengths = pd.to_numeric(nodes["path_length_e9"], errors="coerce")[leaf]
        plen[t[leaf], k[leaf]] = lengths.fillna(0).to_numpy(dtype=np.int64)
        return feat, split, plen

    def meta_row(self):
        return (self.features, self.trees, self.sample_size, self.seed, self.contamination, self.offset)


def forest_from_tables(nodes: DataFrame, meta: DataFrame) -> Forest:
    """Load a saved forest. Node rows repeated in the table are kept once."""
    m = meta.first()
    if m is None:
        raise ValueError("forest settings table is empty")
    pdf = (nodes.dropDuplicates(["tree_id", "node_id"])
           .select("tree_id", "node_id", "feature_index", "split", "size", "path_length_e9").toPandas())
    return Forest(pdf, list(m["features"]), m["trees"], m["sample_size"], m["seed"], m["contamination"], m["offset"])


def forest_tables(spark: SparkSession, forest: Forest) -> tuple[DataFrame, DataFrame]:
    """The forest as (nodes, settings) DataFrames for saving (typed rows, with or without Arrow)."""
    def maybe(value, cast):
        return None if pd.isna(value) else cast(value)

    rows = [(int(r.tree_id), int(r.node_id), maybe(r.feature_index, int), maybe(r.split, float), int(r.size),
             maybe(r.path_length_e9, int)) for r in forest.nodes.itertuples(index=False)]
    nodes = spark.createDataFrame(rows, NODES_SCHEMA)
    meta = spark.createDataFrame([forest.meta_row()], META_SCHEMA)
    return nodes, meta


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    rows = []
    stack = [(1, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        m = len(idx)
        feature = None
        if m > 1 and depth < max_depth:
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if len(varying):
                feature = int(varying[rng.integers(len(varying))])
                cut = float(lo[feature] + rng.random() * (hi[feature] - lo[feature]))
                go_left = sub[:, feature] <= cut
                rows.append((node, feature, cut, m, None))
                stack.append((2 * node + 1, idx[~go_left], depth + 1))
                stack.append((2 * node, idx[go_left], depth + 1))
        if feature is None:
            rows.append((node, None, None, m, int(round((depth + average_path_length(m)) * 1e9))))
    return rows


def draw_pool(df: DataFrame, features: list[str], trees: int, sample_size: int, seed: int,
              id_col: str = "id_lectura", row_count: int | None = None) -> tuple[pd.DataFrame, int]:
    """The rows all trees sample from, at most ``trees x sample_size``, and the row count.

    Rows are drawn by a hash of id and features, so rows that share an id are
    drawn apart and partitioning does not matter. The hash filter lets pass what
    is wanted and six standard deviations more, whatever the number of rows.
    """
    n = row_count if row_count is not None else df.count()
    if n == 0:
        raise ValueError("no rows to fit the forest on")
    psi = min(sample_size, n)
    want = min(n, trees * psi)
    keyed = df.select(id_col, *features).withColumn("_u", hash_uniform(F.lit(seed), id_col, *features))
    fraction = min(1.0, (want + 6 * math.sqrt(want)) / n)
    while True:
        cand = keyed.filter(F.col("_u") < F.lit(fraction)) if fraction < 1.0 else keyed
        pool = cand.orderBy("_u", id_col, *features).limit(want).toPandas()
        if len(pool) >= want or fraction >= 1.0:
            return pool, n
        fraction = min(1.0, fraction * 2)


def fit_forest(df: DataFrame, features: list[str] | None = None, trees: int = FOREST_TREES,
               max_samples: int = FOREST_MAX_SAMPLES, seed: int = FOREST_SEED,
               contamination: float = CONTAMINATION, id_col: str = "id_lectura",
               row_count: int | None = None) -> Forest:
    """Grow the trees; the offset is set later from the training scores."""
    features = features or FEATURES
    spark = df.sparkSession
    ship_package(spark)
    pool, n = draw_pool(df, features, trees, max_samples, seed, id_col, row_count)
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    matrix = pool[features].to_numpy(dtype=np.float64)
    shared = spark.sparkContext.broadcast(matrix)

    def grow(batches):
        x = shared.value
        for batch in batches:
            out = []
            for t in batch["id"].tolist():
                rng = np.random.default_rng([int(seed), int(t)])
                pick = rng.choice(len(x), size=psi, replace=False) if psi < len(x) else np.arange(len(x))
                for node, f, s, size, plen in _grow_tree(x[pick], rng, max_depth):
                    out.append((int(t), node, f, s, size, plen))
            yield pd.DataFrame(out, columns=["tree_id", "node_id", "feature_index", "split", "size",
                                             "path_length_e9"]).astype(
                {"tree_id": "int32", "node_id": "int32", "feature_index": "Int32", "size": "int32",
                 "path_length_e9": "Int64"})

    parts = max(1, min(trees, spark.sparkContext.defaultParallelism))
    nodes = (spark.range(trees).repartition(parts)
             .mapInPandas(grow, NODES_SCHEMA).toPandas())
    shared.unpersist()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    return Forest(nodes, features, trees, psi, seed, contamination, None)


def path_length_sums(df: DataFrame, forest: Forest, features: list | None = None) -> Column:
    """A column with the sum over trees of leaf path lengths (x 10^9) for each row.

    ``features`` are column names or expressions in model order (by default
    the forest's feature names).
    """
    features = features or forest.features
    feat, split, plen = forest.arrays()
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((feat, split, plen))

    def make_udf(shared):
        @F.pandas_udf(T.LongType())
        def walk(values: pd.DataFrame) -> pd.Series:
            fa, sa, pa = shared.value
            trees, width = fa.shape
            flat_f, flat_s, flat_p = fa.ravel(), sa.ravel(), pa.ravel()
            x = values.to_numpy(dtype=np.float64, na_value=np.nan)
            m, k = x.shape
            out = np.empty(m, dtype=np.int64)
            base = (np.arange(trees, dtype=np.int64) * width)[:, None]
            for lo in range(0, m, 1024):
                chunk = x[lo:lo + 1024]
                flat_x = chunk.ravel()
                offsets = (np.arange(len(chunk), dtype=np.int64) * k)[None, :]
                node = np.ones((trees, len(chunk)), dtype=np.int64)
                for _ in range(64):
                    at = base + node
                    f = flat_f[at]
                    leaf = f < 0
                    if leaf.all():
                        break
                    value = flat_x[offsets + np.maximum(f, 0)]
                    child = 2 * node + ~(value <= flat_s[at])
                    node = np.where(leaf, node, np.where(child < width, child, 0))
                out[lo:lo + len(chunk)] = flat_p[base + node].sum(axis=0)
            return pd.Series(out, dtype="int64")
        return walk

    values = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    return make_udf(shared)(F.struct(*values))


def raw_scores(df: DataFrame, forest: Forest, features: list | None = None,
               keep: list[str] | tuple = ("id_lectura",)) -> DataFrame:
    """``longitud_media`` and ``raw_score = -2^(-mean path / c(sample size))``; lower is stranger."""
    c = average_path_length(forest.sample_size)
    total = path_length_sums(df, forest, features)
    mean_path = total.cast("double") / F.lit(forest.trees * 1e9)
    raw = -F.pow(F.lit(2.0), -F.col("longitud_media") / F.lit(c)) if c > 0 else F.lit(-0.5)
    return (df.select(*[F.col(k) for k in keep], mean_path.alias("longitud_media"))
            .withColumn("raw_score", raw))


def fit_threshold(raw: DataFrame, contamination: float = CONTAMINATION, col: str = "raw_score") -> tuple[float, int]:
    """The exact interpolated ``contamination`` quantile of the raw scores, and the row count."""
    q = exact_quantiles(raw, [], col, [contamination])
    if not q:
        raise ValueError("no scores to set the threshold from")
    entry = q[()]
    return float(entry["q"][0]), int(entry["n"])


def approx_threshold(raw: DataFrame, contamination: float = CONTAMINATION, col: str = "raw_score",
                     accuracy: int = 10_000) -> DataFrame:
    """The threshold with a rank error of at most ``n / accuracy``, in one map-side-combined pass."""
    return raw.agg(F.percentile_approx(col, contamination, accuracy).alias("umbral"),
                   F.count(col).cast("bigint").alias("filas"))


def label_anomalies(raw: DataFrame, offset: float, col: str = "raw_score") -> DataFrame:
    """``anomaly_score = raw - offset``; ``anomalia`` is 1 when the score is below 0."""
    return (raw.withColumn("anomaly_score", F.col(col) - F.lit(float(offset)))
            .withColumn("anomalia", (F.col("anomaly_score") < 0).cast("int")))


def score_rows(df: DataFrame, forest: Forest, features: list | None = None,
               keep: list[str] | tuple = ("id_lectura",)) -> DataFrame:
    """Raw score, anomaly score and label for rows of z-scores, with the saved offset."""
    if forest.offset is None:
        raise ValueError("the forest has no threshold yet")
    return label_anomalies(raw_scores(df, forest, features, keep=keep), forest.offset)
