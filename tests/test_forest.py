"""Isolation forest: path length constants, brute-force walks, laws of the scores, determinism."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coopsense.operators import forest as fo


def test_average_path_length():
    assert fo.average_path_length(1) == 0.0
    assert fo.average_path_length(2) == 1.0
    assert fo.average_path_length(256) == pytest.approx(10.244770920116851, abs=1e-9)


def rows(spark, n=600, outliers=4, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:outliers] += 12.0
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf.insert(0, "id_lectura", np.arange(1, n + 1, dtype=np.int64))
    return spark.createDataFrame(pdf)


def brute_force(forest: fo.Forest, x: np.ndarray) -> int:
    nodes = {(int(r.tree_id), int(r.node_id)): r for r in forest.nodes.itertuples()}
    total = 0
    for t in range(forest.trees):
        k = 1
        while True:
            r = nodes[(t, k)]
            if pd.isna(r.feature_index):
                total += int(r.path_length_e9)
                break
            k = 2 * k if x[int(r.feature_index)] <= r.split else 2 * k + 1
    return total


def test_fit_and_score_laws(spark):
    df = rows(spark)
    forest = fo.fit_forest(df, ["a", "b", "c"], trees=20, max_samples=64, seed=3)
    assert forest.sample_size == 64
    depth = forest.nodes.groupby("tree_id")["node_id"].max().map(lambda k: int(math.log2(k)))
    assert depth.max() <= math.ceil(math.log2(64))
    raw = fo.raw_scores(df, forest, ["a", "b", "c"]).toPandas().set_index("id_lectura")
    assert ((raw["raw_score"] > -1) & (raw["raw_score"] < 0)).all()
    assert set(raw["raw_score"].nsmallest(4).index) == {1, 2, 3, 4}
    pdf = df.toPandas().set_index("id_lectura")
    for i in [1, 50, 333]:
        total = brute_force(forest, pdf.loc[i, ["a", "b", "c"]].to_numpy())
        assert raw.loc[i, "longitud_media"] == pytest.approx(total / (20 * 1e9), abs=1e-12)
    order = raw.sort_values("longitud_media")
    assert order["raw_score"].is_monotonic_increasing


def test_forest_ignores_partitioning(spark):
    df = rows(spark, n=300)
    a = fo.fit_forest(df.repartition(1), ["a", "b", "c"], trees=8, max_samples=32, seed=11)
    b = fo.fit_forest(df.repartition(7), ["a", "b", "c"], trees=8, max_samples=32, seed=11)
    pd.testing.assert_frame_equal(a.nodes, b.nodes)


def test_forest_ignores_partitioning_when_ids_repeat(spark):
    df = rows(spark, n=300).withColumn("id_lectura", F.col("id_lectura") % 5)
    a = fo.fit_forest(df.repartition(1), ["a", "b", "c"], trees=4, max_samples=16, seed=11)
    b = fo.fit_forest(df.repartition(7), ["a", "b", "c"], trees=4, max_samples=16, seed=11)
    pd.testing.assert_frame_equal(a.nodes, b.nodes)


def test_threshold_flags_contamination_share(spark):
    df = rows(spark, n=801)
    forest = fo.fit_forest(df, ["a", "b", "c"], trees=10, max_samples=128, seed=5)
    raw = fo.raw_scores(df, forest, ["a", "b", "c"])
    offset, n = fo.fit_threshold(raw, 0.005)
    labelled = fo.label_anomalies(raw, offset).toPandas()
    assert n == 801
    assert labelled["anomalia"].sum() == math.ceil(0.005 * 800)
    assert ((labelled["anomaly_score"] < 0) == (labelled["anomalia"] == 1)).all()


def test_grown_trees_are_consistent(spark):
    df = rows(spark, n=500)
    forest = fo.fit_forest(df, ["a", "b", "c"], trees=6, max_samples=100, seed=8)
    limit = math.ceil(math.log2(100))
    for t, tree in forest.nodes.groupby("tree_id"):
        nodes = tree.set_index("node_id")
        assert nodes.loc[1, "size"] == 100
        for k, node in nodes.iterrows():
            depth = int(math.log2(k))
            assert depth <= limit
            if pd.isna(node["feature_index"]):
                expected = round((depth + fo.average_path_length(node["size"])) * 1e9)
                assert node["path_length_e9"] == expected
                assert 2 * k not in nodes.index
            else:
                assert nodes.loc[2 * k, "size"] + nodes.loc[2 * k + 1, "size"] == node["size"]
                assert 0 <= node["feature_index"] < 3 and np.isfinite(node["split"])
