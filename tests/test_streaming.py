"""Live stream: batches equal one replay, late rows, retries and restarts add no duplicate alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coopsense.operators import forest as fo
from coopsense.operators.alerts import nth_distinct_id
from coopsense.schema import FEATURES, READINGS_SCHEMA
from coopsense.streaming.live import LiveScorer, follow_readings, land_backlog, run_stream

EXPECTED_LIVE = {1: (20, 400, 0, 0), 2: (21, 410, 2, 20), 4: (22, 410, 2, -10), 5: (20.25, 420, -9, 40),
                 6: (25.2, 422, 30, -20), 8: (26.8, 442, -17, 70), 9: (28.4, 446, 2, -60)}


def features(scorer):
    return scorer.read("features").toPandas().set_index("id_lectura")


def model(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(300, len(FEATURES))), columns=FEATURES)
    pdf.insert(0, "id_lectura", np.arange(1, 301, dtype=np.int64))
    df = spark.createDataFrame(pdf)
    forest = fo.fit_forest(df, FEATURES, trees=10, max_samples=64, seed=9)
    forest.offset = -0.56
    return {f: (0.0, 1.0) for f in FEATURES}, forest


def readings(spark, n=12000):
    rng = np.random.default_rng(4)
    base = pd.Timestamp("2026-02-02")
    pdf = pd.DataFrame({
        "id_lectura": np.arange(1, n + 1, dtype=np.int64),
        "modulo": rng.integers(1, 5, n).astype(np.int32),
        "hora": base + pd.to_timedelta(np.arange(n) * 7 - rng.integers(0, 3, n) * 600, unit="s"),
        "temperatura": rng.uniform(16, 44, n).round(1), "humedad": rng.uniform(1, 99, n).round(1),
        "o2": np.nan, "co": rng.uniform(0, 3, n).round(2), "co2": rng.uniform(0, 3, n).round(2),
        "nh3": rng.uniform(0, 3, n).round(2)})
    pdf.loc[::97, "temperatura"] = 90.0
    pdf["hora"] = pdf["hora"].astype("datetime64[us]")
    return spark.createDataFrame(pdf, READINGS_SCHEMA)


def test_restart_and_retry_add_no_duplicate_alerts(spark, tmp_path):
    scaler, forest = model(spark)
    stored = readings(spark)
    whole = LiveScorer(spark, str(tmp_path / "a"), scaler, forest)
    land_backlog(stored, 0, str(tmp_path / "in_a"), lot=1)
    run_stream(spark, str(tmp_path / "in_a" / "lote_*"), whole, str(tmp_path / "cp_a"))
    expected = whole.read("alerts").drop("detectado_en").toPandas()
    assert len(expected) > 0

    def crash(name, batch_id):
        if name.startswith("alerts") and batch_id == 1:
            raise RuntimeError("made-up failure while writing a page")

    source, out, cp = str(tmp_path / "in_b" / "lote_*"), str(tmp_path / "b"), str(tmp_path / "cp_b")
    first = land_backlog(stored, 0, str(tmp_path / "in_b"), lot=1, pages=1)
    run_stream(spark, source, LiveScorer(spark, out, scaler, forest, after_write=crash), cp)
    second = land_backlog(stored, first, str(tmp_path / "in_b"), lot=2, pages=1)
    with pytest.raises(StreamingQueryException):
        run_stream(spark, source, LiveScorer(spark, out, scaler, forest, after_write=crash), cp)
    run_stream(spark, source, LiveScorer(spark, out, scaler, forest), cp)
    land_backlog(stored, second, str(tmp_path / "in_b"), lot=3, pages=1)
    resumed = LiveScorer(spark, out, scaler, forest)
    run_stream(spark, source, resumed, cp)
    got = resumed.read("alerts").drop("detectado_en").toPandas()
    key = ["id_lectura", "anomaly_score"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[expected.columns],
                                  expected.sort_values(key).reset_index(drop=True))
    stamps = resumed.read("alerts").groupBy("pagina").agg(F.count_distinct("detectado_en")).collect()
    assert all(r[1] == 1 for r in stamps)


def test_alert_table_gets_each_alert_once(spark, tmp_path):
    scaler, forest = model(spark)
    stored = readings(spark, n=6000)
    target = str(tmp_path / "alertas")
    land_backlog(stored, 0, str(tmp_path / "in"), lot=1)
    source = str(tmp_path / "in" / "lote_*")

    def crash(name, batch_id):
        if name.startswith("counts"):
            raise RuntimeError("made-up failure after the alerts were published")

    first = LiveScorer(spark, str(tmp_path / "out"), scaler, forest, alerts_target=target, after_write=crash)
    with pytest.raises(StreamingQueryException):
        run_stream(spark, source, first, str(tmp_path / "cp"))
    again = LiveScorer(spark, str(tmp_path / "out"), scaler, forest, alerts_target=target)
    run_stream(spark, source, again, str(tmp_path / "cp"))
    table = spark.read.parquet(target)
    assert table.count() == again.read("alerts").count() > 0
    assert table.select("id_lectura").distinct().count() == table.count()


def test_chunked_pages_equal_one_pass(spark, tmp_path):
    scaler, forest = model(spark)
    stored = readings(spark, n=9000)
    land_backlog(stored, 0, str(tmp_path / "in"), lot=1)
    source = str(tmp_path / "in" / "lote_*")
    outputs = {}
    for chunk_pages in (1, 2000):
        scorer = LiveScorer(spark, str(tmp_path / f"out{chunk_pages}"), scaler, forest, page_size=1000,
                            chunk_pages=chunk_pages)
        run_stream(spark, source, scorer, str(tmp_path / f"cp{chunk_pages}"))
        outputs[chunk_pages] = (scorer.read("scores").toPandas(), scorer.read("counts").toPandas())
    key = ["id_lectura", "hora", "anomaly_score"]
    a, b = (outputs[c][0].sort_values(key).reset_index(drop=True) for c in (1, 2000))
    pd.testing.assert_frame_equal(a, b[a.columns])
    ca, cb = (outputs[c][1].sort_values("pagina").reset_index(drop=True) for c in (1, 2000))
    assert list(ca["pagina"]) == list(range(1, 10))
    pd.testing.assert_frame_equal(ca, cb[ca.columns])


@pytest.mark.parametrize("files", [1, 7])
def test_bounded_batches_equal_one_and_read_each_id_once(spark, tmp_path, files):
    """One page a micro-batch, from one file or many, with readings stored while the run goes on."""
    scaler, forest = model(spark)
    stored = readings(spark, n=5200)
    table = str(tmp_path / "lecturas")
    stored.filter("id_lectura <= 4000").repartition(files).write.parquet(table)
    added = []

    def add_later(name, batch_id):
        if name.startswith("state") and not added:
            added.append(stored.filter("id_lectura > 4000").write.mode("append").parquet(table))

    paged = LiveScorer(spark, str(tmp_path / "paged"), scaler, forest, page_size=1000, after_write=add_later)
    follow_readings(spark, lambda: spark.read.parquet(table), paged, str(tmp_path / "run"), pages=1)
    whole = LiveScorer(spark, str(tmp_path / "whole"), scaler, forest, page_size=1000)
    follow_readings(spark, lambda: stored, whole, str(tmp_path / "run2"))
    assert [r["leidas"] for r in paged.read("counts").orderBy("pagina").collect()] == [1000] * 5 + [200]
    assert spark.read.parquet(str(tmp_path / "paged" / "state" / "batch=*" / "meta")).count() == 6
    key = ["id_lectura", "anomaly_score"]
    a, b = (s.read("scores").toPandas().sort_values(key).reset_index(drop=True) for s in (paged, whole))
    pd.testing.assert_frame_equal(a, b[a.columns])


def test_many_pages_share_a_micro_batch(spark, tmp_path):
    scorer = LiveScorer(spark, str(tmp_path / "out"), page_size=2)
    follow_readings(spark, lambda: readings(spark, n=600), scorer, str(tmp_path / "run"))
    assert scorer.read("counts").count() == 300
    assert spark.read.parquet(str(tmp_path / "out" / "state" / "batch=*" / "meta")).count() == 1


def test_page_too_long_for_a_task_has_the_same_features(spark, tmp_path, monkeypatch):
    found = []
    for rows in (1_000_000, 100):
        monkeypatch.setattr("coopsense.streaming.live.PAGE_ROWS", rows)
        scorer = LiveScorer(spark, str(tmp_path / f"out{rows}"), page_size=500)
        follow_readings(spark, lambda: readings(spark, n=1200), scorer, str(tmp_path / f"run{rows}"))
        found.append(scorer.read("features").toPandas().sort_values("id_lectura").reset_index(drop=True))
    pd.testing.assert_frame_equal(*found)


def test_nothing_to_read_gives_empty_outputs(spark, tmp_path):
    scaler, forest = model(spark)
    scorer = LiveScorer(spark, str(tmp_path / "out"), scaler, forest, start_after=100)
    follow_readings(spark, lambda: readings(spark, n=100), scorer, str(tmp_path / "run"))
    assert scorer.read("alerts").count() == scorer.read("counts").count() == 0
    assert "detectado_en" in scorer.read("alerts").columns


@pytest.mark.parametrize("above", [True, False])
def test_nth_distinct_id_equals_sorting(spark, above):
    """Dense, repeated, sparse and far-apart ids."""
    ids = [*range(1, 400), *range(50, 90), 10_000, *range(2**40, 2**40 + 3000, 7), 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "id_lectura long").coalesce(1).cache()
    for cursor in (-2**63, 0, 120, 10_000, 2**40 + 5, 2**62):
        ahead = sorted({i for i in ids if (i > cursor) == above}, reverse=not above)
        for n in (1, 60, 500, 5000):
            assert nth_distinct_id(df, cursor, n, above) == (ahead[min(n, len(ahead)) - 1] if ahead else None), (cursor, n)


def test_every_range_of_ids_is_ranked_by_its_own_task(spark, tmp_path):
    ids = spark.range(5, 20_005).withColumnRenamed("id", "id_lectura")
    placed, n = LiveScorer(spark, str(tmp_path))._id_positions(ids)
    assert n == 20_000 and placed.filter(F.col("posicion") != F.col("id_lectura") - 5).isEmpty()
    tasks = placed.groupBy(F.spark_partition_id()).count().count()
    placed.unpersist()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
