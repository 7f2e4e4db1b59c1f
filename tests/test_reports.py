"""Report edge cases on small scored tables built here."""

from __future__ import annotations

import pytest

from coopsense.operators import reports as rp

SCORED = ("id_lectura bigint, modulo int, hora string, temperatura double, humedad double, co double, "
          "co2 double, nh3 double, anomalia string, anomaly_score double")


def scored(spark, rows):
    return rp.load_scored_results(spark.createDataFrame(rows, SCORED))


def row(i, label, score=0.1, modulo=1, hora="2026-02-02 10:00:00", t=20.0):
    return (i, modulo, hora, t, 50.0, 1.0, 400.0, 1.0, label, score)


def test_empty_summary_is_four_zero_rows(spark):
    got = dict(rp.anomaly_summary(scored(spark, [])).collect())
    assert got == {"total": 0.0, "normales": 0.0, "anomalias": 0.0, "porcentaje_anomalias": 0.0}


def test_labels_are_coerced(spark):
    df = scored(spark, [row(1, "1"), row(2, "1.9"), row(3, "x"), row(4, None)])
    assert [r["anomalia"] for r in df.orderBy("id_lectura").collect()] == [1, 1, 0, 0]
    assert dict(rp.label_counts(df).collect()) == {0: 2, 1: 2}


def test_no_anomalies(spark):
    df = scored(spark, [row(1, "0"), row(2, "0")])
    assert dict(rp.label_counts(df).collect()) == {0: 2, 1: 0}
    assert rp.box_stats(df).count() == 0
    assert rp.top_modules(df).count() == 0


def test_one_row_label_has_null_deviation(spark):
    df = scored(spark, [row(1, "1", -0.2), row(2, "0", 0.1), row(3, "0", 0.3)])
    stats = {r["anomalia"]: r for r in rp.score_stats_by_label(df).collect()}
    assert stats[1]["desviacion"] is None and stats[1]["mediana"] == -0.2
    assert stats[0]["mediana"] == pytest.approx(0.2)


def test_histogram_of_constant_scores(spark):
    df = scored(spark, [row(i, "0", 0.5) for i in range(5)])
    hist = rp.score_histogram(df).collect()
    assert len(hist) == 60 and sum(r["cantidad"] for r in hist) == 5
    assert hist[0]["desde"] == pytest.approx(0.0) and hist[-1]["hasta"] == pytest.approx(1.0)


@pytest.mark.parametrize("n,kept", [(30001, 30001), (59999, 59999), (60000, 30000), (100000, 33334)])
def test_downsample_keeps_every_step(spark, n, kept):
    from pyspark.sql import functions as F
    base = spark.range(1, n + 1).select(
        F.col("id").alias("id_lectura"), F.lit(1).alias("modulo"),
        F.date_format(F.timestamp_seconds(F.col("id") * 10), "yyyy-MM-dd HH:mm:ss").alias("hora"),
        *[F.lit(1.0).alias(c) for c in ["temperatura", "humedad", "co", "co2", "nh3"]],
        F.lit("0").alias("anomalia"), F.lit(0.1).alias("anomaly_score"))
    out = rp.downsample_series(rp.load_scored_results(base), buckets=7)
    assert out.count() == kept
    assert out.agg(F.min("posicion")).first()[0] == 0


def test_top_anomalies_rank_lowest_first(spark):
    df = scored(spark, [row(i, "1", -i / 100) for i in range(1, 60)] + [row(99, "0", -5.0)])
    top = rp.top_anomalies(df).collect()
    assert len(top) == 50 and top[0]["id_lectura"] == 59 and top[0]["rango"] == 1


def test_scored_history_from_csv(spark, tmp_path):
    from coopsense.plans.reporting import report, scored_results
    path = tmp_path / "resultados.csv"
    path.write_text(" ID_Lectura ,modulo,hora,temperatura,humedad,co,co2,nh3,anomalia,anomaly_score\n"
                    "1,3,2026-02-02 10:00:00,20.5,50,1,400,1,1,-0.05\n"
                    "2,3,2026-02-02T11:00:00,21.5,51,1,410,1,0.0,0.1\n"
                    "3,,x,22.5,52,1,420,1,x,\n", encoding="utf-8")
    df = scored_results(spark, str(path), fmt="csv")
    assert dict(df.dtypes) == {"id_lectura": "bigint", "modulo": "int", "hora": "timestamp_ntz",
                               "temperatura": "double", "humedad": "double", "co": "double", "co2": "double",
                               "nh3": "double", "anomalia": "int", "anomaly_score": "double"}
    rows = df.orderBy("id_lectura").collect()
    assert [r["anomalia"] for r in rows] == [1, 0, 0] and rows[2]["hora"] is None and rows[2]["modulo"] is None
    written = report(spark, str(path), None, str(tmp_path / "reportes"), fmt="csv")
    assert len(written) == 6
    summary = spark.read.option("header", "true").csv(written["01_resumen_general"]).collect()
    assert {r["metrica"]: float(r["valor"]) for r in summary}["anomalias"] == 1.0


def test_missing_scored_file_fails(spark, tmp_path):
    from coopsense.plans.reporting import scored_results
    with pytest.raises(FileNotFoundError):
        scored_results(spark, str(tmp_path / "nada.csv"), fmt="csv")
