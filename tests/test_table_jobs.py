"""Jobs without reference SQL, checked by brute force or by their laws on the stored tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from compare import duck
from coopsense.plans import live, reporting
from coopsense.plans.sql_parts import SCORED_CTE
from coopsense.schema import SENSORS


def rank_ok(values: np.ndarray, estimate: float, q: float, slack: float) -> bool:
    """Some position of ``estimate`` among the sorted values is within ``slack`` of q (n - 1)."""
    v = np.sort(values)
    n = len(v)
    lo, hi = np.searchsorted(v, estimate, "left"), np.searchsorted(v, estimate, "right") - 1
    target = q * (n - 1)
    return estimate in v and (lo - slack <= target <= hi + slack)


def test_approx_sensor_quartiles_rank_bound(spark, sf001):
    got = reporting.approx_sensor_quartiles_by_label(spark, sf001).toPandas()
    scored = duck(sf001).execute(f"WITH {SCORED_CTE} SELECT * FROM sr WHERE anomalia IN (0, 1)").df()
    assert len(got) == 10
    for r in got.itertuples():
        values = scored.loc[scored["anomalia"] == r.anomalia, r.variable].dropna().to_numpy()
        assert r.cuenta == len(values)
        for q, est in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            # Ranks are whole numbers, so a small group can only get within half a rank.
            assert rank_ok(values, est, q, max(0.5, 0.01 * len(values)))


def test_resumed_monitor_equals_one_run(spark, sf0001):
    key = ["id_lectura", "anomaly_score"]
    one = live.monitor_live_alerts(spark, sf0001).drop("detectado_en").toPandas().sort_values(key)
    two = live.resume_monitor_after_stop(spark, sf0001).drop("detectado_en").toPandas().sort_values(key)
    pd.testing.assert_frame_equal(one.reset_index(drop=True), two.reset_index(drop=True))


def test_report_tables_hold_each_report(spark, sf001):
    listed = {r["tabla"]: r["filas"] for r in reporting.report_tables(spark, sf001).collect()}
    assert listed["01_resumen_general"] == 4
    assert listed["02_estadisticas_variables"] == 2 * len(SENSORS)
    assert listed["05_anomalias_por_modulo"] == reporting.anomalies_by_module(spark, sf001).count()
    assert listed["07_variables_mas_alejadas"] == 11


def test_shared_alerts_table_grows_only_upwards(spark, sf0001, tmp_path):
    """Alerts of each run lie above all earlier ones; the stored alerts stay; a second run alerts nothing twice."""
    stored = spark.read.parquet(f"{sf0001}/alertas_tiempo_real.parquet").drop("id")
    found = live.extend_alerts_table(spark, sf0001, str(tmp_path / "x"))
    assert found.columns == stored.columns
    top = stored.agg({"id_lectura": "max"}).first()[0]
    assert found.filter(f"id_lectura <= {top}").exceptAll(stored).count() == 0 == stored.exceptAll(found).count()
    new = found.filter(f"id_lectura > {top}").toPandas()
    expected = live.monitor_live_alerts(spark, sf0001).toPandas()
    first = spark.read.parquet(str(tmp_path / "x" / "corrida_1" / "salida" / "alerts")).toPandas()
    assert sorted(first["id_lectura"]) == sorted(expected["id_lectura"])
    later = new[~new["id_lectura"].isin(first["id_lectura"])]
    assert len(new) == len(first) + len(later) and (len(later) == 0 or later["id_lectura"].min() > first["id_lectura"].max())


def test_run_goes_on_with_readings_stored_meanwhile(spark, sf0001):
    """The alerts from before equal a plain run's; the later ones are for readings that only the export has."""
    found = live.monitor_during_ingest(spark, sf0001).drop("detectado_en").toPandas()
    plain = live.monitor_live_alerts(spark, sf0001).drop("detectado_en").toPandas()
    stored = set(spark.read.parquet(f"{sf0001}/lecturas.parquet").toPandas()["id_lectura"])
    key = ["id_lectura", "anomaly_score"]
    before = found[found["id_lectura"].isin(stored)].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(before, plain.sort_values(key).reset_index(drop=True))


def test_reports_follow_the_columns(spark, sf0001, tmp_path):
    got = {r["informe"]: (r["escrito"], r["filas"]) for r in reporting.report_scored_zscores(spark, sf0001, str(tmp_path / "r")).collect()}
    assert got.pop("03_top_50_anomalias")[0]
    labels = got["04_estadisticas_score"][1]
    assert got == {"01_resumen_general": (True, 4), "02_estadisticas_variables": (True, 5 * labels), "04_estadisticas_score": (True, labels),
                   "05_anomalias_por_modulo": (False, None), "06_anomalias_por_hora": (False, None), "07_variables_mas_alejadas": (True, 11)}
    files = list((tmp_path / "r" / "01_resumen_general").glob("part-*.csv"))
    assert [f.read_bytes()[:10] for f in files] == [b"\xef\xbb\xbfmetrica"]
