"""Edge cases: nothing to train on, empty alert sinks, empty backlogs."""

from __future__ import annotations

import datetime as dt

import pytest

from coopsense.operators import alerts as al
from coopsense.operators.scaling import fit_scaler
from coopsense.plans.common import training_features_of
from coopsense.schema import ALERTS_SCHEMA, READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_no_valid_reading_fails(spark):
    df = readings(spark, [(1, 1, T0, 90.0, 50.0, None, 1.0, 1.0, 1.0)])
    with pytest.raises(ValueError, match="valid"):
        training_features_of(df, required=True)
    assert training_features_of(df).count() == 0


def test_single_valid_reading_leaves_no_training_row(spark):
    df = readings(spark, [(1, 1, T0, 20.0, 50.0, None, 1.0, 1.0, 1.0), (2, 1, T0, 90.0, 50.0, None, 1.0, 1.0, 1.0)])
    feats = training_features_of(df)
    assert feats.count() == 0
    with pytest.raises(ValueError, match="no training rows"):
        fit_scaler(feats)


def test_constant_feature_gets_unit_scale(spark):
    rows = [(i, 1, T0 + dt.timedelta(seconds=i), 20.0, 50.0, None, 1.0, 400.0, 1.0) for i in range(1, 6)]
    params = {r["feature"]: (r["mean"], r["std"]) for r in fit_scaler(training_features_of(readings(spark, rows))).collect()}
    assert params["temperatura"] == (20.0, 1.0) and params["delta_temp"] == (0.0, 1.0)


def test_empty_alert_sink(spark):
    empty = spark.createDataFrame([], ALERTS_SCHEMA)
    assert al.restart_cursor(empty).first()["cursor"] == 0
    assert al.high_water_mark(empty) == 0
    assert al.dedupe_alerts(empty.withColumn("id", empty["id_lectura"])).count() == 0


def test_paging_past_the_end(spark):
    rows = [(i, 1, T0 + dt.timedelta(seconds=i), 20.0, 50.0, None, 1.0, 1.0, 1.0) for i in (1, 2, 2, 3)]
    df = readings(spark, rows)
    assert al.next_page(df, 3).count() == 0
    assert al.next_page(df, 0, page_size=2).count() == 3
    assert sorted(r[0] for r in al.context_before(df, 3, rows=2).collect()) == [2, 2, 3]
    assert al.context_before(df, 0).count() == 0
