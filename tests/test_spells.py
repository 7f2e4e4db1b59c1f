"""Incidents and outages: also where a busy module is spread over many buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from coopsense.operators.spells import alert_incidents, module_outages

T0 = dt.datetime(2026, 2, 2)
minutes = lambda m: dt.timedelta(minutes=m)


@pytest.mark.parametrize("buckets", [1, 5, 40])
def test_incidents_across_buckets(spark, buckets):
    """One module holds most alerts; incidents last longer than a bucket, and gaps of exactly an hour join."""
    rng, rows, at = random.Random(8), [], {m: T0 for m in ("17", "17.0", "3", None)}
    for i in range(600):
        module = rng.choice(["17", "17.0", "17", "3", None])
        at[module] += minutes(rng.choice([0, 1, 5, 60, 61] if i % 9 == 0 else [0, 1, 5, 60]))
        rows.append((i, i, at[module], module, -rng.random() if i % 7 else None, T0))
    alerts = spark.createDataFrame(rows + [(900, 5, rows[5][2], rows[5][3], -9.0, T0 + minutes(9))],
                                   "id long, id_lectura long, hora timestamp_ntz, modulo string, anomaly_score double, detectado_en timestamp_ntz")
    expected = []
    for module in (17, 3, None):
        held = sorted((r for r in rows if (int(float(r[3])) if r[3] else None) == module), key=lambda r: r[2])
        groups = []
        for r in held:
            if not groups or r[2] - groups[-1][-1][2] > minutes(60):
                groups.append([])
            groups[-1].append(r)
        expected += [(module, g[0][2], g[-1][2], len(g), min((r[4] for r in g if r[4] is not None), default=None)) for g in groups]
    got = [tuple(r) for r in alert_incidents(alerts, buckets=buckets).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and len(got) > 5


@pytest.mark.parametrize("buckets", [1, 6])
def test_outages_with_late_and_repeated_rows(spark, buckets):
    times = {1: [0, 10, 70, 131, 131, 400], 2: [0, 30, 399, 340], 3: [0], 4: [400, 340]}
    rows = [(i, m, T0 + minutes(t)) for m, held in times.items() for i, t in enumerate(held)]
    got = module_outages(spark.createDataFrame(rows, "id_lectura long, modulo int, hora timestamp_ntz"), buckets=buckets).collect()
    assert sorted((r["modulo"], (r["desde"] - T0).seconds // 60, (r["hasta"] - T0).seconds // 60, r["abierta"]) for r in got) == [
        (1, 70, 131, False), (1, 131, 400, False), (2, 30, 340, False), (3, 0, 400, True)]
