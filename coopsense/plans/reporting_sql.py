"""Reference SQL (DuckDB) for the report jobs over the scored history."""

from coopsense.plans.sql_parts import REST_ORDER, SCORED_CTE, SENSOR_LIST
from coopsense.schema import FEATURES, SENSORS

LOAD_SCORED_RESULTS = f"WITH {SCORED_CTE} SELECT * FROM sr"

ANOMALY_SUMMARY = f"""WITH {SCORED_CTE}, a AS (SELECT count(*) AS t, coalesce(sum(anomalia), 0) AS f FROM sr)
SELECT 'total' AS metrica, CAST(t AS DOUBLE) AS valor FROM a
UNION ALL SELECT 'normales', CAST(t - f AS DOUBLE) FROM a
UNION ALL SELECT 'anomalias', CAST(f AS DOUBLE) FROM a
UNION ALL SELECT 'porcentaje_anomalias', CASE WHEN t = 0 THEN 0.0 ELSE round_even(100.0 * f / t, 4) END FROM a"""

LABEL_COUNTS = f"""WITH {SCORED_CTE}
SELECT 0 AS anomalia, count(*) FILTER (WHERE anomalia = 0) AS cantidad FROM sr
UNION ALL SELECT 1, count(*) FILTER (WHERE anomalia = 1) FROM sr"""


def _stats(value: str, label: str | None) -> str:
    name = f"'{label}' AS variable, " if label else ""
    return (f"SELECT anomalia, {name}count({value}) AS cuenta, avg({value}) AS media, "
            f"quantile_cont({value}, 0.5) AS mediana, stddev_samp({value}) AS desviacion, min({value}) AS minimo, "
            f"max({value}) AS maximo FROM sr GROUP BY anomalia")


SENSOR_STATS_BY_LABEL = f"WITH {SCORED_CTE}\n" + "\nUNION ALL ".join(_stats(s, s) for s in SENSORS)

SCORE_STATS_BY_LABEL = f"WITH {SCORED_CTE}\n" + _stats("anomaly_score", None)

ANOMALIES_BY_MODULE = f"""WITH {SCORED_CTE}
SELECT modulo, count(*) AS cantidad FROM sr WHERE anomalia = 1 AND modulo IS NOT NULL
GROUP BY modulo ORDER BY cantidad DESC, modulo"""

TOP_MODULES = f"""WITH {SCORED_CTE},
m AS (SELECT modulo, count(*) AS cantidad FROM sr WHERE anomalia = 1 AND modulo IS NOT NULL GROUP BY modulo)
SELECT CAST(row_number() OVER (ORDER BY cantidad DESC, modulo) AS INTEGER) AS rango, modulo, cantidad
FROM m QUALIFY rango <= 15"""

ANOMALIES_BY_HOUR = f"""WITH {SCORED_CTE}
SELECT CAST(hour(hora) AS INTEGER) AS hora_dia, count(*) AS cantidad FROM sr WHERE anomalia = 1 AND hora IS NOT NULL
GROUP BY 1 ORDER BY 1"""

ANOMALIES_BY_DAY = f"""WITH {SCORED_CTE}
SELECT CAST(hora AS DATE) AS fecha, modulo, count(*) AS cantidad FROM sr
WHERE anomalia = 1 AND hora IS NOT NULL AND modulo IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

ANOMALY_RATE_BY_MODULE = f"""WITH {SCORED_CTE}
SELECT modulo, count(*) AS filas, count(*) FILTER (WHERE anomalia = 1) AS anomalias,
       round_even(100.0 * count(*) FILTER (WHERE anomalia = 1) / count(*), 4) AS porcentaje
FROM sr WHERE modulo IS NOT NULL GROUP BY modulo ORDER BY modulo"""

FEATURE_DEVIATION = f"""WITH {SCORED_CTE},
z AS (SELECT * FROM datos_normalizados WHERE id_lectura IN (SELECT id_lectura FROM sr WHERE anomalia = 1))
SELECT * FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS variable, avg(abs({c})) AS promedio_abs_zscore FROM z" for c in FEATURES) + """)
ORDER BY promedio_abs_zscore DESC NULLS LAST, variable"""

SCORE_HISTOGRAM = f"""WITH {SCORED_CTE},
s AS (SELECT anomaly_score AS v FROM sr WHERE anomaly_score IS NOT NULL AND NOT isnan(anomaly_score)),
b AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN count(*) = 0 THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM s),
k AS (SELECT least(CAST(floor((v - lo) * 60.0 / (hi - lo)) AS INTEGER), 59) AS bin, count(*) AS c FROM s, b GROUP BY 1),
r AS (SELECT CAST(range AS INTEGER) AS bin FROM range(60))
SELECT r.bin, lo + r.bin * (hi - lo) / 60.0 AS desde, lo + (r.bin + 1) * (hi - lo) / 60.0 AS hasta,
       coalesce(k.c, 0) AS cantidad FROM r CROSS JOIN b LEFT JOIN k ON k.bin = r.bin ORDER BY r.bin"""

_LONG = "\nUNION ALL ".join(
    f"SELECT id_lectura, anomalia, '{s}' AS variable, {s} AS valor FROM sr WHERE anomalia IN (0, 1) AND {s} IS NOT NULL"
    for s in SENSORS)

_BOX = f"""{SCORED_CTE},
lv AS ({_LONG}),
q AS (SELECT variable, anomalia, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana,
             quantile_cont(valor, 0.75) AS q3 FROM lv GROUP BY variable, anomalia),
keep AS (SELECT variable FROM q GROUP BY variable HAVING count(DISTINCT anomalia) = 2),
bx AS (SELECT q.variable, q.anomalia, q1, mediana, q3,
              min(valor) FILTER (WHERE valor >= q1 - 1.5 * (q3 - q1)) AS bigote_inf,
              max(valor) FILTER (WHERE valor <= q3 + 1.5 * (q3 - q1)) AS bigote_sup
       FROM q JOIN lv ON lv.variable = q.variable AND lv.anomalia = q.anomalia
       WHERE q.variable IN (SELECT variable FROM keep) GROUP BY q.variable, q.anomalia, q1, mediana, q3)"""

BOX_STATS = f"WITH {_BOX} SELECT * FROM bx ORDER BY variable, anomalia"

BOX_OUTLIERS = f"""WITH {_BOX}
SELECT lv.id_lectura, lv.anomalia, lv.variable, lv.valor FROM lv JOIN bx ON bx.variable = lv.variable
  AND bx.anomalia = lv.anomalia WHERE lv.valor < bx.bigote_inf OR lv.valor > bx.bigote_sup"""

TOP_ANOMALIES = f"""WITH {SCORED_CTE}
SELECT CAST(row_number() OVER (ORDER BY anomaly_score ASC NULLS LAST, id_lectura, {REST_ORDER}) AS INTEGER) AS rango, *
FROM sr WHERE anomalia = 1 QUALIFY rango <= 50"""

FIRST_ANOMALIES = f"""WITH {SCORED_CTE},
o AS (SELECT CAST(row_number() OVER (ORDER BY hora, id_lectura, {REST_ORDER}) AS INTEGER) AS rango, *
      FROM sr WHERE anomalia = 1 AND hora IS NOT NULL QUALIFY rango <= 10)
SELECT rango, hora, modulo, {SENSOR_LIST}, anomaly_score FROM o"""

TOP_ANOMALIES_PER_MODULE = f"""WITH {SCORED_CTE}
SELECT modulo, CAST(row_number() OVER (PARTITION BY modulo ORDER BY anomaly_score, id_lectura, {REST_ORDER})
       AS INTEGER) AS rango, id_lectura, hora, anomaly_score
FROM sr WHERE anomalia = 1 AND modulo IS NOT NULL AND anomaly_score IS NOT NULL QUALIFY rango <= 5"""

DOWNSAMPLE_SERIES = f"""WITH {SCORED_CTE},
t AS (SELECT row_number() OVER (ORDER BY hora, id_lectura, {REST_ORDER}) - 1 AS posicion, * FROM sr
      WHERE hora IS NOT NULL),
n AS (SELECT count(*) AS n FROM t)
SELECT posicion, id_lectura, hora, {SENSOR_LIST}, anomalia FROM t, n
WHERE posicion % (CASE WHEN n > 30000 THEN n // 30000 ELSE 1 END) = 0"""

APPEND_FLAGGED_ANOMALIES = f"""WITH {SCORED_CTE}
SELECT hora, CAST(modulo AS VARCHAR) AS modulo, {SENSOR_LIST}, anomalia, anomaly_score FROM sr WHERE anomalia = 1"""

_SIZES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE abs({c}) END" for c in FEATURES)

EXPLAIN_FLAGGED_READINGS = f"""WITH {SCORED_CTE},
z AS (SELECT *, [{_SIZES}] AS s FROM datos_normalizados WHERE id_lectura IN (SELECT id_lectura FROM sr WHERE anomalia = 1)),
p AS (SELECT *, list_position(s, list_max(s)) AS i FROM z)
SELECT id_lectura, [{', '.join(f"'{c}'" for c in FEATURES)}][i] AS variable, [{', '.join(FEATURES)}][i] AS zscore FROM p"""
