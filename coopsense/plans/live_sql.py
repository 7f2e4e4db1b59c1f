"""Reference SQL (DuckDB) for the resume position, backlog paging, alert sink and stream jobs."""

from coopsense.plans.sql_parts import (
    COMPLETE,
    FEATURE_COLUMNS,
    SENSOR_LIST,
    VALID_CONDITION,
    forest_scores_cte,
    parse_decimal,
    raw_features_cte,
    saved_z,
)

CURSOR = "(SELECT coalesce(max(id_lectura), 0) FROM alertas_tiempo_real)"

RESTART_CURSOR = f"SELECT {CURSOR} AS cursor"

PENDING_READINGS = f"SELECT * FROM lecturas WHERE id_lectura > {CURSOR}"

NEXT_PAGE_AFTER_CURSOR = f"""WITH ids AS (SELECT DISTINCT id_lectura FROM lecturas WHERE id_lectura > {CURSOR}
  ORDER BY id_lectura LIMIT 5000)
SELECT * FROM lecturas WHERE id_lectura IN (SELECT id_lectura FROM ids)"""

CONTEXT_BEFORE_CURSOR = f"""WITH ids AS (SELECT DISTINCT id_lectura FROM lecturas WHERE id_lectura <= {CURSOR}
  ORDER BY id_lectura DESC LIMIT 50)
SELECT * FROM lecturas WHERE id_lectura IN (SELECT id_lectura FROM ids)"""

_DEDUPED = """dd AS (SELECT *, count(*) OVER (PARTITION BY id_lectura) AS veces FROM alertas_tiempo_real
  WHERE id_lectura IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_lectura ORDER BY detectado_en NULLS LAST, id) = 1)"""

DEDUPE_ALERTS = f"WITH {_DEDUPED} SELECT * FROM dd"

_MODULE = (f"(CASE WHEN {parse_decimal('modulo')} = floor({parse_decimal('modulo')}) "
           f"THEN TRY_CAST({parse_decimal('modulo')} AS INTEGER) END)")

ALERT_SUMMARY_BY_MODULE = f"""SELECT {_MODULE} AS modulo, count(DISTINCT id_lectura) AS lecturas, count(*) AS filas,
  min(anomaly_score) AS peor_score, min(detectado_en) AS primera, max(detectado_en) AS ultima
FROM alertas_tiempo_real GROUP BY 1 ORDER BY 1"""

ALERT_DETECTION_DELAY = f"""WITH {_DEDUPED},
x AS (SELECT {_MODULE} AS modulo, (epoch_us(detectado_en) - epoch_us(hora)) / 1e6 AS retraso FROM dd
      WHERE hora IS NOT NULL AND detectado_en IS NOT NULL)
SELECT modulo, count(*) AS lecturas, avg(retraso) AS retraso_medio, quantile_cont(retraso, 0.5) AS retraso_mediano,
       max(retraso) AS retraso_max FROM x GROUP BY modulo ORDER BY modulo"""

_LIVE_CTE = f"""pg AS (SELECT id_lectura, (dense_rank() OVER (ORDER BY id_lectura) - 1) // 5000 + 1 AS pagina
               FROM (SELECT DISTINCT id_lectura FROM lecturas)),
r AS (SELECT l.*, pg.pagina FROM lecturas l JOIN pg USING (id_lectura)),
vr AS (SELECT id_lectura, modulo, hora, {SENSOR_LIST}, pagina FROM r WHERE {VALID_CONDITION}),
pages AS (SELECT DISTINCT pagina FROM vr),
ctx AS (SELECT p.pagina, v.id_lectura, v.modulo, v.hora, v.temperatura, v.humedad, v.co, v.co2, v.nh3 FROM pages p
        JOIN vr v ON v.pagina < p.pagina
        QUALIFY row_number() OVER (PARTITION BY p.pagina ORDER BY v.id_lectura DESC, v.hora DESC, v.modulo DESC,
          v.temperatura DESC, v.humedad DESC, v.co DESC, v.co2 DESC, v.nh3 DESC) <= 50),
sq AS (SELECT *, false AS _ctx FROM vr UNION ALL SELECT id_lectura, modulo, hora, {SENSOR_LIST}, pagina, true FROM ctx),
{raw_features_cte('sq', 'PARTITION BY pagina', 'lf0', '0.0')},
lf AS (SELECT {FEATURE_COLUMNS}, pagina FROM lf0 WHERE NOT _ctx AND {COMPLETE})"""

STREAM_LIVE_FEATURES = f"WITH {_LIVE_CTE} SELECT {FEATURE_COLUMNS} FROM lf"

_LIVE_SCORES = f"""{_LIVE_CTE},
lr AS (SELECT row_number() OVER () AS _row, * FROM lf),
lz AS (SELECT _row, {saved_z('lr')} FROM lr),
{forest_scores_cte('lz', key='_row')},
ls AS (SELECT lr.id_lectura, lr.modulo, lr.hora, {', '.join('lr.' + s for s in SENSOR_LIST.split(', '))},
              CASE WHEN fs.anomaly_score < 0 THEN 1 ELSE 0 END AS anomalia, fs.anomaly_score, lr.pagina
       FROM lr JOIN fs ON fs._k = lr._row)"""

STREAM_LIVE_SCORES = f"WITH RECURSIVE {_LIVE_SCORES} SELECT * EXCLUDE (pagina) FROM ls"

STREAM_BATCH_COUNTS = f"""WITH RECURSIVE {_LIVE_SCORES},
rp AS (SELECT pagina, min(id_lectura) AS primer_id, max(id_lectura) AS ultimo_id, count(*) AS leidas FROM r GROUP BY 1),
sp AS (SELECT pagina, count(*) AS puntuadas, sum(anomalia) AS anomalias FROM ls GROUP BY 1)
SELECT rp.pagina, primer_id, ultimo_id, leidas, coalesce(puntuadas, 0) AS puntuadas, coalesce(anomalias, 0) AS anomalias
FROM rp LEFT JOIN sp USING (pagina) ORDER BY rp.pagina"""

_FLAGGED = """fl AS (SELECT id_lectura, min(CASE WHEN NOT isnan(anomaly_score) THEN anomaly_score END) AS peor_score
  FROM puntuaciones_lecturas WHERE anomalia = 1 GROUP BY 1)"""

MISSED_ALERTS = f"""WITH {_FLAGGED}
SELECT r.id_lectura, modulo, hora, {SENSOR_LIST}, peor_score FROM (SELECT DISTINCT * FROM lecturas) r JOIN fl ON r.id_lectura = fl.id_lectura
WHERE r.id_lectura <= {CURSOR} AND r.id_lectura NOT IN (SELECT id_lectura FROM alertas_tiempo_real WHERE id_lectura IS NOT NULL)"""

ALERT_PRECISION_BY_MODULE = f"""WITH {_DEDUPED}, {_FLAGGED}
SELECT {_MODULE} AS modulo, count(*) AS lecturas, count(fl.id_lectura) AS confirmadas, count(fl.id_lectura) / count(*) AS precision
FROM dd LEFT JOIN fl ON dd.id_lectura = fl.id_lectura GROUP BY 1"""

ALERT_INCIDENTS = f"""WITH {_DEDUPED}, a AS (SELECT {_MODULE} AS m, hora, id_lectura, anomaly_score FROM dd WHERE hora IS NOT NULL),
s AS (SELECT *, CASE WHEN hora - lag(hora) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS nuevo FROM a
  WINDOW w AS (PARTITION BY m ORDER BY hora, id_lectura)),
n AS (SELECT *, sum(nuevo) OVER (PARTITION BY m ORDER BY hora, id_lectura ROWS UNBOUNDED PRECEDING) AS incidente FROM s)
SELECT m AS modulo, min(hora) AS inicio, max(hora) AS fin, count(*) AS lecturas,
  min(CASE WHEN NOT isnan(anomaly_score) THEN anomaly_score END) AS peor_score
FROM n GROUP BY m, incidente"""
