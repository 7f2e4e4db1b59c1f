"""Reference SQL (DuckDB) for the scaler, z-score and stored-forest jobs."""

from coopsense.plans.ingest_sql import MERGE_NEW_READINGS
from coopsense.plans.sql_parts import SENSOR_LIST, TRAINING_CTE, forest_scores_cte, saved_z
from coopsense.schema import FEATURES


def _std(c: str) -> str:
    return f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END"


FIT_SCALER = f"WITH {TRAINING_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, {_std(c)} AS std FROM tf" for c in FEATURES)

_Z_OVER_ALL = ", ".join(
    f"(CAST({c} AS DOUBLE) - avg({c}) OVER ()) / (CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1.0 "
    f"ELSE stddev_pop({c}) OVER () END) AS {c}" for c in FEATURES)

PREPARE_TRAINING_FEATURES = f"WITH {TRAINING_CTE} SELECT id_lectura, {_Z_OVER_ALL} FROM tf"

STANDARDIZE_WITH_SAVED_SCALER = f"WITH {TRAINING_CTE} SELECT id_lectura, {saved_z('tf')} FROM tf"

DESCRIBE_TRAINING_ZSCORES = f"WITH {TRAINING_CTE}, z AS (SELECT {_Z_OVER_ALL} FROM tf)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS cuenta, avg({c}) AS media, stddev_samp({c}) AS desviacion, "
    f"min({c}) AS minimo, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS maximo FROM z" for c in FEATURES)

RAW_FOREST_SCORES = f"""WITH RECURSIVE {forest_scores_cte('datos_normalizados')}
SELECT _k AS id_lectura, longitud_media, raw_score, anomaly_score,
       CASE WHEN anomaly_score < 0 THEN 1 ELSE 0 END AS anomalia FROM fs"""

FIT_SCORE_THRESHOLD = f"""WITH RECURSIVE {forest_scores_cte('datos_normalizados')},
q AS (SELECT quantile_cont(raw_score, 0.005) AS umbral, count(*) AS filas FROM fs)
SELECT umbral, filas, (SELECT count(*) FROM fs WHERE raw_score < q.umbral) AS marcadas FROM q"""

SCORE_HISTORY_WITH_SAVED_MODEL = f"""WITH RECURSIVE {TRAINING_CTE},
tr AS (SELECT row_number() OVER () AS _row, * FROM tf),
tz AS (SELECT _row, {saved_z('tr')} FROM tr),
{forest_scores_cte('tz', key='_row')}
SELECT tr.id_lectura, tr.modulo, tr.hora, {', '.join('tr.' + s for s in SENSOR_LIST.split(', '))},
       CASE WHEN fs.anomaly_score < 0 THEN 1 ELSE 0 END AS anomalia, fs.anomaly_score
FROM tr JOIN fs ON fs._k = tr._row"""

SCORE_CSV_EXPORT = SCORE_HISTORY_WITH_SAVED_MODEL.replace("WITH RECURSIVE ", f"""WITH RECURSIVE nuevas AS ({MERGE_NEW_READINGS}),
todas AS (SELECT * FROM lecturas UNION ALL SELECT * FROM nuevas),
""", 1).replace("SELECT DISTINCT * FROM lecturas)", "SELECT DISTINCT * FROM todas)") + """
WHERE tr.id_lectura IN (SELECT id_lectura FROM nuevas)"""

FEATURE_DRIFT_BY_DAY = f"WITH {TRAINING_CTE}, z AS (SELECT CAST(hora AS DATE) AS fecha, {saved_z('tf')} FROM tf)\n" + "\nUNION ALL ".join(
    f"SELECT fecha, '{c}' AS feature, count(*) AS filas, avg({c}) AS media, stddev_pop({c}) AS desviacion FROM z GROUP BY 1" for c in FEATURES)
