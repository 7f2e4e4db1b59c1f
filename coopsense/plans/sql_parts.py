"""Shared pieces of the reference SQL (DuckDB dialect) that state what jobs return.

The stored tables are visible as views under their own names.
"""

from __future__ import annotations

from coopsense.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, NULL_TOKENS, TIMESTAMP_PATTERN
from coopsense.schema import FEATURES, SENSORS

ORDER = "hora, id_lectura, modulo, temperatura, humedad, co, co2, nh3"
SENSOR_LIST = ", ".join(SENSORS)

VALID_CONDITION = (
    "temperatura BETWEEN 15 AND 45 AND NOT isnan(temperatura) AND humedad BETWEEN 0 AND 100 AND NOT isnan(humedad) "
    "AND co >= 0 AND NOT isnan(co) AND co2 >= 0 AND NOT isnan(co2) AND nh3 >= 0 AND NOT isnan(nh3)"
)

VALID_CTE = f"""d AS (SELECT DISTINCT * FROM lecturas),
v AS (SELECT id_lectura, modulo, hora, {SENSOR_LIST} FROM d WHERE {VALID_CONDITION})"""


def raw_features_cte(source: str = "v", partition: str = "", name: str = "f0", first_delta: str | None = None) -> str:
    """The six derived features over ``source`` ordered by time, before any row is dropped."""
    over = f"{partition} ORDER BY {ORDER}"
    dt = "temperatura - lag(temperatura) OVER (" + over + ")"
    dc = "co2 - lag(co2) OVER (" + over + ")"
    if first_delta is not None:
        dt = f"coalesce({dt}, {first_delta})"
        dc = f"coalesce({dc}, {first_delta})"
    frame = f"({over} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
    return f"""{name} AS (SELECT *, avg(temperatura) OVER {frame} AS temp_ma5,
  avg(CASE WHEN isfinite(co2) THEN co2 END) OVER {frame} AS co2_ma5,
  {dt} AS delta_temp, {dc} AS delta_co2,
  CAST(hour(hora) AS INTEGER) AS hora_dia, temperatura * humedad AS heat_index FROM {source})"""


COMPLETE = " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in FEATURES)
FEATURE_COLUMNS = "id_lectura, modulo, hora, " + SENSOR_LIST + ", temp_ma5, co2_ma5, delta_temp, delta_co2, hora_dia, heat_index"

TRAINING_CTE = f"""{VALID_CTE},
{raw_features_cte()},
tf AS (SELECT {FEATURE_COLUMNS} FROM f0 WHERE {COMPLETE})"""


def saved_z(source: str) -> str:
    """Feature columns standardized with the stored scaler table."""
    parts = []
    for c in FEATURES:
        mean = f"(SELECT mean FROM parametros_escalador WHERE feature = '{c}')"
        std = f"(SELECT std FROM parametros_escalador WHERE feature = '{c}')"
        parts.append(f"(CAST({source}.{c} AS DOUBLE) - {mean}) / {std} AS {c}")
    return ", ".join(parts)


def forest_scores_cte(zsource: str, key: str = "id_lectura", name: str = "fs") -> str:
    """Walk the stored forest for each row of ``zsource`` (z-score columns, unique ``key``)."""
    vector = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "]"
    c = ("CASE WHEN m.sample_size > 2 THEN 2 * (ln(m.sample_size - 1) + 0.5772156649015329) "
         "- 2.0 * (m.sample_size - 1) / m.sample_size WHEN m.sample_size = 2 THEN 1.0 END")
    return f"""zv AS (SELECT {key} AS _k, {vector} AS x FROM {zsource}),
fn AS (SELECT DISTINCT * FROM bosque_nodos),
walk(_k, tree_id, node_id) AS (
  SELECT zv._k, t.tree_id, 1 FROM zv CROSS JOIN (SELECT DISTINCT tree_id FROM fn) t
  UNION ALL
  SELECT w._k, w.tree_id,
         CASE WHEN list_extract(zv.x, n.feature_index + 1) <= n.split THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w JOIN fn n ON n.tree_id = w.tree_id AND n.node_id = w.node_id JOIN zv ON zv._k = w._k
  WHERE n.feature_index IS NOT NULL),
lv AS (SELECT w._k, sum(n.path_length_e9) AS total FROM walk w
       JOIN fn n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.feature_index IS NULL GROUP BY w._k),
{name} AS (SELECT lv._k, CAST(lv.total AS DOUBLE) / (m.trees * 1e9) AS longitud_media,
       -pow(2.0, -(CAST(lv.total AS DOUBLE) / (m.trees * 1e9)) / ({c})) AS raw_score,
       -pow(2.0, -(CAST(lv.total AS DOUBLE) / (m.trees * 1e9)) / ({c})) - m."offset" AS anomaly_score
     FROM lv, bosque_meta m)"""


def _trimmed(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"


def clean_text(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    t = _trimmed(col)
    return f"(CASE WHEN {t} IN ({tokens}) THEN NULL ELSE {t} END)"


def parse_integer(col: str, type_name: str = "BIGINT") -> str:
    t = clean_text(col)
    return f"(CASE WHEN regexp_full_match({t}, '{INTEGER_PATTERN[1:-1]}') THEN TRY_CAST({t} AS {type_name}) END)"


def parse_decimal(col: str) -> str:
    t = clean_text(col)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END)"


def parse_timestamp(col: str) -> str:
    t = clean_text(col)
    return (f"(CASE WHEN regexp_full_match({t}, '{TIMESTAMP_PATTERN[1:-1]}') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)")


def parse_label(col: str) -> str:
    d = parse_decimal(col)
    return f"coalesce(CASE WHEN abs({d}) < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END, 0)"


SCORED_CTE = f"""sr AS (SELECT id_lectura, modulo, {parse_timestamp('hora')} AS hora, {SENSOR_LIST},
  {parse_label('anomalia')} AS anomalia, anomaly_score FROM resultados_anomalias)"""

REST_ORDER = "modulo, hora, temperatura, humedad, co, co2, nh3, anomalia, anomaly_score"
