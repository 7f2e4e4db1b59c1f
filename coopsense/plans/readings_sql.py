"""Reference SQL (DuckDB) for the jobs over stored readings."""

from coopsense.plans.sql_parts import (
    COMPLETE,
    FEATURE_COLUMNS,
    TRAINING_CTE,
    VALID_CONDITION,
    VALID_CTE,
    raw_features_cte,
)
from coopsense.schema import FEATURES, READING_COLUMNS, SENSORS, VALID_RANGES

DISTINCT_READINGS = "SELECT DISTINCT * FROM lecturas"

VALID_READINGS = f"WITH {VALID_CTE} SELECT * FROM v"

TRAINING_FEATURES = f"WITH {TRAINING_CTE} SELECT * FROM tf"

MODULE_PARTITIONED_FEATURES = f"""WITH {VALID_CTE},
{raw_features_cte(partition='PARTITION BY modulo')}
SELECT {FEATURE_COLUMNS} FROM f0 WHERE {COMPLETE}"""

CLEANING_FUNNEL = f"""WITH {TRAINING_CTE}
SELECT 'cargadas' AS etapa, count(*) AS filas FROM lecturas
UNION ALL SELECT 'sin_duplicados', count(*) FROM d
UNION ALL SELECT 'rangos_validos', count(*) FROM v
UNION ALL SELECT 'features_completas', count(*) FROM tf"""


def _missing(c: str, floating: bool) -> str:
    return f"({c} IS NULL OR isnan({c}))" if floating else f"({c} IS NULL)"


NULL_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS columna, count(*) FILTER (WHERE NOT {_missing(c, i >= 3)}) AS presentes, "
    f"count(*) FILTER (WHERE {_missing(c, i >= 3)}) AS faltantes FROM lecturas"
    for i, c in enumerate(READING_COLUMNS))

FEATURE_NULL_PROFILE = f"""WITH {VALID_CTE},
{raw_features_cte()}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL OR NOT isfinite(CAST({c} AS DOUBLE))) AS nulos FROM f0"
    for c in FEATURES)


def _range_row(name: str, lo, hi) -> str:
    present = f"{name} IS NOT NULL AND NOT isnan({name})"
    low = f"count(*) FILTER (WHERE {present} AND {name} < {lo})" if lo is not None else "0"
    high = f"count(*) FILTER (WHERE {present} AND {name} > {hi})" if hi is not None else "0"
    return (f"SELECT '{name}' AS sensor, count(*) FILTER (WHERE {name} IS NULL OR isnan({name})) AS faltantes, "
            f"{low} AS bajo, {high} AS alto FROM d")


RANGE_VIOLATION_COUNTS = "WITH d AS (SELECT DISTINCT * FROM lecturas)\n" + "\nUNION ALL ".join(
    _range_row(n, lo, hi) for n, (lo, hi) in VALID_RANGES.items())

CONFLICTING_READING_IDS = """WITH g AS (SELECT *, count(*) AS n FROM lecturas GROUP BY ALL)
SELECT id_lectura, count(*) AS versiones, sum(n) AS copias FROM g GROUP BY id_lectura HAVING count(*) >= 2"""

RESENT_READINGS = """SELECT modulo, hora, temperatura, humedad, co, co2, nh3,
  count(DISTINCT id_lectura) AS ids, min(id_lectura) AS primer_id
FROM lecturas GROUP BY modulo, hora, temperatura, humedad, co, co2, nh3 HAVING count(DISTINCT id_lectura) >= 2"""

LATE_ARRIVALS = """WITH d AS (SELECT DISTINCT * FROM lecturas),
p AS (SELECT id_lectura, modulo, hora,
  max(hora) OVER (ORDER BY id_lectura RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previo FROM d)
SELECT id_lectura, modulo, hora, previo, date_diff('second', hora, previo) AS retraso_s FROM p WHERE hora < previo"""

INVALID_SHARE_BY_MODULE = f"""WITH d AS (SELECT DISTINCT * FROM lecturas)
SELECT modulo, count(*) AS lecturas, count(*) FILTER (WHERE NOT coalesce({VALID_CONDITION}, false)) AS invalidas,
       round_even(100.0 * count(*) FILTER (WHERE NOT coalesce({VALID_CONDITION}, false)) / count(*), 4) AS porcentaje
FROM d GROUP BY modulo ORDER BY modulo"""

HOURLY_SENSOR_PROFILE = f"""WITH {VALID_CTE}
SELECT CAST(hour(hora) AS INTEGER) AS hora_dia, count(*) AS lecturas, """ + ", ".join(
    f"avg(CASE WHEN isfinite({s}) THEN {s} END) AS {s}" for s in SENSORS) + """
FROM v GROUP BY 1 ORDER BY 1"""

MODULE_OUTAGES = """WITH t AS (SELECT DISTINCT modulo, hora FROM lecturas),
n AS (SELECT modulo, hora AS desde, lead(hora) OVER (PARTITION BY modulo ORDER BY hora) AS siguiente FROM t),
o AS (SELECT modulo, desde, coalesce(siguiente, (SELECT max(hora) FROM lecturas)) AS hasta, siguiente IS NULL AS abierta FROM n)
SELECT * FROM o WHERE hasta - desde > INTERVAL 60 MINUTE"""
