"""Reference SQL (DuckDB) for the raw export jobs."""

from coopsense.plans.sql_parts import parse_decimal, parse_integer, parse_timestamp

PARSED = f"""p AS (SELECT {parse_integer('id_lectura')} AS id_lectura, {parse_integer('modulo', 'INTEGER')} AS modulo,
  {parse_timestamp('hora')} AS hora, """ + ", ".join(
    f"{parse_decimal(c)} AS {c}" for c in ["temperatura", "humedad", "o2", "co", "co2", "nh3"]) + \
    " FROM lecturas_crudas)"

READ_READINGS_CSV = f"WITH {PARSED} SELECT * FROM p"

INGEST_READINGS_CSV = f"""WITH {PARSED}
SELECT * FROM p WHERE id_lectura IS NOT NULL AND modulo IS NOT NULL AND hora IS NOT NULL"""

MERGE_NEW_READINGS = f"""WITH {PARSED}
SELECT DISTINCT * FROM p WHERE id_lectura IS NOT NULL AND modulo IS NOT NULL AND hora IS NOT NULL
  AND id_lectura NOT IN (SELECT id_lectura FROM lecturas WHERE id_lectura IS NOT NULL)"""

REJECTED_CSV_ROWS = f"""WITH r AS (SELECT id_lectura AS id_lectura_txt, modulo AS modulo_txt, hora AS hora_txt,
  CASE WHEN {parse_integer('id_lectura')} IS NULL THEN 'sin_id'
       WHEN {parse_integer('modulo', 'INTEGER')} IS NULL THEN 'sin_modulo'
       WHEN {parse_timestamp('hora')} IS NULL THEN 'sin_hora' END AS motivo FROM lecturas_crudas)
SELECT * FROM r WHERE motivo IS NOT NULL"""
