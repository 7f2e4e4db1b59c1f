"""Ingest jobs for raw readings exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coopsense.plans.common import output_dir, readings, settled, table_path
from coopsense.sources.exports import keyed_rows, parse_readings, read_export_text, rejected_rows
from coopsense.sources.sinks import append_readings, append_rows
from coopsense.sources.tables import path_exists

EXPORT = "lecturas_crudas"


def _export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_text(spark, table_path(data_dir, EXPORT), fmt="parquet")


def ingest(spark: SparkSession, export_path: str, target: str, fmt: str = "csv") -> DataFrame:
    """Parse an export, drop lines without id, module or time, append the rest to ``target``."""
    rows = keyed_rows(parse_readings(read_export_text(spark, export_path, fmt)))
    append_readings(rows, target)
    return rows


def read_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the raw export as typed reading columns; unreadable values are null."""
    return parse_readings(_export_text(spark, data_dir))


def ingest_readings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the export's keyed lines to a readings table and return exactly the appended rows."""
    out = output_dir(spark, "ingest_readings_csv", out_dir)
    target = f"{out}/lecturas"
    rows = settled(keyed_rows(parse_readings(_export_text(spark, data_dir))))
    append_readings(rows, target)
    return rows


def new_rows(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Export rows whose id is not stored yet, identical rows kept once."""
    return parsed.join(stored.select("id_lectura"), "id_lectura", "left_anti").dropDuplicates()


def merge_into(spark: SparkSession, parsed: DataFrame, target: str) -> DataFrame:
    """Append to ``target`` only rows whose id it does not hold; rerunning adds nothing."""
    stored = spark.read.parquet(target) if path_exists(spark, target) else None
    rows = new_rows(parsed, stored) if stored is not None else parsed.dropDuplicates()
    append_readings(rows, target)
    return rows


def merge_new_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the export to the stored readings without re-storing known ids or identical lines; a rerun adds nothing."""
    out = output_dir(spark, "merge_new_readings", out_dir)
    parsed = keyed_rows(parse_readings(_export_text(spark, data_dir)))
    rows = new_rows(parsed, readings(spark, data_dir))
    target = f"{out}/lecturas_nuevas"
    if path_exists(spark, target):
        rows = new_rows(rows, spark.read.parquet(target))
    rows = settled(rows)
    append_readings(rows, target)
    return rows


def rejected_csv_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export lines ingest drops, with their original key text and the reason; written to quarantine."""
    out = output_dir(spark, "rejected_csv_rows", out_dir)
    rows = settled(rejected_rows(_export_text(spark, data_dir)))
    append_rows(rows, f"{out}/cuarentena")
    return rows
