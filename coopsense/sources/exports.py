"""Raw readings exports: CSV (or any text table) with loosely formatted values.

The export is read with an explicit all-text schema, its header names are
normalized, and every value is parsed with the column expressions of
:mod:`coopsense.functions.parsing`, so one pass over the file types every line
without Python per row.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coopsense.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from coopsense.operators.cleaning import normalize_columns, require_columns
from coopsense.schema import READING_COLUMNS
from coopsense.sources.tables import require_path

KEYS = ["id_lectura", "modulo", "hora"]


def _names(line: str) -> list[str]:
    return [name.strip().strip('"') for name in line.lstrip("\ufeff").split(",")]


def _files_by_header(spark: SparkSession, path: str, encoding: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path``, by the column names of their first line."""
    lines = spark.read.option("encoding", encoding).text(path)
    starts = (lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
              .where("_metadata.file_block_start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")).collect())
    if not starts:
        raise ValueError(f"export {path} is empty")
    found: dict[tuple[str, ...], list[str]] = {}
    for r in sorted(starts):
        found.setdefault(tuple(_names(r["header"])), []).append(unquote(r["file"]))
    return found


def read_export_text(spark: SparkSession, path: str, fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Every line of an export as text columns, names trimmed and lower-cased.

    ``path`` may be a folder of CSV files whose columns differ in order: each
    file is read by its own header, and a column that it lacks is null.
    """
    require_path(spark, path)
    text = lambda names: T.StructType([T.StructField(n, T.StringType()) for n in names])
    if fmt != "csv":
        return normalize_columns(spark.read.schema(text(spark.read.format(fmt).load(path).columns)).format(fmt).load(path))
    reader = spark.read.option("header", "true").option("encoding", encoding).option("mode", "PERMISSIVE") \
        .option("nullValue", None).option("emptyValue", "").option("maxCharsPerColumn", "-1")
    parts = [normalize_columns(reader.schema(text(names)).csv(files)) for names, files in _files_by_header(spark, path, encoding).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def parse_readings(text: DataFrame) -> DataFrame:
    """Type the nine reading columns of an export; unreadable values become null, no line is dropped."""
    text = normalize_columns(text)
    require_columns(text, READING_COLUMNS, keep=False)
    return text.select(
        parse_integer("id_lectura", "bigint").alias("id_lectura"),
        parse_integer("modulo", "int").alias("modulo"),
        parse_timestamp("hora").alias("hora"),
        *[parse_decimal(c).alias(c) for c in ["temperatura", "humedad", "o2", "co", "co2", "nh3"]],
    )


def read_readings_export(spark: SparkSession, path: str, fmt: str = "csv", encoding: str = "UTF-8") -> DataFrame:
    """Read and parse an export into typed reading rows, one per line."""
    return parse_readings(read_export_text(spark, path, fmt, encoding))


def keyed_rows(parsed: DataFrame) -> DataFrame:
    """Rows with an id, a module and a time: what ingest stores."""
    return parsed.dropna(subset=KEYS)


def rejected_rows(text: DataFrame) -> DataFrame:
    """Export lines that ingest drops, with their original key text and the first failing check."""
    text = normalize_columns(text)
    require_columns(text, READING_COLUMNS, keep=False)
    parsed = text.select(
        F.col("id_lectura").alias("id_lectura_txt"), F.col("modulo").alias("modulo_txt"),
        F.col("hora").alias("hora_txt"),
        parse_integer("id_lectura", "bigint").alias("_id"), parse_integer("modulo", "int").alias("_m"),
        parse_timestamp("hora").alias("_h"))
    reason = (F.when(F.col("_id").isNull(), "sin_id").when(F.col("_m").isNull(), "sin_modulo")
              .when(F.col("_h").isNull(), "sin_hora"))
    return (parsed.withColumn("motivo", reason).filter(F.col("motivo").isNotNull())
            .select("id_lectura_txt", "modulo_txt", "hora_txt", "motivo"))
