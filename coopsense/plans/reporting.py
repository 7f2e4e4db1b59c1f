"""Report jobs over the scored history file, and the report writer.

Every job reads the scored history through :func:`load_scored_results`, which
coerces the label text and the time text the way the report expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coopsense.operators import reports as rp
from coopsense.operators.forest import forest_from_tables, score_rows
from coopsense.plans.common import output_dir, settled, table, table_path
from coopsense.schema import FEATURES, SENSORS
from coopsense.sources.sinks import append_anomalies, write_report, write_table
from coopsense.sources.tables import read_table, require_path

REPORT_TABLES = [
    "01_resumen_general", "02_estadisticas_variables", "03_top_50_anomalias", "04_estadisticas_score",
    "05_anomalias_por_modulo", "06_anomalias_por_hora", "07_variables_mas_alejadas",
]


def scored_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a scored history file into typed rows; fails when it or its label column is missing."""
    require_path(spark, path)
    options = {"header": "true"} if fmt == "csv" else {}
    return rp.load_scored_results(read_table(spark, path, fmt, **options))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_results(spark, table_path(data_dir, "resultados_anomalias"))


def _published(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, "report", out_dir)
    df = df.persist()  # a few rows, written and returned
    write_report(df, out, name)
    return df


def load_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored history as typed rows, nothing dropped."""
    return _scored(spark, data_dir)


def anomaly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total, normal and flagged rows and the flagged percentage; written as report table 01."""
    return _published(spark, rp.anomaly_summary(_scored(spark, data_dir)), REPORT_TABLES[0], out_dir)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows labelled normal and flagged, for the bar chart."""
    return rp.label_counts(_scored(spark, data_dir))


def sensor_stats_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sensor statistics per label; written as report table 02."""
    return _published(spark, rp.sensor_stats_by_label(_scored(spark, data_dir)), REPORT_TABLES[1], out_dir)


def top_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 50 lowest-scored flagged rows; written as report table 03."""
    return _published(spark, rp.top_anomalies(_scored(spark, data_dir)), REPORT_TABLES[2], out_dir)


def score_stats_by_label(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score statistics per label; written as report table 04."""
    return _published(spark, rp.score_stats_by_label(_scored(spark, data_dir)), REPORT_TABLES[3], out_dir)


def anomalies_by_module(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagged rows per module; written as report table 05."""
    return _published(spark, rp.anomalies_by_module(_scored(spark, data_dir)), REPORT_TABLES[4], out_dir)


def anomalies_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagged rows per hour of day; written as report table 06."""
    return _published(spark, rp.anomalies_by_hour(_scored(spark, data_dir)), REPORT_TABLES[5], out_dir)


def feature_deviation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features ranked by mean absolute z-score over flagged ids; written as report table 07."""
    z = table(spark, data_dir, "datos_normalizados")
    return _published(spark, rp.feature_deviation(z, _scored(spark, data_dir)), REPORT_TABLES[6], out_dir)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty equal-width score bins."""
    return rp.score_histogram(_scored(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per sensor and label."""
    return rp.box_stats(_scored(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor values beyond the box-plot whiskers."""
    return rp.box_outliers(_scored(spark, data_dir))


def top_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 modules with the most flagged rows."""
    return rp.top_modules(_scored(spark, data_dir))


def first_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 earliest flagged rows."""
    return rp.first_anomalies(_scored(spark, data_dir))


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-ordered series thinned to about 30,000 points."""
    return rp.downsample_series(_scored(spark, data_dir))


def top_anomalies_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each module's five lowest-scored flagged rows."""
    return rp.top_anomalies_per_module(_scored(spark, data_dir))


def anomaly_rate_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged rows per module."""
    return rp.anomaly_rate_by_module(_scored(spark, data_dir))


def anomalies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows per calendar day and module."""
    return rp.anomalies_by_day(_scored(spark, data_dir))


def approx_sensor_quartiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sensor quartiles per label from mergeable sketches."""
    return rp.approx_sensor_quartiles_by_label(_scored(spark, data_dir))


def append_flagged_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the flagged scored rows to the anomalies table and return exactly what was appended."""
    out = output_dir(spark, "append_flagged_anomalies", out_dir)
    rows = settled(rp.anomalies_to_publish(_scored(spark, data_dir)))
    append_anomalies(rows, f"{out}/anomalias_detectadas")
    return rows


#: What each report is made from: the columns that the scored table must have, one of them at least where it says "any".
REPORTS = {
    REPORT_TABLES[0]: (all, ["anomalia"], rp.anomaly_summary),
    REPORT_TABLES[1]: (any, SENSORS, rp.sensor_stats_by_label),
    REPORT_TABLES[2]: (all, ["anomaly_score"], rp.top_anomalies),
    REPORT_TABLES[3]: (all, ["anomaly_score"], rp.score_stats_by_label),
    REPORT_TABLES[4]: (all, ["modulo"], rp.anomalies_by_module),
    REPORT_TABLES[5]: (all, ["hora"], rp.anomalies_by_hour),
}


def report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven report tables for the stored scored history and list them with their row counts."""
    out = output_dir(spark, "report_tables", out_dir)
    written = report(spark, table_path(data_dir, "resultados_anomalias"), table_path(data_dir, "datos_normalizados"),
                     out)
    rows = [(name, _rows_written(spark, path)) for name, path in sorted(written.items())]
    return spark.createDataFrame(rows, "tabla string, filas bigint")


def _rows_written(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", "true").csv(path).count()


def report(spark: SparkSession, scored_path: str, zscores_path: str | None, out_dir: str,
           fmt: str = "parquet") -> dict[str, str]:
    """Write the reports that the columns of a scored history (and its z-scores, when given) allow; returns their paths by name."""
    scored = scored_results(spark, scored_path, fmt).persist()
    tables = {name: make(scored) for name, (enough, needed, make) in REPORTS.items() if enough(c in scored.columns for c in needed)}
    if zscores_path:
        options = {"header": "true", "inferSchema": "true"} if fmt == "csv" else {}
        z = read_table(spark, zscores_path, fmt, **options)
        features = [c for c in FEATURES if c in z.columns]
        if features and "id_lectura" in z.columns and "id_lectura" in scored.columns:
            tables[REPORT_TABLES[6]] = rp.feature_deviation(z, scored, features)
    written = {name: write_report(df, out_dir, name) for name, df in tables.items()}
    scored.unpersist()
    return written


def report_scored_zscores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the stored z-scores with the saved forest and write every report that their columns allow.

    Lists all seven reports: whether each was written, and its rows.
    """
    out = output_dir(spark, "report_scored_zscores", out_dir)
    forest = forest_from_tables(table(spark, data_dir, "bosque_nodos"), table(spark, data_dir, "bosque_meta"))
    z = table(spark, data_dir, "datos_normalizados")
    scored = f"{out}/resultados"
    write_table(score_rows(z, forest, keep=z.columns).drop("longitud_media", "raw_score"), scored)
    written = report(spark, scored, scored, out)
    rows = [(name, name in written, _rows_written(spark, written[name]) if name in written else None) for name in REPORT_TABLES]
    return spark.createDataFrame(rows, "informe string, escrito boolean, filas bigint")


def explain_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature furthest from normal of each flagged reading."""
    return rp.explain_flagged(table(spark, data_dir, "datos_normalizados"), _scored(spark, data_dir))
