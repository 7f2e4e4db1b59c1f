"""Writers: appended tables, report files, and JDBC targets.

Sinks are append-only like the tables they feed. A ``jdbc:`` target writes in
batches and creates the table with the column types analysts expect; a path
target appends Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coopsense.operators.ordering import range_count

ANOMALY_DDL = ("hora TIMESTAMP, modulo VARCHAR(50), temperatura FLOAT, humedad FLOAT, co FLOAT, co2 FLOAT, "
               "nh3 FLOAT, anomalia SMALLINT, anomaly_score FLOAT")
ALERT_DDL = ("id_lectura BIGINT, hora TIMESTAMP, modulo VARCHAR(50), temperatura FLOAT, humedad FLOAT, co FLOAT, "
             "co2 FLOAT, nh3 FLOAT, anomaly_score FLOAT, detectado_en TIMESTAMP")


def append_rows(df: DataFrame, target: str, table: str | None = None, batch_size: int = 5000,
                column_types: str | None = None, fmt: str = "parquet", **options) -> None:
    """Append ``df`` to a table, creating it when absent."""
    if target.startswith("jdbc:"):
        writer = (df.write.format("jdbc").mode("append").option("url", target).option("dbtable", table)
                  .option("batchsize", str(batch_size)))
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    df.write.mode("append").format(fmt).save(target)


def append_readings(df: DataFrame, target: str, table: str = "lecturas", **options) -> None:
    """Append typed readings to the stored readings table."""
    append_rows(df, target, table, batch_size=5000, **options)


def append_anomalies(df: DataFrame, target: str, table: str = "anomalias_detectadas", **options) -> None:
    """Append flagged history rows to the anomalies table."""
    append_rows(df, target, table, batch_size=1000, column_types=ANOMALY_DDL, **options)


def append_alerts(df: DataFrame, target: str, table: str = "alertas_tiempo_real", **options) -> None:
    """Append stamped live alerts."""
    append_rows(df, target, table, batch_size=500, column_types=ALERT_DDL, **options)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list[str] | None = None) -> None:
    """Write a new result table, optionally range-sorted (e.g. time order); an existing path is an error."""
    out = df
    if sort_by:
        ranges = range_count(df)
        usual = ranges == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.orderBy(*sort_by) if usual else df.repartitionByRange(ranges, *sort_by).sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").format(fmt).option("header", "true").save(path)


#: U+FEFF, which spreadsheets take as the sign of UTF-8 when a file starts with it.
BYTE_ORDER_MARK = "\ufeff"


def write_report(df: DataFrame, folder: str, name: str) -> str:
    """Write one small report table as a single CSV file with a byte-order mark and a header; an existing path is an error."""
    path = f"{folder.rstrip('/')}/{name}"
    marked = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    marked.coalesce(1).write.mode("errorifexists").option("header", "true").option("encoding", "UTF-8").csv(path)
    return path
