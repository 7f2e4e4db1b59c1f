"""Readers for stored tables (Parquet by default, any Spark format or JDBC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coopsense.schema import READINGS_SCHEMA


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Full scan of a stored table; Catalyst prunes columns and pushes filters into it.

    ``path`` may also be a ``jdbc:`` URL, with ``table`` and the connection
    settings in ``options`` (``partitionColumn``, bounds and ``numPartitions``
    split the scan over tasks).
    """
    if path.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", path).option("preferTimestampNTZ", "true")
        for key, value in options.items():
            reader = reader.option("dbtable" if key == "table" else key, value)
        return reader.load()
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The stored readings with their declared schema."""
    return read_table(spark, path, fmt, schema=READINGS_SCHEMA if fmt != "jdbc" else None, **options)


def require_path(spark: SparkSession, path: str) -> None:
    """Fail with ``FileNotFoundError`` when ``path`` does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"file not found: {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    try:
        require_path(spark, path)
        return True
    except FileNotFoundError:
        return False
