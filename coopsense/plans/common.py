"""Shared plumbing for the jobs: table paths, cached stages, output folders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from coopsense.operators.cleaning import drop_duplicate_readings, filter_valid_ranges
from coopsense.operators.features import complete_features, derive_features
from coopsense.operators.ordering import add_sequence_bucket, range_count
from coopsense.schema import SEQUENCE_ORDER
from coopsense.session import shared_dir, work_dir
from coopsense.sources.tables import read_readings, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "lecturas"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def settled(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder, to append and return exactly these."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def valid_readings_of(raw: DataFrame) -> DataFrame:
    """Distinct readings with plausible values, cached: several passes read them."""
    return filter_valid_ranges(drop_duplicate_readings(raw)).persist(StorageLevel.MEMORY_AND_DISK)


def training_features_of(raw: DataFrame, partition_cols: tuple = (), required: bool = False) -> DataFrame:
    """Complete training features of stored readings, cached for the fit and score passes.

    ``required`` makes it an error that no valid reading remains, for jobs that fit a model.
    """
    buckets = range_count(raw)
    valid = add_sequence_bucket(filter_valid_ranges(raw), [*partition_cols, *SEQUENCE_ORDER], buckets, distinct=True)
    if required and valid.isEmpty():
        raise ValueError("no valid readings remain after the range filter")
    return complete_features(derive_features(valid, partition_cols=partition_cols, buckets=buckets)).persist(StorageLevel.MEMORY_AND_DISK)
