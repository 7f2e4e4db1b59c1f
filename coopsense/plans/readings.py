"""Jobs over the stored readings: cleaning, data quality and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coopsense.operators import cleaning, spells
from coopsense.operators.features import derive_features, feature_null_profile as _feature_nulls
from coopsense.operators.profiles import hourly_sensor_profile as _hourly_profile
from coopsense.plans.common import readings, training_features_of, valid_readings_of


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings without whole-row repeats."""
    return cleaning.drop_duplicate_readings(readings(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings whose five sensors are plausible; o2 dropped."""
    return cleaning.filter_valid_ranges(cleaning.drop_duplicate_readings(readings(spark, data_dir)))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 features of every complete valid reading over the global time order."""
    return training_features_of(readings(spark, data_dir))


def module_partitioned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same features with each module as its own sequence."""
    return training_features_of(readings(spark, data_dir), partition_cols=("modulo",))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as loaded, after distinct, after the range filter and with complete features."""
    raw = readings(spark, data_dir)
    distinct = cleaning.drop_duplicate_readings(raw)
    valid = valid_readings_of(raw)
    return cleaning.stage_counts([
        ("cargadas", raw), ("sin_duplicados", distinct), ("rangos_validos", valid),
        ("features_completas", training_features_of(raw)),
    ])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing values per stored column."""
    return cleaning.null_profile(readings(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per derived feature before incomplete rows are dropped."""
    valid = valid_readings_of(readings(spark, data_dir))
    return _feature_nulls(derive_features(valid))


def range_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plausibility rule rejects how many distinct readings, per sensor."""
    return cleaning.range_violation_counts(cleaning.drop_duplicate_readings(readings(spark, data_dir)))


def conflicting_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids stored with more than one different row."""
    return cleaning.conflicting_reading_ids(readings(spark, data_dir))


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical readings stored under more than one id."""
    return cleaning.resent_readings(readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after later-measured ones, with the delay in seconds."""
    return cleaning.late_arrivals(readings(spark, data_dir))


def invalid_share_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct readings per module that fail the plausibility test."""
    return cleaning.invalid_share_by_module(cleaning.drop_duplicate_readings(readings(spark, data_dir)))


def hourly_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each sensor per hour of day over the valid readings."""
    return _hourly_profile(valid_readings(spark, data_dir))


def module_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than an hour in which a module sent no reading."""
    return spells.module_outages(readings(spark, data_dir))
