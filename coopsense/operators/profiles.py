"""Baseline profiles of valid readings that anomalies are read against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopsense.functions.features import hour_of_day, is_finite
from coopsense.schema import SENSORS


def hourly_sensor_profile(valid: DataFrame) -> DataFrame:
    """Per hour of day: readings and the mean of each sensor over its finite values."""
    return (valid.groupBy(hour_of_day("hora").alias("hora_dia"))
            .agg(F.count("*").cast("bigint").alias("lecturas"),
                 *[F.avg(F.when(is_finite(s), F.col(s))).alias(s) for s in SENSORS])
            .orderBy("hora_dia"))
