"""Cleaning and data-quality operators over stored readings.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation; aggregations
combine map-side before they shuffle, so a key (or a group of copies) that
holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopsense.functions.features import is_missing
from coopsense.operators.ordering import add_sequence_bucket
from coopsense.schema import READING_COLUMNS, SENSORS, UNUSED_SENSORS, VALID_RANGES


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def require_columns(df: DataFrame, names: list[str], keep: bool = True) -> DataFrame:
    """Fail naming the missing columns; otherwise keep exactly ``names`` in order."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*names) if keep else df


def drop_missing_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop rows with a null id, module or time; null sensors survive."""
    return df.dropna(subset=keys or ["id_lectura", "modulo", "hora"])


def drop_duplicate_readings(df: DataFrame) -> DataFrame:
    """Whole-row distinct over every column.

    Null equals null and NaN equals NaN, so equal readings stored under two
    ids, or one id stored with two versions, all stay.
    """
    return df.dropDuplicates()


def valid_range_condition() -> Column:
    """Plausibility test of the five sensors; null and NaN fail, +inf passes the gas tests."""
    tests = []
    for name, (lo, hi) in VALID_RANGES.items():
        c = F.col(name)
        test = c.isNotNull() & ~F.isnan(c)
        if lo is not None:
            test = test & (c >= F.lit(lo))
        if hi is not None:
            test = test & (c <= F.lit(hi))
        tests.append(test)
    return reduce(lambda a, b: a & b, tests)


def filter_valid_ranges(df: DataFrame) -> DataFrame:
    """Keep plausible readings and drop the never-filled oxygen column."""
    return df.filter(valid_range_condition()).drop(*[c for c in UNUSED_SENSORS if c in df.columns])


def invalid_share_by_module(df: DataFrame) -> DataFrame:
    """Per module: readings, readings failing the plausibility test, and their percentage.

    A module whose share stands out points at a faulty sensor rather than at
    the air in the house.
    """
    return (df.groupBy("modulo")
            .agg(F.count("*").cast("bigint").alias("lecturas"),
                 F.count_if(~valid_range_condition()).cast("bigint").alias("invalidas"))
            .withColumn("porcentaje", F.bround(F.lit(100.0) * F.col("invalidas") / F.col("lecturas"), 4))
            .orderBy("modulo"))


def range_violation_counts(df: DataFrame) -> DataFrame:
    """Per sensor: missing values and values below / above the plausible range."""
    aggs = []
    for name, (lo, hi) in VALID_RANGES.items():
        c = F.col(name)
        present = ~is_missing(c)
        aggs.append(F.count_if(is_missing(c)).alias(f"{name}__faltantes"))
        aggs.append((F.count_if(present & (c < F.lit(lo))) if lo is not None else F.lit(0)).alias(f"{name}__bajo"))
        aggs.append((F.count_if(present & (c > F.lit(hi))) if hi is not None else F.lit(0)).alias(f"{name}__alto"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("sensor"),
                     F.col(f"{name}__faltantes").cast("bigint").alias("faltantes"),
                     F.col(f"{name}__bajo").cast("bigint").alias("bajo"),
                     F.col(f"{name}__alto").cast("bigint").alias("alto")) for name in VALID_RANGES]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: values present and values missing (null, or NaN for floating columns)."""
    columns = columns or list(df.columns)
    types = dict(df.dtypes)
    aggs = []
    for name in columns:
        c = F.col(name)
        missing = is_missing(c) if types[name] in ("double", "float") else c.isNull()
        aggs.append(F.count_if(~missing).alias(f"{name}__p"))
        aggs.append(F.count_if(missing).alias(f"{name}__f"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("columna"),
                     F.col(f"{name}__p").cast("bigint").alias("presentes"),
                     F.col(f"{name}__f").cast("bigint").alias("faltantes")) for name in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row ``(etapa, filas)`` per named stage."""
    parts = [df.agg(F.count("*").cast("bigint").alias("filas")).select(F.lit(name).alias("etapa"), "filas")
             for name, df in stages]
    return reduce(DataFrame.unionByName, parts)


def conflicting_reading_ids(df: DataFrame) -> DataFrame:
    """Ids stored with at least two different rows: ``versiones`` and ``copias``."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (versions.groupBy("id_lectura")
            .agg(F.count("*").cast("bigint").alias("versiones"), F.sum("_copies").cast("bigint").alias("copias"))
            .filter(F.col("versiones") >= 2))


def resent_readings(df: DataFrame) -> DataFrame:
    """Identical readings (module, time, five sensors) stored under several ids."""
    keys = ["modulo", "hora"] + SENSORS
    per_id = df.select(*keys, "id_lectura").dropDuplicates()
    return (per_id.groupBy(*keys)
            .agg(F.count("*").cast("bigint").alias("ids"), F.min("id_lectura").alias("primer_id"))
            .filter(F.col("ids") >= 2))


def late_arrivals(df: DataFrame, buckets: int | None = None) -> DataFrame:
    """Distinct readings measured before the latest time among all smaller ids.

    ``previo`` is a running maximum of ``hora`` along the id order, taken over
    strictly smaller ids. Rows are first reduced to one row per id (its latest
    time), so an id stored many times never weighs on one task. The ids are
    bucketed by range; each bucket's maximum is a small table whose prefix
    maxima seed the running maximum inside the bucket. Only readings then found
    late are freed from repeats.
    """
    per_id = df.groupBy("id_lectura").agg(F.max("hora").alias("_hmax"))
    bucketed = add_sequence_bucket(per_id, ["id_lectura"], buckets)
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("_hmax").alias("_bmax"))
    seeds = per_bucket.withColumn(
        "_seed", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmax")
    inside = Window.partitionBy("_bucket").orderBy("id_lectura").rowsBetween(Window.unboundedPreceding, -1)
    previo = (bucketed.withColumn("_within", F.max("_hmax").over(inside))
              .join(F.broadcast(seeds), "_bucket")
              .select("id_lectura", F.greatest("_within", "_seed").alias("previo"))
              .filter(F.col("previo").isNotNull()))
    late = df.join(previo, "id_lectura").filter(F.col("hora") < F.col("previo"))
    return (late.dropDuplicates()
            .select("id_lectura", "modulo", "hora", "previo",
                    F.timestamp_diff("SECOND", F.col("hora"), F.col("previo")).cast("bigint").alias("retraso_s")))


def readings_columns(df: DataFrame) -> DataFrame:
    """Keep the nine reading columns in stored order."""
    return require_columns(df, READING_COLUMNS)
