"""The 11 model features over one time-ordered sequence of valid readings.

``temp_ma5`` and ``co2_ma5`` are means over the current and up to four previous
rows; ``delta_temp`` and ``delta_co2`` compare with the previous row. The
sequence is the global time order of all modules by default; ``partition_cols``
makes each group (a module, a live page) its own sequence.

The windows run per bucket of the sequence (see :mod:`coopsense.operators.ordering`)
with each bucket's four predecessors unioned in, which gives exactly the
result of one global window while spreading the work over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopsense.functions.features import finite_or_null, heat_index, hour_of_day, is_finite, is_missing
from coopsense.operators.ordering import BUCKET, add_sequence_bucket, range_count, with_preceding_rows
from coopsense.schema import FEATURES, SENSORS, SEQUENCE_ORDER

# Rows before the current one that a rolling mean or a delta can see.
LOOKBACK = 4

FEATURE_ROW_COLUMNS = ["id_lectura", "modulo", "hora"] + SENSORS + FEATURES[5:]


def derive_features(valid: DataFrame, partition_cols: list[str] | tuple = (), first_delta: float | None = None,
                    buckets: int | None = None, order: list[str] | None = None, keep: list[str] | tuple = (),
                    repeats: bool = False, whole: bool = False) -> DataFrame:
    """Add the six derived features to valid readings, before any row is dropped.

    ``first_delta`` fills the deltas of a sequence's first row (live scoring uses
    0); by default they stay null. ``keep`` names extra columns to carry along.
    A group may span several buckets, and a bucket may hold many groups. ``valid``
    may bring its buckets; there should be ``buckets`` of them.
    ``repeats`` says that ``valid`` may hold equal rows, as live pages do.
    ``whole`` says that every group fits in a task, so none is cut into buckets.
    """
    order = list(order or SEQUENCE_ORDER)
    groups = list(partition_cols)
    base = list(dict.fromkeys(FEATURE_ROW_COLUMNS[:8] + groups + list(keep)))
    if whole:
        with_context = valid.select(*base, F.lit(0).alias(BUCKET), F.lit(False).alias("_context"))
    else:
        buckets = buckets or range_count(valid)
        if BUCKET in valid.columns:
            bucketed = valid.select(*base, BUCKET)
        else:
            bucketed = add_sequence_bucket(valid.select(*base), [*groups, *order], buckets, repeats)
        # A task gets one bucket; by hash, some would get several and others none.
        with_context = with_preceding_rows(bucketed, order, LOOKBACK, groups).repartitionById(buckets, F.col(BUCKET))

    w = Window.partitionBy(*groups, BUCKET).orderBy(*order)
    frame = w.rowsBetween(-LOOKBACK, 0)
    finite_co2 = F.when(is_finite("co2"), F.col("co2"))
    prev_t = F.lag("temperatura", 1).over(w)
    prev_c = F.lag("co2", 1).over(w)
    if first_delta is None:
        delta_t = F.col("temperatura") - prev_t
        delta_c = F.col("co2") - prev_c
    else:
        delta_t = F.when(prev_t.isNull(), F.lit(float(first_delta))).otherwise(F.col("temperatura") - prev_t)
        delta_c = F.when(prev_c.isNull(), F.lit(float(first_delta))).otherwise(F.col("co2") - prev_c)
    out = (with_context
           .withColumn("temp_ma5", F.avg("temperatura").over(frame))
           .withColumn("co2_ma5", F.avg(finite_co2).over(frame))
           .withColumn("delta_temp", delta_t)
           .withColumn("delta_co2", delta_c)
           .filter(~F.col("_context"))
           .withColumn("hora_dia", hour_of_day("hora"))
           .withColumn("heat_index", heat_index("temperatura", "humedad")))
    extra = [c for c in dict.fromkeys(groups + list(keep)) if c not in FEATURE_ROW_COLUMNS]
    return out.select(*FEATURE_ROW_COLUMNS, *extra)


def null_infinities(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Infinite feature values become null."""
    columns = columns or FEATURES
    return df.select(*[finite_or_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def complete_features(df: DataFrame) -> DataFrame:
    """Rows whose 11 features are all finite.

    The same as turning infinities into null and dropping rows with a missing
    feature, since a kept row then holds no null, NaN or infinity.
    """
    return df.filter(reduce(lambda a, b: a & b, [is_finite(c) for c in FEATURES]))


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Per feature, the rows where it is missing after infinities become null."""
    cleaned = null_infinities(features)
    wide = cleaned.agg(*[F.count_if(is_missing(c)).cast("bigint").alias(c) for c in FEATURES])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("nulos")) for c in FEATURES]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def history_around(valid: DataFrame, new: DataFrame, rows: int = LOOKBACK) -> DataFrame:
    """The distinct stored readings that the features of ``new`` can see.

    Those from the first to the last time of ``new``, and the ``rows`` readings
    before; these are sought in ever longer stretches, so older history is not read.
    """
    first, last = new.agg(F.min("hora"), F.max("hora")).first()
    if first is None:
        return valid.limit(0)
    during = valid.filter(F.col("hora").between(F.lit(first), F.lit(last))).dropDuplicates()
    earlier, hours = valid.filter(F.col("hora") < F.lit(first)), 1
    order = [F.col(c).desc() for c in SEQUENCE_ORDER]
    while True:
        near = earlier.filter(F.col("hora") >= F.lit(first) - F.expr(f"interval {hours} hours")).dropDuplicates().orderBy(*order).limit(rows)
        if near.count() == rows or hours > 10**6:
            return during.unionByName(near)
        hours *= 16
