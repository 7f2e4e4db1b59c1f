"""Report tables over a scored history (label and score per reading).

Each function reads the typed scored rows of :func:`load_scored_results` and
returns a small table. Grouped statistics combine map-side, so the normal
label, which holds almost every row, never gathers in one task; exact
quantiles go through :mod:`coopsense.operators.quantiles`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coopsense.functions.features import hour_of_day, is_missing
from coopsense.functions.parsing import parse_decimal, parse_integer, parse_label, parse_timestamp
from coopsense.operators.ordering import add_sequence_bucket, sequence_positions
from coopsense.operators.quantiles import approx_quantiles, exact_quantiles
from coopsense.schema import (
    FEATURES,
    FIRST_ANOMALIES,
    HISTOGRAM_BINS,
    SCORED_COLUMNS,
    SENSORS,
    SERIES_TARGET,
    TOP_ANOMALIES,
    TOP_MODULES,
)

# Tie-break after the score or time: the id, then the remaining columns.
REST = ["modulo", "hora", "temperatura", "humedad", "co", "co2", "nh3", "anomalia", "anomaly_score"]


def load_scored_results(raw: DataFrame) -> DataFrame:
    """Typed scored rows: the label coerced to 0/1 by truncation, the time text parsed.

    Fails when the ``anomalia`` column is absent. Column names are trimmed and
    lower-cased; other columns pass through unchanged, except that text
    columns (as read from a CSV file) are parsed to their numeric types. No row
    is dropped.
    """
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    if "anomalia" not in raw.columns:
        raise ValueError("scored results need an 'anomalia' column")
    types = dict(raw.dtypes)
    cols = []
    for c in SCORED_COLUMNS:
        if c == "anomalia":
            cols.append(parse_label("anomalia").alias("anomalia"))
        elif c == "hora" and c in raw.columns:
            cols.append((parse_timestamp(c) if types[c] == "string" else F.col(c).cast("timestamp_ntz")).alias(c))
        elif c in raw.columns and types[c] == "string":
            if c == "id_lectura":
                cols.append(parse_integer(c, "bigint").alias(c))
            elif c == "modulo":
                cols.append(parse_integer(c, "int").alias(c))
            else:
                cols.append(parse_decimal(c).alias(c))
        elif c in raw.columns:
            cols.append(F.col(c))
    return raw.select(*cols)


def flagged(scored: DataFrame, label: int = 1) -> DataFrame:
    """Rows with the given label."""
    return scored.filter(F.col("anomalia") == label)


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Rows total, normales, anomalias (the sum of labels) and porcentaje_anomalias."""
    agg = scored.agg(F.count("*").alias("total"), F.coalesce(F.sum("anomalia"), F.lit(0)).alias("anomalias"))
    pct = F.when(F.col("total") > 0, F.bround(F.lit(100.0) * F.col("anomalias") / F.col("total"), 4)).otherwise(0.0)
    wide = agg.select(F.col("total").cast("double").alias("total"),
                      (F.col("total") - F.col("anomalias")).cast("double").alias("normales"),
                      F.col("anomalias").cast("double").alias("anomalias"),
                      pct.cast("double").alias("porcentaje_anomalias"))
    return wide.unpivot([], ["total", "normales", "anomalias", "porcentaje_anomalias"], "metrica", "valor")


def label_counts(scored: DataFrame) -> DataFrame:
    """Exactly two rows: rows labelled 0 and rows labelled 1."""
    agg = scored.agg(F.count_if(F.col("anomalia") == 0).alias("c0"), F.count_if(F.col("anomalia") == 1).alias("c1"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit(0).alias("anomalia"), F.col("c0").cast("bigint").alias("cantidad")),
        F.struct(F.lit(1).alias("anomalia"), F.col("c1").cast("bigint").alias("cantidad")))).alias("r")).select("r.*")


def _long_sensors(scored: DataFrame, sensors: list[str], extra: list[str] = ()) -> DataFrame:
    return scored.select("anomalia", *extra, *[F.col(s).cast("double") for s in sensors]).unpivot(
        ["anomalia", *extra], sensors, "variable", "valor")


def _describe_groups(long: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Count, mean, median, sample deviation, min and max of ``value`` per group.
    """
    spark = long.sparkSession
    present = ~is_missing(value)
    v = F.when(present, F.col(value))
    moments = [F.count_if(present).cast("bigint").alias("cuenta"), F.avg(v).alias("media"),
               F.stddev_samp(v).alias("desviacion"), F.min(v).alias("minimo"), F.max(v).alias("maximo")]
    stats = long.groupBy(*groups).agg(*moments)
    med = exact_quantiles(long, groups, value, [0.5])
    schema = long.select(*groups).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    mdf = spark.createDataFrame([(*k, m["q"][0]) for k, m in med.items()], f"{fields}, mediana double")
    cond = reduce(lambda a, b: a & b, [stats[g].eqNullSafe(mdf[g]) for g in groups])
    joined = stats.join(F.broadcast(mdf), cond, "left").select(stats["*"], mdf["mediana"])
    return joined.select(*groups, "cuenta", "media", "mediana", "desviacion", "minimo", "maximo")


def sensor_stats_by_label(scored: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Per label present and sensor: count, mean, median, sample deviation, min, max."""
    sensors = [s for s in (sensors or SENSORS) if s in scored.columns]
    return _describe_groups(_long_sensors(scored, sensors), ["anomalia", "variable"], "valor")


def score_stats_by_label(scored: DataFrame) -> DataFrame:
    """The same six statistics of ``anomaly_score`` per label present."""
    return _describe_groups(scored.select("anomalia", "anomaly_score"), ["anomalia"], "anomaly_score")


def anomalies_by_module(scored: DataFrame) -> DataFrame:
    """Flagged rows per module, largest first; modules without one are absent."""
    return (flagged(scored).filter(F.col("modulo").isNotNull()).groupBy("modulo")
            .agg(F.count("*").cast("bigint").alias("cantidad"))
            .orderBy(F.desc("cantidad"), "modulo"))


def top_modules(scored: DataFrame, k: int = TOP_MODULES) -> DataFrame:
    """The ``k`` modules with most flagged rows, ranked."""
    top = anomalies_by_module(scored).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("cantidad"), "modulo")).cast("int").alias("rango"),
                      "modulo", "cantidad")


def anomalies_by_hour(scored: DataFrame) -> DataFrame:
    """Flagged rows per hour of day with a readable time; empty hours are absent."""
    return (flagged(scored).filter(F.col("hora").isNotNull())
            .groupBy(hour_of_day("hora").alias("hora_dia"))
            .agg(F.count("*").cast("bigint").alias("cantidad")).orderBy("hora_dia"))


def anomalies_by_day(scored: DataFrame) -> DataFrame:
    """Flagged rows per calendar day and module."""
    return (flagged(scored).filter(F.col("hora").isNotNull() & F.col("modulo").isNotNull())
            .groupBy(F.to_date("hora").alias("fecha"), "modulo")
            .agg(F.count("*").cast("bigint").alias("cantidad")).orderBy("fecha", "modulo"))


def anomaly_rate_by_module(scored: DataFrame) -> DataFrame:
    """Per module: rows, flagged rows and their percentage (4 decimals, halves to even)."""
    return (scored.filter(F.col("modulo").isNotNull()).groupBy("modulo")
            .agg(F.count("*").cast("bigint").alias("filas"),
                 F.count_if(F.col("anomalia") == 1).cast("bigint").alias("anomalias"))
            .withColumn("porcentaje", F.bround(F.lit(100.0) * F.col("anomalias") / F.col("filas"), 4).cast("double"))
            .orderBy("modulo"))


def feature_deviation(zscores: DataFrame, scored: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean absolute z-score of each feature over flagged ids, largest first."""
    features = features or FEATURES
    ids = flagged(scored).select("id_lectura").filter(F.col("id_lectura").isNotNull()).distinct()
    rows = zscores.join(ids, "id_lectura", "left_semi")
    wide = rows.agg(*[F.avg(F.abs(F.col(c).cast("double"))).alias(c) for c in features])
    return (wide.unpivot([], features, "variable", "promedio_abs_zscore")
            .orderBy(F.desc_nulls_last("promedio_abs_zscore"), "variable"))


def score_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over the score range; empty bins are kept, the last bin is closed."""
    spark = scored.sparkSession
    scores = scored.select(F.col("anomaly_score").cast("double").alias("v")).filter(~is_missing("v"))
    r = scores.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = (0.0, 1.0) if r["lo"] is None else (float(r["lo"]), float(r["hi"]))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = hi - lo
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = scores.groupBy(idx.alias("bin")).agg(F.count("*").alias("cantidad"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("desde"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width) / F.lit(float(bins))).alias("hasta"),
                    F.coalesce("cantidad", F.lit(0)).cast("bigint").alias("cantidad"))
            .orderBy("bin"))


def box_stats(scored: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Quartiles and whiskers per sensor and label (0 and 1).

    Whiskers are the furthest values within 1.5 interquartile ranges of the box.
    A sensor with no value for one of the labels is skipped.
    """
    spark = scored.sparkSession
    sensors = [s for s in (sensors or SENSORS) if s in scored.columns]
    long = _long_sensors(scored.filter(F.col("anomalia").isin(0, 1)), sensors).filter(~is_missing("valor"))
    q = exact_quantiles(long, ["variable", "anomalia"], "valor", [0.25, 0.5, 0.75])
    keep = [s for s in sensors if (s, 0) in q and (s, 1) in q]
    rows = []
    for s in keep:
        for label in (0, 1):
            q1, med, q3 = q[(s, label)]["q"]
            iqr = q3 - q1
            rows.append((s, label, q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    limits = spark.createDataFrame(rows, "variable string, anomalia int, q1 double, mediana double, q3 double, "
                                         "_low double, _high double")
    whiskers = (long.join(F.broadcast(limits), ["variable", "anomalia"])
                .groupBy("variable", "anomalia")
                .agg(F.min(F.when(F.col("valor") >= F.col("_low"), F.col("valor"))).alias("bigote_inf"),
                     F.max(F.when(F.col("valor") <= F.col("_high"), F.col("valor"))).alias("bigote_sup")))
    return (limits.join(whiskers, ["variable", "anomalia"], "left")
            .select("variable", "anomalia", "q1", "mediana", "q3", "bigote_inf", "bigote_sup")
            .orderBy("variable", "anomalia"))


def box_outliers(scored: DataFrame, sensors: list[str] | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Individual sensor values beyond the whiskers of :func:`box_stats`."""
    stats = stats if stats is not None else box_stats(scored, sensors)
    sensors = [s for s in (sensors or SENSORS) if s in scored.columns]
    limits = stats.select("variable", "anomalia", "bigote_inf", "bigote_sup").collect()
    spark = scored.sparkSession
    ldf = spark.createDataFrame([tuple(r) for r in limits],
                                "variable string, anomalia int, bigote_inf double, bigote_sup double")
    long = _long_sensors(scored.filter(F.col("anomalia").isin(0, 1)), sensors, ["id_lectura"]) \
        .filter(~is_missing("valor"))
    return (long.join(F.broadcast(ldf), ["variable", "anomalia"])
            .filter((F.col("valor") < F.col("bigote_inf")) | (F.col("valor") > F.col("bigote_sup")))
            .select("id_lectura", "anomalia", "variable", "valor"))


def top_anomalies(scored: DataFrame, k: int = TOP_ANOMALIES) -> DataFrame:
    """The ``k`` flagged rows with the lowest score, ranked, all columns."""
    order = [F.asc_nulls_last("anomaly_score")] + [F.asc_nulls_last(c) for c in ["id_lectura", *REST]
                                                   if c != "anomaly_score" and c in scored.columns]
    top = flagged(scored).orderBy(*order).limit(k)
    cols = [c for c in SCORED_COLUMNS if c in scored.columns]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rango"), *cols)


def first_anomalies(scored: DataFrame, k: int = FIRST_ANOMALIES) -> DataFrame:
    """The ``k`` earliest flagged rows with a time, as the detection run lists them."""
    order = [F.asc("hora"), F.asc("id_lectura")] + [F.asc_nulls_last(c) for c in REST if c != "hora"]
    top = flagged(scored).filter(F.col("hora").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rango"),
                      "hora", "modulo", *SENSORS, "anomaly_score")


def top_anomalies_per_module(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per module, its ``k`` flagged rows with the lowest scores.

    ``row_number() <= k`` is planned with a map-side group limit, so a busy
    module contributes at most ``k`` rows per task to the shuffle.
    """
    order = [F.asc("anomaly_score"), F.asc("id_lectura")] + [F.asc_nulls_last(c) for c in REST
                                                            if c not in ("anomaly_score", "modulo")]
    w = Window.partitionBy("modulo").orderBy(*order)
    rows = flagged(scored).filter(F.col("modulo").isNotNull() & F.col("anomaly_score").isNotNull())
    return (rows.withColumn("rango", F.row_number().over(w).cast("int")).filter(F.col("rango") <= k)
            .select("modulo", "rango", "id_lectura", "hora", "anomaly_score"))


def downsample_series(scored: DataFrame, target: int = SERIES_TARGET, buckets: int | None = None) -> DataFrame:
    """Time-ordered rows thinned to every ``n // target``-th position when above ``target``.

    Positions come from ranks within ranges of the order plus the counts of
    earlier ranges, so no single task orders the whole series.
    """
    rows = scored.filter(F.col("hora").isNotNull()).select("id_lectura", "hora", *SENSORS, "anomalia",
                                                           *[c for c in ["modulo", "anomaly_score"]
                                                             if c in scored.columns])
    order = [F.asc("hora"), F.asc("id_lectura")] + [F.asc_nulls_last(c) for c in REST
                                                    if c != "hora" and c in rows.columns]
    bucketed = add_sequence_bucket(rows, order, buckets, repeats=True)
    n = bucketed.count()
    step = n // target if n > target else 1
    placed = sequence_positions(bucketed, order)
    if step > 1:
        placed = placed.filter(F.col("posicion") % F.lit(step) == 0)
    return placed.select("posicion", "id_lectura", "hora", *SENSORS, "anomalia")


def approx_sensor_quartiles_by_label(scored: DataFrame, sensors: list[str] | None = None,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per label (0 and 1) and sensor, with exact counts."""
    sensors = [s for s in (sensors or SENSORS) if s in scored.columns]
    long = _long_sensors(scored.filter(F.col("anomalia").isin(0, 1)), sensors)
    q = approx_quantiles(long, ["anomalia", "variable"], "valor", [0.25, 0.5, 0.75], accuracy)
    return q.select("anomalia", "variable", "cuenta", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def anomalies_to_publish(scored: DataFrame) -> DataFrame:
    """The flagged rows in the anomalies table layout; the module is stored as text."""
    return flagged(scored).select("hora", F.col("modulo").cast("string").alias("modulo"), *SENSORS,
                                  F.col("anomalia").cast("int").alias("anomalia"), "anomaly_score")


def explain_flagged(zscores: DataFrame, scored: DataFrame, features: list[str] | None = None) -> DataFrame:
    """For each flagged row of z-scores, the feature furthest from normal and its signed z-score; the first one on a tie."""
    features = features or FEATURES
    rows = zscores.join(flagged(scored).select("id_lectura").distinct(), "id_lectura", "left_semi")
    sizes = F.array(*[F.when(~is_missing(c), F.struct(F.abs(F.col(c)).alias("size"), F.lit(-i).alias("first"), F.lit(c).alias("variable"), F.col(c).alias("zscore")))
                      for i, c in enumerate(features)])
    return rows.select("id_lectura", F.array_max(sizes).alias("top")).select("id_lectura", "top.variable", "top.zscore")
