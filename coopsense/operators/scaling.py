"""Standardization: fit mean and population deviation, apply them, describe results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopsense.functions.features import is_missing
from coopsense.operators.quantiles import exact_quantiles
from coopsense.schema import FEATURES

SCALER_SCHEMA = "feature string, mean double, std double"


def fit_scaler(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and population standard deviation per feature; a deviation of 0 becomes 1.

    One aggregation pass; only the 2 x 11 numbers reach the driver. Fails when
    there is no row to fit on.
    """
    features = features or FEATURES
    aggs = [F.count("*").alias("_n")]
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    if row is None or row["_n"] == 0:
        raise ValueError("no training rows to fit the scaler on")
    params = []
    for c in features:
        std = row[f"{c}__s"]
        params.append((c, float(row[f"{c}__m"]), 1.0 if not std else float(std)))
    return df.sparkSession.createDataFrame(params, SCALER_SCHEMA)


def scaler_params(params: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted parameters as ``{feature: (mean, std)}`` (a few rows, collected once)."""
    return {r["feature"]: (float(r["mean"]), float(r["std"])) for r in params.collect()}


def apply_scaler(df: DataFrame, params: DataFrame | dict, features: list[str] | None = None,
                 keep: list[str] | tuple = ("id_lectura",)) -> DataFrame:
    """``(value - mean) / std`` per feature, matched by feature name, as doubles."""
    features = features or FEATURES
    p = params if isinstance(params, dict) else scaler_params(params)
    missing = [c for c in features if c not in p]
    if missing:
        raise ValueError(f"scaler has no parameters for {missing}")
    cols = [F.col(c) for c in keep]
    cols += [((F.col(c).cast("double") - F.lit(p[c][0])) / F.lit(p[c][1])).alias(c) for c in features]
    return df.select(*cols)


def standardized_columns(params: DataFrame | dict, features: list[str] | None = None) -> list:
    """Column expressions ``(value - mean) / std`` per feature, in order."""
    features = features or FEATURES
    p = params if isinstance(params, dict) else scaler_params(params)
    missing = [c for c in features if c not in p]
    if missing:
        raise ValueError(f"scaler has no parameters for {missing}")
    return [((F.col(c).cast("double") - F.lit(p[c][0])) / F.lit(p[c][1])).alias(c) for c in features]


def describe_columns(df: DataFrame, columns: list[str], spark: SparkSession | None = None,
                     name: str = "feature") -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles, max.
    """
    spark = spark or df.sparkSession
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("v"))
                                         for c in columns])).alias("r")).select("r.*")
    moments = (long.filter(~is_missing("v")).groupBy(name)
               .agg(F.count("v").cast("bigint").alias("cuenta"), F.avg("v").alias("media"),
                    F.stddev_samp("v").alias("desviacion"), F.min("v").alias("minimo"), F.max("v").alias("maximo")))
    q = exact_quantiles(long, [name], "v", [0.25, 0.5, 0.75])
    qdf = spark.createDataFrame([(k[0], *v["q"]) for k, v in q.items()] or [],
                                f"{name} string, q25 double, q50 double, q75 double")
    out = (spark.createDataFrame([(c, i) for i, c in enumerate(columns)], f"{name} string, _ord int")
           .join(moments, name, "left").join(qdf, name, "left").orderBy("_ord"))
    return out.select(name, F.coalesce("cuenta", F.lit(0).cast("bigint")).alias("cuenta"), "media", "desviacion",
                      "minimo", "q25", "q50", "q75", "maximo")
