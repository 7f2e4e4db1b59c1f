"""The live alert sink and the position live scoring resumes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopsense.functions.features import seconds_between
from coopsense.functions.parsing import parse_whole_number
from coopsense.operators.quantiles import exact_quantiles
from coopsense.schema import CONTEXT_ROWS, PAGE_SIZE, SENSORS

ALERT_COLUMNS = ["id", "id_lectura", "hora", "modulo", "temperatura", "humedad", "co", "co2", "nh3",
                 "anomaly_score", "detectado_en"]


#: Cells in which a range of ids is counted.
ID_CELLS = 1024


def high_water_mark(df: DataFrame, col: str = "id_lectura") -> int:
    """Largest non-null value of ``col``, or 0 for an empty table."""
    value = df.agg(F.max(col)).first()[0]
    return 0 if value is None else int(value)


def restart_cursor(alerts: DataFrame) -> DataFrame:
    """One row: the largest alerted reading id, or 0."""
    return alerts.agg(F.coalesce(F.max("id_lectura"), F.lit(0)).cast("bigint").alias("cursor"))


def pending_readings(readings: DataFrame, cursor: int) -> DataFrame:
    """Stored readings above the cursor (the live backlog); the id test reaches the scan."""
    return readings.filter(F.col("id_lectura") > F.lit(int(cursor)))


def nth_distinct_id(readings: DataFrame, cursor: int, n: int, above: bool = True) -> int | None:
    """The ``n``-th distinct id above ``cursor`` (or at and below it, downwards); the last one if there are fewer.

    Ids are counted in a window next to the cursor, in at most ``ID_CELLS``
    equal cells, then again inside the cell that holds the ``n``-th. The window
    grows while it holds too few. So a scan reads only that range of ids, and
    the driver receives one count per cell.
    """
    key, sign, wanted = F.col("id_lectura"), 1 if above else -1, n
    ahead = readings.select(key).filter(key > F.lit(cursor) if above else key <= F.lit(cursor))
    near, span = (cursor + 1 if above else cursor), 2 * n
    while True:
        far = max(-2**63, min(2**63 - 1, near + sign * (span - 1)))
        width = -(-span // ID_CELLS)
        cells = (ahead.filter(key.between(min(near, far), max(near, far)))
                 .groupBy(F.expr(f"(id_lectura - ({near}L)) * {sign} div {width}L").alias("cell"))
                 .agg(F.count_distinct(key).alias("n"), (F.max(key) if above else F.min(key)).alias("last")).orderBy("cell").collect())
        if sum(r["n"] for r in cells) < wanted:
            beyond = ahead.filter(key > F.lit(far) if above else key < F.lit(far)).agg(F.min(key) if above else F.max(key)).first()[0]
            if beyond is None:
                return cells[-1]["last"] if cells else None
            near, span = (near, span * 16) if cells else (beyond, span)
            continue
        for r in cells:
            if r["n"] >= wanted:
                break
            wanted -= r["n"]
        if r["n"] == wanted:
            return r["last"]
        near, span = near + sign * r["cell"] * width, width


def next_page(readings: DataFrame, cursor: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows of the ``page_size`` smallest distinct ids above the cursor, repeats included."""
    last = nth_distinct_id(readings, cursor, page_size)
    if last is None:
        return readings.limit(0)
    return readings.filter((F.col("id_lectura") > F.lit(int(cursor))) & (F.col("id_lectura") <= F.lit(int(last))))


def context_before(readings: DataFrame, cursor: int, rows: int = CONTEXT_ROWS) -> DataFrame:
    """Rows of the ``rows`` largest distinct ids at or below the cursor, repeats included."""
    first = nth_distinct_id(readings, cursor, rows, above=False)
    if first is None:
        return readings.limit(0)
    return readings.filter((F.col("id_lectura") <= F.lit(int(cursor))) & (F.col("id_lectura") >= F.lit(int(first))))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per reading: its earliest detection (nulls last, then the smallest id), with ``veces``."""
    cols = [c for c in ALERT_COLUMNS if c in alerts.columns]
    rank = F.struct(F.col("detectado_en").isNull(), F.col("detectado_en"), F.col("id"))
    picked = (alerts.filter(F.col("id_lectura").isNotNull()).groupBy("id_lectura")
              .agg(F.min_by(F.struct(*cols), rank).alias("_a"), F.count("*").cast("bigint").alias("veces")))
    return picked.select(*[F.col(f"_a.{c}").alias(c) for c in cols], "veces")


def alert_module(col: str = "modulo"):
    """The module text of an alert as a number: '17' and '17.0' are 17, anything else null."""
    return parse_whole_number(col, "int")


def alert_summary_by_module(alerts: DataFrame) -> DataFrame:
    """Per module (null included): alerted readings, alert rows, worst score, first and last detection."""
    return (alerts.withColumn("modulo", alert_module()).groupBy("modulo")
            .agg(F.count_distinct("id_lectura").cast("bigint").alias("lecturas"),
                 F.count("*").cast("bigint").alias("filas"),
                 F.min("anomaly_score").alias("peor_score"),
                 F.min("detectado_en").alias("primera"), F.max("detectado_en").alias("ultima"))
            .orderBy("modulo"))


def alert_detection_delay(alerts: DataFrame) -> DataFrame:
    """Per module: readings, mean, median and largest delay from measurement to first detection."""
    spark = alerts.sparkSession
    first = (dedupe_alerts(alerts).filter(F.col("hora").isNotNull() & F.col("detectado_en").isNotNull())
             .select(alert_module().alias("modulo"), seconds_between("hora", "detectado_en").alias("retraso")))
    moments = first.groupBy("modulo").agg(F.count("*").cast("bigint").alias("lecturas"),
                                          F.avg("retraso").alias("retraso_medio"),
                                          F.max("retraso").alias("retraso_max"))
    med = exact_quantiles(first, ["modulo"], "retraso", [0.5])
    mdf = spark.createDataFrame([(k[0], v["q"][0]) for k, v in med.items()], "modulo int, retraso_mediano double")
    out = moments.join(F.broadcast(mdf), moments["modulo"].eqNullSafe(mdf["modulo"]), "left")
    return (out.select(moments["modulo"], "lecturas", "retraso_medio", "retraso_mediano", "retraso_max")
            .orderBy("modulo"))


def flagged_ids(scores: DataFrame) -> DataFrame:
    """Each reading that some stored score flags, with its lowest non-null flagged score."""
    return (scores.filter(F.col("anomalia") == 1).groupBy("id_lectura")
            .agg(F.min(F.nanvl("anomaly_score", F.lit(None))).alias("peor_score")))


def missed_alerts(readings: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct readings that batch scoring flagged and live scoring passed without an alert, with their lowest score."""
    cursor = high_water_mark(alerts)
    missed = (flagged_ids(scores.filter(F.col("id_lectura") <= F.lit(cursor)))
              .join(alerts.select("id_lectura").filter(F.col("id_lectura").isNotNull()), "id_lectura", "left_anti"))
    rows = readings.filter(F.col("id_lectura") <= F.lit(cursor)).join(missed, "id_lectura").dropDuplicates()
    return rows.select("id_lectura", "modulo", "hora", *SENSORS, "peor_score")


def alert_precision_by_module(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per module: alerted readings, those that the scored history flags too, and their share."""
    confirmed = flagged_ids(scores).select("id_lectura", F.lit(1).alias("_ok"))
    return (dedupe_alerts(alerts).select("id_lectura", alert_module().alias("modulo")).join(confirmed, "id_lectura", "left")
            .groupBy("modulo").agg(F.count("*").alias("lecturas"), F.count("_ok").alias("confirmadas"))
            .withColumn("precision", F.col("confirmadas") / F.col("lecturas")).orderBy("modulo"))
