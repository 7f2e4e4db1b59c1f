"""Stretches of time within each module: incidents of close alerts, and outages without a reading.

Both compare an event with the one before it in its module. A busy module's
events may lie in many buckets of the order (see :mod:`coopsense.operators.ordering`);
each bucket knows the last event before it, and spells that go on across a
border are put together from the counts of earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopsense.functions.features import epoch_micros
from coopsense.operators.alerts import alert_module, dedupe_alerts
from coopsense.operators.ordering import BUCKET, add_sequence_bucket, with_preceding_rows

#: Minutes without an alert that end an incident, and without a reading that make an outage.
INCIDENT_GAP, OUTAGE = 60, 60


def _apart(earlier, later, minutes: int) -> Column:
    """Whether ``later`` lies more than ``minutes`` after ``earlier``."""
    return epoch_micros(later) - epoch_micros(earlier) > F.lit(minutes * 60_000_000)


def with_previous(events: DataFrame, order: list[str], buckets: int | None = None) -> DataFrame:
    """``events`` with ``_previo``: the ``hora`` of the event before it in its module, along ``order``."""
    rows = with_preceding_rows(add_sequence_bucket(events, ["modulo", *order], buckets), order, 1, ["modulo"])
    before = F.lag("hora").over(Window.partitionBy("modulo", BUCKET).orderBy(*order))
    return rows.withColumn("_previo", before).filter(~F.col("_context")).drop("_context")


def alert_incidents(alerts: DataFrame, minutes: int = INCIDENT_GAP, buckets: int | None = None) -> DataFrame:
    """One row per incident: module, first and last time, alerted readings and lowest score.

    Each reading counts once, with its first alert. Within a module, an alert at
    most ``minutes`` after the one before belongs to the same incident.
    """
    events = (dedupe_alerts(alerts).filter(F.col("hora").isNotNull())
              .select(alert_module().alias("modulo"), "hora", "id_lectura", F.nanvl("anomaly_score", F.lit(None)).alias("score")))
    order = ["hora", "id_lectura"]
    marked = with_previous(events, order, buckets).withColumn(
        "_new", (F.col("_previo").isNull() | _apart("_previo", "hora", minutes)).cast("long"))
    in_bucket = F.sum("_new").over(Window.partitionBy("modulo", BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    # Parts of incidents, one a bucket; a part without a beginning goes on from the last incident of earlier buckets.
    parts = (marked.withColumn("_n", in_bucket).groupBy("modulo", BUCKET, "_n")
             .agg(F.min("hora").alias("inicio"), F.max("hora").alias("fin"), F.count("*").alias("lecturas"), F.min("score").alias("peor_score"),
                  F.sum("_new").alias("_new")))
    number = F.sum("_new").over(Window.partitionBy("modulo").orderBy(BUCKET, "_n").rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("_incident", number).groupBy("modulo", "_incident")
            .agg(F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("lecturas").alias("lecturas"), F.min("peor_score").alias("peor_score"))
            .drop("_incident"))


def module_outages(readings: DataFrame, minutes: int = OUTAGE, buckets: int | None = None) -> DataFrame:
    """Stretches of more than ``minutes`` in which a module sent nothing, by the time of measurement.

    ``abierta`` marks a module that is silent up to the latest time of all readings.
    """
    times = readings.select("modulo", "hora").distinct()
    closed = (with_previous(times, ["hora"], buckets).filter(_apart("_previo", "hora", minutes))
              .select("modulo", F.col("_previo").alias("desde"), F.col("hora").alias("hasta"), F.lit(False).alias("abierta")))
    last = readings.groupBy("modulo").agg(F.max("hora").alias("desde"))
    silent = (last.withColumn("hasta", F.max("desde").over(Window.partitionBy())).filter(_apart("desde", "hasta", minutes))
              .withColumn("abierta", F.lit(True)))
    return closed.unionByName(silent)
