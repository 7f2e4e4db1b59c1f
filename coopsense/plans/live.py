"""Live-scoring jobs: resume position, backlog paging, alert sink reports, and the stream."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopsense.operators import alerts as al, spells
from coopsense.operators.forest import forest_from_tables
from coopsense.operators.scaling import scaler_params
from coopsense.plans.common import output_dir, readings, table
from coopsense.plans.ingest import merge_new_readings
from coopsense.schema import ALERTS_SCHEMA, CONTEXT_ROWS, PAGE_SIZE
from coopsense.sources.sinks import append_alerts, append_readings
from coopsense.sources.tables import read_readings
from coopsense.streaming.live import LOT_PAGES, LiveScorer, follow_readings, land_backlog, run_stream, seed_context

ALERT_OUTPUT = [f.name for f in ALERTS_SCHEMA.fields]


def _cursor(spark: SparkSession, data_dir: str) -> int:
    return al.high_water_mark(table(spark, data_dir, "alertas_tiempo_real"))


def restart_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest alerted reading id, where live scoring resumes (0 when none)."""
    return al.restart_cursor(table(spark, data_dir, "alertas_tiempo_real"))


def pending_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings live scoring has not reached yet."""
    return al.pending_readings(readings(spark, data_dir), _cursor(spark, data_dir))


def next_page_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page of readings after the resume point."""
    return al.next_page(readings(spark, data_dir), _cursor(spark, data_dir), PAGE_SIZE)


def context_before_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent readings at or below the resume point."""
    return al.context_before(readings(spark, data_dir), _cursor(spark, data_dir), CONTEXT_ROWS)


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per reading, its first detection, with how many alerts it had."""
    return al.dedupe_alerts(table(spark, data_dir, "alertas_tiempo_real"))


def alert_summary_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted readings, alert rows, worst score and detection span per module."""
    return al.alert_summary_by_module(table(spark, data_dir, "alertas_tiempo_real"))


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from measurement to first detection, per module."""
    return al.alert_detection_delay(table(spark, data_dir, "alertas_tiempo_real"))


def _models(spark: SparkSession, data_dir: str):
    forest = forest_from_tables(table(spark, data_dir, "bosque_nodos"), table(spark, data_dir, "bosque_meta"))
    return scaler_params(table(spark, data_dir, "parametros_escalador")), forest


#: Below every reading id.
BEFORE_ALL = -(2**63)


def live_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, score: bool = True,
                start_after: int = BEFORE_ALL, job: str = "live_stream", pages: int = LOT_PAGES,
                alerts_target: str | None = None, stored: Callable[[], DataFrame] | None = None,
                again: Callable[[], bool] | None = None) -> LiveScorer:
    """Stream the stored readings from ``start_after`` on, ``pages`` pages a micro-batch, and return the scorer with its outputs.

    ``stored`` reads another table of readings than that of ``data_dir``; for
    ``again`` see :func:`coopsense.streaming.follow_readings`.
    """
    out = output_dir(spark, job, out_dir)
    scaler, forest = _models(spark, data_dir) if score else (None, None)
    stored = stored or (lambda: readings(spark, data_dir))
    initial = seed_context(stored(), start_after, CONTEXT_ROWS) if start_after > BEFORE_ALL else None
    scorer = LiveScorer(spark, f"{out}/salida", scaler, forest, start_after=start_after, initial_context=initial,
                        alerts_target=alerts_target)
    follow_readings(spark, stored, scorer, out, pages, again)
    return scorer


def stream_live_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live features of every stored reading streamed from the start, page by page."""
    scorer = live_stream(spark, data_dir, out_dir, score=False, job="stream_live_features")
    return scorer.read("features").drop("pagina")


def stream_live_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every streamed reading scored with the stored scaler and forest."""
    scorer = live_stream(spark, data_dir, out_dir, job="stream_live_scores")
    return scorer.read("scores").drop("pagina")


def stream_batch_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per page of the stream: id span, rows read, rows scored, rows flagged."""
    scorer = live_stream(spark, data_dir, out_dir, job="stream_batch_counts")
    return scorer.read("counts").orderBy("pagina")


def monitor_live_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resume after the largest alerted id, score new pages and append stamped alerts for flagged rows."""
    scorer = live_stream(spark, data_dir, out_dir, start_after=_cursor(spark, data_dir), job="monitor_live_alerts")
    return scorer.read("alerts").select(*ALERT_OUTPUT)


def extend_alerts(spark: SparkSession, data_dir: str, alerts_table: str, out_dir: str | None = None,
                  pages: int = LOT_PAGES) -> None:
    """Score the readings above the largest id in ``alerts_table`` and append the flagged ones to it.

    The table is the only memory between runs.
    """
    start = al.high_water_mark(spark.read.parquet(alerts_table))
    live_stream(spark, data_dir, out_dir, start_after=start, job="extend_alerts", pages=pages, alerts_target=alerts_table)


def extend_alerts_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a shared alerts table up to date over two live runs, each starting after the alerts already in it.

    The shared table starts as a copy of the stored alerts.
    """
    out = output_dir(spark, "extend_alerts_table", out_dir)
    shared = f"{out}/alertas_tiempo_real"
    append_alerts(table(spark, data_dir, "alertas_tiempo_real").select(*ALERT_OUTPUT), shared)
    for run in (1, 2):
        extend_alerts(spark, data_dir, shared, f"{out}/corrida_{run}")
    return spark.read.parquet(shared)


def monitor_during_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one live run going while an export is added to the stored readings; its new readings raise alerts too.

    Works on a copy of the stored readings. Once the run has caught up, the
    export's new rows are appended to the copy and the run goes on with them.
    """
    out = output_dir(spark, "monitor_during_ingest", out_dir)
    copy = f"{out}/lecturas"
    append_readings(readings(spark, data_dir), copy)
    waiting = [True]

    def ingest_once() -> bool:
        if not waiting:
            return False
        waiting.pop()
        append_readings(merge_new_readings(spark, data_dir, f"{out}/ingesta"), copy)
        return True

    scorer = live_stream(spark, data_dir, out, start_after=_cursor(spark, data_dir), again=ingest_once,
                         stored=lambda: read_readings(spark, copy))
    return scorer.read("alerts").select(*ALERT_OUTPUT)


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that batch scoring flagged and live scoring passed without an alert."""
    return al.missed_alerts(readings(spark, data_dir), table(spark, data_dir, "puntuaciones_lecturas"),
                            table(spark, data_dir, "alertas_tiempo_real"))


def alert_precision_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of alerted readings per module that the scored history flags too."""
    return al.alert_precision_by_module(table(spark, data_dir, "alertas_tiempo_real"),
                                        table(spark, data_dir, "puntuaciones_lecturas"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of one module that follow each other within an hour, as one incident."""
    return spells.alert_incidents(table(spark, data_dir, "alertas_tiempo_real"))


def resume_monitor_after_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stop and restart the monitor, with one crashed page on the way, without losing or repeating alerts.

    A lander tails the readings table and lands the backlog as lots of whole
    pages: the first half of the pages, then the rest. The first run crashes
    while writing its first page (after its alerts, before its state); the
    restarted stream retries that page whole and stops at the end of the lot.
    After the second lot lands, a third run continues from the checkpoint.
    The result is every alert these runs appended.
    """
    out = output_dir(spark, "resume_monitor_after_stop", out_dir)
    cursor = _cursor(spark, data_dir)
    scaler, forest = _models(spark, data_dir)
    stored = readings(spark, data_dir)
    backlog_ids = stored.filter(F.col("id_lectura") > F.lit(cursor)).select("id_lectura").distinct().count()
    pages = max(1, -(-backlog_ids // PAGE_SIZE))
    landing = f"{out}/landing"
    source = f"{landing}/lote_*"
    checkpoint = f"{out}/checkpoint"
    initial = seed_context(stored, cursor, CONTEXT_ROWS)

    def crash_once(name: str, batch_id: int) -> None:
        if name.startswith("alerts") and batch_id == 0:
            raise RuntimeError("simulated failure of the first page, after its alerts were written")

    landed = land_backlog(stored, cursor, landing, lot=1, pages=max(1, pages // 2))
    crashing = LiveScorer(spark, f"{out}/salida", scaler, forest, start_after=cursor, initial_context=initial,
                          after_write=crash_once)
    callbacks = logging.getLogger("py4j")
    level = callbacks.level
    callbacks.setLevel(logging.CRITICAL)
    try:
        run_stream(spark, source, crashing, checkpoint)
    except StreamingQueryException:
        pass
    finally:
        callbacks.setLevel(level)
    for lot in (None, 2):
        if lot is not None:
            land_backlog(stored, landed, landing, lot=lot)
        scorer = LiveScorer(spark, f"{out}/salida", scaler, forest, start_after=cursor, initial_context=initial)
        run_stream(spark, source, scorer, checkpoint)
    return scorer.read("alerts").select(*ALERT_OUTPUT)
