"""Live scoring: readings arrive as a stream and are scored page by page.

A *page* holds all rows of the next ``page_size`` distinct ids above the last
consumed id. Live features need history, so each page's sequence is its
valid rows plus *context*: the 50 highest-id valid rows of earlier pages.
The sequence is ordered by time, so a late row falls among its context.

Spark rejects ``lag`` on a streaming frame, and keyed state would push the one
global sequence through a single task. The stream therefore runs a
``foreachBatch`` callback (:class:`LiveScorer`) that submits ordinary
distributed batch jobs:

* pages inside a micro-batch are numbered from a ranking of its distinct ids;
* every page's context comes from the tails of earlier pages (50 rows each)
  and the context carried from the previous micro-batch, so all pages of a
  micro-batch are scored in parallel;
* the carried context (at most 50 rows) and the consumed position are written
  per micro-batch below ``state/``; batch ``N`` reads the state of ``N - 1``;
* a micro-batch with very many pages is scored in chunks of consecutive pages,
  each chunk handing its 50 newest valid rows to the next, so no task ranks
  more than a chunk's page tails and the driver never holds more than a
  chunk's page boundaries.

A stored table is followed in lots (:func:`follow_readings`): each micro-batch
holds the next pages by their range of ids.

Outputs (features, scores, alerts, per-page counts) are written under
``<name>/batch=N/chunk=C``. A batch whose state is complete is skipped when replayed;
a failed batch is retried whole: outputs it completed are kept and partial
ones are replaced, so a retry leaves no partial trace and no repeat. The
streaming checkpoint records which micro-batches committed.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coopsense.operators.alerts import nth_distinct_id
from coopsense.operators.cleaning import filter_valid_ranges
from coopsense.operators.features import complete_features, derive_features
from coopsense.operators.forest import Forest, score_rows
from coopsense.operators.ordering import BUCKET, add_sequence_bucket, sequence_positions, with_preceding_rows
from coopsense.operators.scaling import standardized_columns
from coopsense.schema import ALERTS_SCHEMA, CONTEXT_ROWS, PAGE_SIZE, READINGS_SCHEMA, SENSORS
from coopsense.sources.sinks import append_alerts
from coopsense.sources.tables import path_exists, read_table

VALID_COLUMNS = ["id_lectura", "modulo", "hora"] + SENSORS
# Pages scored together in one pass; bounds the page tails ranked in one task.
CHUNK_PAGES = 2000
# Pages landed at once for the stream; a micro-batch holds no more. Each costs some
# seconds and a look at the stored ids whatever its size, so it is as large as one pass allows.
LOT_PAGES = CHUNK_PAGES
# Rows of a page that one task may order; repeats can make a page longer than its ids.
PAGE_ROWS = 1_000_000
# Order of the carried context: newest ids first.
CONTEXT_ORDER = ["id_lectura", "hora", "modulo"] + SENSORS


def seed_context(readings: DataFrame, start_after: int, rows: int = CONTEXT_ROWS) -> DataFrame:
    """The ``rows`` highest-id valid readings at or below ``start_after``.

    The search widens an id range below the start point until enough valid
    rows are found, so the scan reads only the newest row groups.
    """
    span = 4 * rows
    while True:
        low = start_after - span
        part = filter_valid_ranges(readings.filter((F.col("id_lectura") <= start_after) &
                                                   (F.col("id_lectura") > low))).select(*VALID_COLUMNS)
        top = part.orderBy(*[F.col(c).desc() for c in CONTEXT_ORDER]).limit(rows)
        found = top.count()
        if found >= rows or low <= 0 or span > 10 ** 12:
            if found < rows and low > 0:
                part = filter_valid_ranges(readings.filter(F.col("id_lectura") <= start_after)).select(*VALID_COLUMNS)
                top = part.orderBy(*[F.col(c).desc() for c in CONTEXT_ORDER]).limit(rows)
            return top
        span *= 16


class LiveScorer:
    """``foreachBatch`` callback that scores micro-batches of readings page by page."""

    def __init__(self, spark: SparkSession, out_dir: str, scaler: dict | None = None, forest: Forest | None = None,
                 start_after: int = 0, initial_context: DataFrame | None = None, page_size: int = PAGE_SIZE,
                 context_rows: int = CONTEXT_ROWS,
                 clock: Callable[[], datetime] | None = None,
                 after_write: Callable[[str, int], None] | None = None, chunk_pages: int = CHUNK_PAGES,
                 alerts_target: str | None = None, alerts_options: dict | None = None):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.scaler = scaler
        self.forest = forest
        self.start_after = int(start_after)
        self.page_size = int(page_size)
        self.context_rows = int(context_rows)
        self.clock = clock
        self.initial_context = initial_context
        self.after_write = after_write
        self.chunk_pages = int(chunk_pages)
        self.alerts_target = alerts_target
        self.alerts_options = dict(alerts_options or {})

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.out}/{name}/batch={batch_id}"

    def _write(self, df: DataFrame, name: str, batch_id: int, suffix: str = "") -> None:
        """Write one output of a batch that is not committed yet.

        Only a batch's state commits it (``process`` skips such batches), so
        whatever a failed attempt left, complete or not, is replaced.
        """
        df.write.mode("overwrite").parquet(self.path(name, batch_id) + suffix)
        if self.after_write is not None:
            self.after_write(name + suffix, batch_id)

    def _state(self, batch_id: int):
        spark = self.spark
        prev = batch_id - 1
        if prev >= 0 and path_exists(spark, f"{self.path('state', prev)}/meta/_SUCCESS"):
            meta = spark.read.parquet(f"{self.path('state', prev)}/meta").first()
            context = spark.read.parquet(f"{self.path('state', prev)}/context")
            return context, int(meta["last_id"]), int(meta["last_page"])
        if self.initial_context is not None:
            context = self.initial_context.select(*VALID_COLUMNS)
        else:
            context = spark.createDataFrame([], READINGS_SCHEMA).select(*VALID_COLUMNS)
        return context, self.start_after, 0

    def _id_positions(self, new: DataFrame) -> tuple[DataFrame, int]:
        """Distinct ids of the batch with their 0-based rank, cached; and their count."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = add_sequence_bucket(new.select("id_lectura").distinct(), ["id_lectura"], buckets)
        # A task ranks one bucket; by hash, some would get several and others none.
        placed = sequence_positions(bucketed.repartitionById(buckets, F.col(BUCKET)), ["id_lectura"]).select("id_lectura", "posicion") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        n = placed.count()
        bucketed.unpersist()
        return placed, n

    def _with_pages(self, new: DataFrame, starts: list[int], last_page: int) -> DataFrame:
        if len(starts) <= 1:
            return new.withColumn("pagina", F.lit(last_page + 1).cast("bigint"))
        if max(abs(starts[0]), abs(starts[-1])) < 2 ** 53:
            splits = [-math.inf] + [float(s) for s in starts[1:]] + [math.inf]
            keyed = new.withColumn("_idd", F.col("id_lectura").cast("double"))
            paged = Bucketizer(splits=splits, inputCol="_idd", outputCol="_p").transform(keyed)
            return paged.withColumn("pagina", (F.col("_p") + F.lit(last_page + 1)).cast("bigint")).drop("_idd", "_p")
        bounds = F.array(*[F.lit(s).cast("bigint") for s in starts[1:]])
        return new.withColumn("pagina", (F.size(F.filter(bounds, lambda b: b <= F.col("id_lectura")))
                                         + F.lit(last_page + 1)).cast("bigint"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Score one micro-batch: its pages in chunks of at most ``chunk_pages``, in id order."""
        spark = self.spark
        if path_exists(spark, f"{self.path('state', batch_id)}/meta/_SUCCESS"):
            return
        context, last_id, last_page = self._state(batch_id)
        new = batch.filter(F.col("id_lectura") > F.lit(last_id)).persist(StorageLevel.MEMORY_AND_DISK)
        if batch_id > 0:
            self._write(batch.filter(F.col("id_lectura") <= F.lit(last_id)), "late", batch_id)
        placed, n_ids = self._id_positions(new)
        pages = -(-n_ids // self.page_size)
        size = self.page_size
        for chunk, first in enumerate(range(0, pages, self.chunk_pages)):
            stop = min(pages, first + self.chunk_pages)
            marks = (placed.filter((F.col("posicion") >= first * size) & (F.col("posicion") <= stop * size)
                                   & (F.col("posicion") % F.lit(size) == 0))
                     .select("id_lectura", "posicion").collect())
            starts = sorted(int(r[0]) for r in marks if r[1] < stop * size)
            after = [int(r[0]) for r in marks if r[1] == stop * size]
            part = new.filter(F.col("id_lectura") >= F.lit(starts[0]))
            if after:
                part = part.filter(F.col("id_lectura") < F.lit(after[0]))
            rows = self._with_pages(part, starts, last_page + first)
            context = self._score_pages(rows, context, last_page + first, batch_id, chunk)
        self._empty_chunks(batch_id, -(-pages // self.chunk_pages))
        self._write(context, "state", batch_id, "/context")
        top = new.agg(F.max("id_lectura").alias("m")).first()["m"]
        meta = spark.createDataFrame(
            [(int(top) if top is not None else last_id, last_page + pages)], "last_id bigint, last_page bigint")
        self._write(meta.coalesce(1), "state", batch_id, "/meta")
        new.unpersist()
        placed.unpersist()

    def _empty_chunks(self, batch_id: int, first: int) -> None:
        """Replace the chunks from ``first`` on, which only a failed attempt with smaller chunks can have left, by empty ones."""
        for name in ("features", "scores", "alerts", "counts"):
            chunk = first
            while path_exists(self.spark, path := f"{self.path(name, batch_id)}/chunk={chunk}"):
                kept = f"{self.path(name, batch_id)}/chunk=0"
                if path_exists(self.spark, f"{kept}/_SUCCESS"):
                    self.spark.createDataFrame([], self.spark.read.parquet(kept).schema).write.mode("overwrite").parquet(path)
                chunk += 1

    def _score_pages(self, rows: DataFrame, context: DataFrame, base_page: int, batch_id: int, chunk: int) -> DataFrame:
        """Features, scores, alerts and counts of consecutive pages; returns the context after them."""
        spark = self.spark
        suffix = f"/chunk={chunk}"
        valid = filter_valid_ranges(rows).select(*VALID_COLUMNS, "pagina").withColumn("_state", F.lit(False))
        carried = context.withColumn("pagina", F.lit(base_page).cast("bigint")).withColumn("_state", F.lit(True))
        pool = valid.unionByName(carried)
        seq = with_preceding_rows(pool, CONTEXT_ORDER, self.context_rows, (), "pagina", flag="_hist")
        seq = seq.filter(~(F.col("_state") & ~F.col("_hist")))
        per_page = rows.groupBy("pagina").agg(F.min("id_lectura").alias("primer_id"),
                                              F.max("id_lectura").alias("ultimo_id"),
                                              F.count("*").cast("bigint").alias("leidas")).persist(StorageLevel.MEMORY_AND_DISK)
        whole = (per_page.agg(F.max("leidas")).first()[0] or 0) <= PAGE_ROWS
        if not whole:
            seq = seq.persist(StorageLevel.MEMORY_AND_DISK)
        feats = derive_features(seq, partition_cols=["pagina"], first_delta=0.0, keep=["_hist"], repeats=True, whole=whole)
        feats = complete_features(feats.filter(~F.col("_hist")).drop("_hist"))
        self._write(feats, "features", batch_id, suffix)
        feats = spark.read.schema(feats.schema).parquet(self.path("features", batch_id) + suffix)

        scores = None
        if self.forest is not None and self.scaler is not None:
            zcols = standardized_columns(self.scaler, self.forest.features)
            keep = ["id_lectura", "modulo", "hora"] + SENSORS + ["pagina"]
            scores = score_rows(feats, self.forest, zcols, keep=keep).withColumn("_at", self._now()).persist(StorageLevel.MEMORY_AND_DISK)
            self._write(scores.select(*keep, "anomalia", "anomaly_score"), "scores", batch_id, suffix)
            stamp = F.max("_at").over(Window.partitionBy("pagina"))
            alerts = scores.filter(F.col("anomalia") == 1).select(
                "id_lectura", "hora", F.col("modulo").cast("string").alias("modulo"), *SENSORS, "anomaly_score",
                stamp.alias("detectado_en"), "pagina")
            self._write(alerts, "alerts", batch_id, suffix)
            if self.alerts_target:
                self._publish_alerts(spark.read.parquet(self.path("alerts", batch_id) + suffix))
            scored = scores.groupBy("pagina").agg(F.count("*").cast("bigint").alias("puntuadas"),
                                                  F.count_if(F.col("anomalia") == 1).cast("bigint").alias("anomalias"))
        else:
            scored = feats.groupBy("pagina").agg(F.count("*").cast("bigint").alias("puntuadas"),
                                                 F.lit(None).cast("bigint").alias("anomalias"))
        counts = (per_page.join(scored, "pagina", "left")
                  .select("pagina", "primer_id", "ultimo_id", "leidas",
                          F.coalesce("puntuadas", F.lit(0)).cast("bigint").alias("puntuadas"),
                          (F.coalesce("anomalias", F.lit(0)) if self.forest is not None else F.col("anomalias"))
                          .cast("bigint").alias("anomalias")))
        self._write(counts, "counts", batch_id, suffix)

        newest = (valid.drop("pagina", "_state").unionByName(context.select(*VALID_COLUMNS))
                  .orderBy(*[F.col(c).desc() for c in CONTEXT_ORDER]).limit(self.context_rows).collect())
        schema = context.select(*VALID_COLUMNS).schema
        for df in (per_page, seq) + ((scores,) if scores is not None else ()):
            df.unpersist()
        return spark.createDataFrame(newest, schema)

    def _now(self) -> Column:
        """The wall-clock time at which a row is scored (Spark's own functions give the query's start), or the given clock's."""
        if self.clock is not None:
            return F.lit(self.clock().isoformat(sep=" ")).cast("timestamp_ntz")
        return F.java_method(F.lit("java.time.LocalDateTime"), F.lit("now")).cast("timestamp_ntz")

    def _publish_alerts(self, alerts: DataFrame) -> None:
        """Append a chunk's alerts to the alert table, skipping readings it already holds.

        Only ids at or above the chunk's smallest id are looked up, so the
        check reads the newest part of the table; a retried chunk adds nothing.
        """
        low = alerts.agg(F.min("id_lectura")).first()[0]
        if low is None:
            return
        target = self.alerts_target
        fmt = "jdbc" if target.startswith("jdbc:") else "parquet"
        options = dict(self.alerts_options)
        if fmt == "jdbc" or path_exists(self.spark, target):
            held = (read_table(self.spark, target, fmt, **options).select("id_lectura")
                    .filter(F.col("id_lectura") >= F.lit(int(low))).distinct())
            alerts = alerts.join(held, "id_lectura", "left_anti")
        options.pop("table", None)
        table = self.alerts_options.get("table", "alertas_tiempo_real")
        append_alerts(alerts.select(*[f.name for f in ALERTS_SCHEMA.fields]), target, table, **options)

    def read(self, name: str) -> DataFrame:
        """All micro-batches' rows of one output (features, scores, alerts, counts); none when no reading came."""
        if not path_exists(self.spark, f"{self.out}/{name}"):
            blank = LiveScorer(self.spark, f"{self.out}/sin_lecturas", self.scaler, self.forest)
            if not path_exists(self.spark, blank.path(name, 0)):
                empty = self.spark.createDataFrame([], READINGS_SCHEMA)
                blank._score_pages(empty.withColumn("pagina", F.lit(0).cast("bigint")), empty.select(*VALID_COLUMNS), 0, 0, 0)
            return blank.read(name)
        return self.spark.read.parquet(f"{self.out}/{name}").drop("batch", "chunk")


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_pattern: str | None = None) -> DataFrame:
    """Stored readings read as a stream, with the declared schema (no inference).

    ``source`` is a folder (or a glob, such as a landing folder's ``lote_*``
    lots); ``file_pattern`` keeps only matching file names. Files are taken
    oldest first.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA).format("parquet")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def run_stream(spark: SparkSession, source: str, scorer: LiveScorer, checkpoint: str,
               max_files_per_trigger: int | None = None, processing_time: str | None = None,
               file_pattern: str | None = None):
    """Start the live stream; by default it consumes what is available and stops.

    With ``processing_time`` (such as ``'10 seconds'``) it keeps polling; the
    caller owns the returned query.
    """
    stream = readings_stream(spark, source, max_files_per_trigger, file_pattern)
    writer = stream.writeStream.foreachBatch(scorer.process).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def land_backlog(readings: DataFrame, after_id: int, folder: str, lot: int, pages: int | None = None,
                 page_size: int = PAGE_SIZE) -> int:
    """Land the readings above ``after_id`` as one lot of files for the stream.

    With ``pages``, only the rows of the next ``pages`` pages (of
    ``page_size`` distinct ids) are landed, read by their range of ids. A lot is
    written in parallel and consumed whole, so let the stream run only between
    lots. Returns the largest id landed (``after_id`` when nothing was).
    """
    key = F.col("id_lectura")
    backlog = readings.filter(key > F.lit(int(after_id)))
    last = nth_distinct_id(readings, int(after_id), pages * page_size) if pages else backlog.agg(F.max(key)).first()[0]
    if last is None:
        return int(after_id)
    backlog.filter(key <= F.lit(int(last))).write.mode("errorifexists").parquet(lot_path(folder, lot))
    return int(last)


def lot_path(folder: str, lot: int) -> str:
    return f"{folder.rstrip('/')}/lote_{lot:06d}"


def follow_readings(spark: SparkSession, stored: Callable[[], DataFrame], scorer: LiveScorer, folder: str,
                    pages: int = LOT_PAGES, again: Callable[[], bool] | None = None) -> None:
    """Score the readings of a stored table in micro-batches of at most ``pages`` pages, in id order.

    Each turn lands the next range of ids as a lot and lets the stream consume
    it, whether the table is one file or many. ``stored`` reads the table anew,
    so readings stored meanwhile are seen. When none is left, ``again`` decides
    whether to look once more (:func:`every` waits and goes on for ever); by
    default the run ends. It resumes from ``folder``, which holds lots and
    checkpoint.
    """
    landing, lot, last = f"{folder}/landing", 0, scorer.start_after
    run = lambda: run_stream(spark, f"{landing}/lote_*", scorer, f"{folder}/checkpoint")
    while path_exists(spark, lot_path(landing, lot + 1)):
        lot += 1
    if lot:
        if not path_exists(spark, f"{lot_path(landing, lot)}/_SUCCESS"):
            raise RuntimeError(f"{lot_path(landing, lot)} was not landed completely; continue in a new folder")
        last = spark.read.parquet(lot_path(landing, lot)).agg(F.max("id_lectura")).first()[0]
        run()
    while True:
        landed = land_backlog(stored(), last, landing, lot + 1, pages, scorer.page_size)
        if landed > last:
            lot, last = lot + 1, landed
            run()
        elif again is None or not again():
            return


def every(seconds: float) -> Callable[[], bool]:
    """Look for new readings again after a pause, without end."""
    return lambda: time.sleep(seconds) is None
