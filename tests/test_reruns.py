"""Jobs that run again, over table folders, or over readings of which none is valid."""

from __future__ import annotations

import pytest

from coopsense.plans import ingest, live, readings, reporting
from coopsense.streaming import LiveScorer


@pytest.mark.parametrize("job", [ingest.ingest_readings_csv, ingest.rejected_csv_rows, reporting.append_flagged_anomalies])
def test_a_second_run_returns_only_its_own_rows(spark, sf0001, tmp_path, job):
    first, second = (job(spark, sf0001, out_dir=str(tmp_path)).count() for _ in range(2))
    assert first == second > 0


def test_a_second_merge_adds_nothing(spark, sf0001, tmp_path):
    assert ingest.merge_new_readings(spark, sf0001, out_dir=str(tmp_path)).count() > 0
    assert ingest.merge_new_readings(spark, sf0001, out_dir=str(tmp_path)).count() == 0


def test_a_table_of_part_files_streams_like_one_file(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/lecturas.parquet")
    stored.repartition(3).write.parquet(str(tmp_path / "lecturas.parquet"))
    parts = live.stream_live_features(spark, str(tmp_path)).toPandas()
    whole = live.stream_live_features(spark, sf0001).toPandas()
    assert len(parts) == len(whole) > 0
    assert sorted(parts["id_lectura"]) == sorted(whole["id_lectura"])


def test_the_funnel_counts_readings_of_which_none_is_valid(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/lecturas.parquet").selectExpr("* except (humedad)", "-1D as humedad").write.parquet(str(tmp_path / "lecturas.parquet"))
    counts = [r[1] for r in readings.cleaning_funnel(spark, str(tmp_path)).collect()]
    assert len(counts) == 4 and counts[0] > 0 and counts[2:] == [0, 0]


def test_a_retry_with_larger_chunks_leaves_no_trace_of_the_failed_attempt(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/lecturas.parquet").limit(3000)

    def stop(name: str, batch: int) -> None:
        if name == "counts/chunk=1":
            raise RuntimeError("stopped for the test")

    broken = LiveScorer(spark, str(tmp_path / "out"), page_size=500, chunk_pages=1, after_write=stop)
    with pytest.raises(RuntimeError):
        broken.process(stored, 0)
    LiveScorer(spark, str(tmp_path / "out"), page_size=500, chunk_pages=100).process(stored, 0)
    LiveScorer(spark, str(tmp_path / "once"), page_size=500, chunk_pages=100).process(stored, 0)
    retried, once = (LiveScorer(spark, str(tmp_path / n)).read("features") for n in ("out", "once"))
    assert retried.count() == once.count() > 0 and retried.exceptAll(once).isEmpty()


def test_readings_below_the_consumed_id_are_kept_apart(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/lecturas.parquet").where("id_lectura is not null")
    scorer = LiveScorer(spark, str(tmp_path / "out"))
    scorer.process(stored.where("id_lectura % 2 = 0"), 0)
    scorer.process(stored.where("id_lectura % 2 = 1"), 1)
    read = scorer.read("counts").agg({"leidas": "sum"}).first()[0] + scorer.read("late").count()
    assert read == stored.count()
