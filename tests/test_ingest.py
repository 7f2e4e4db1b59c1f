"""Raw CSV exports: header handling, parsing, rejected lines, merge without repeats, sinks."""

from __future__ import annotations

import pytest

from coopsense.plans.ingest import ingest, merge_into
from coopsense.sources.exports import parse_readings, read_export_text, read_readings_export, rejected_rows

# A made-up export with padded names, an extra column and faulty values.
EXPORT = """id_lectura, Modulo ,HORA,Temperatura,Humedad,O2,CO,CO2,NH3,firmware
1,4,2026-03-23 00:00:12,25.5,58.3,NULL,1366,2492,1770,fw-1
2,M17,2026-03-23 00:00:25,25.6,52.3,,1725,785,2488,fw-1
3,5,x,26.5,45.7,,1650,4132,1982,fw-2
,6,2026-03-23 00:01:31,25.3,20.4,,1857,1659,1738,fw-2
5,7,2026-03-23T00:02:00, 1d ,N/A,,1e3,abc,1.5,fw-2
5,7,2026-03-23T00:02:00, 1d ,N/A,,1e3,abc,1.5,fw-2
"""


def write(tmp_path, text, name="export.csv"):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_read_parses_every_line(spark, tmp_path):
    df = read_readings_export(spark, write(tmp_path, EXPORT)).orderBy("id_lectura").collect()
    assert len(df) == 6
    first = [r for r in df if r["id_lectura"] == 1][0]
    assert first["modulo"] == 4 and first["o2"] is None and first["co2"] == 2492.0
    fifth = [r for r in df if r["id_lectura"] == 5][0]
    assert fifth["temperatura"] is None and fifth["humedad"] is None and fifth["co"] == 1000.0
    assert fifth["co2"] is None and str(fifth["hora"]) == "2026-03-23 00:02:00"


def test_missing_column_fails(spark, tmp_path):
    path = write(tmp_path, "id_lectura,modulo,hora,temperatura,humedad,o2,co,co2\n1,1,2026-01-01 00:00:00,1,1,,1,1\n")
    with pytest.raises(ValueError, match="nh3"):
        read_readings_export(spark, path)


def test_ingest_and_rejected_account_for_every_line(spark, tmp_path):
    path = write(tmp_path, EXPORT)
    kept = ingest(spark, path, str(tmp_path / "lecturas")).count()
    reasons = sorted(r["motivo"] for r in rejected_rows(read_export_text(spark, path)).collect())
    assert kept == 3 and reasons == ["sin_hora", "sin_id", "sin_modulo"]
    assert spark.read.parquet(str(tmp_path / "lecturas")).count() == 3


def test_merge_is_idempotent(spark, tmp_path):
    path = write(tmp_path, EXPORT)
    target = str(tmp_path / "lecturas")
    parsed = read_readings_export(spark, path).dropna(subset=["id_lectura", "modulo", "hora"])
    assert merge_into(spark, parsed, target).count() == 2
    assert merge_into(spark, parsed, target).count() == 0
    assert spark.read.parquet(target).count() == 2


def test_folder_of_files_with_different_column_orders(spark, tmp_path):
    """Each file is read by its own header; names differ in case and blanks, one file lacks a column."""
    (tmp_path / "lote 1").mkdir()
    (tmp_path / "lote 1" / "a.csv").write_text("id_lectura,modulo,hora,temperatura,humedad,o2,co,co2,nh3\n1,2,2026-02-02 10:00:00,20,50,,1,400,3\n")
    (tmp_path / "lote 1" / "b.csv").write_text("\ufeffNH3, co2 ,CO,o2,humedad,temperatura,HORA,Modulo,id_lectura\n3,400,1,,50,20,2026-02-02 10:00:00,2,2\n")
    (tmp_path / "lote 1" / "c.csv").write_text("id_lectura,modulo,hora,temperatura,humedad,o2,co,co2\n3,2,2026-02-02 10:00:00,20,50,,1,400\n")
    rows = parse_readings(read_export_text(spark, str(tmp_path / "lote 1"))).orderBy("id_lectura").collect()
    assert [r["id_lectura"] for r in rows] == [1, 2, 3]
    assert tuple(rows[0])[1:] == tuple(rows[1])[1:] and rows[2]["nh3"] is None and rows[0]["nh3"] == 3
