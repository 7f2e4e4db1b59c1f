"""Column names, types and constants shared by every job.

Column names keep the Spanish names of the stored tables because they are the
names the databases and files the jobs read and write already use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Reading columns, in stored order.
READING_COLUMNS = [
    "id_lectura", "modulo", "hora", "temperatura", "humedad", "o2", "co", "co2", "nh3",
]

# The five sensors the model and reports use; o2 is never filled and is dropped.
SENSORS = ["temperatura", "humedad", "co", "co2", "nh3"]
GASES = ["co", "co2", "nh3"]
UNUSED_SENSORS = ["o2"]

# The 11 model features in model order.
FEATURES = [
    "temperatura", "humedad", "co", "co2", "nh3",
    "temp_ma5", "co2_ma5",
    "delta_temp", "delta_co2",
    "hora_dia", "heat_index",
]

# Plausible ranges per sensor: (lower, upper), bounds inclusive, None for open.
VALID_RANGES = {
    "temperatura": (15.0, 45.0),
    "humedad": (0.0, 100.0),
    "co": (0.0, None),
    "co2": (0.0, None),
    "nh3": (0.0, None),
}

# Order of one reading sequence: time, then id, then the remaining values.
SEQUENCE_ORDER = ["hora", "id_lectura", "modulo"] + SENSORS

READINGS_SCHEMA = T.StructType([
    T.StructField("id_lectura", T.LongType()),
    T.StructField("modulo", T.IntegerType()),
    T.StructField("hora", T.TimestampNTZType()),
    T.StructField("temperatura", T.DoubleType()),
    T.StructField("humedad", T.DoubleType()),
    T.StructField("o2", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("co2", T.DoubleType()),
    T.StructField("nh3", T.DoubleType()),
])

ALERTS_SCHEMA = T.StructType([
    T.StructField("id_lectura", T.LongType()),
    T.StructField("hora", T.TimestampNTZType()),
    T.StructField("modulo", T.StringType()),
    T.StructField("temperatura", T.DoubleType()),
    T.StructField("humedad", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("co2", T.DoubleType()),
    T.StructField("nh3", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("detectado_en", T.TimestampNTZType()),
])

ANOMALY_COLUMNS = [
    "hora", "modulo", "temperatura", "humedad", "co", "co2", "nh3", "anomalia", "anomaly_score",
]

SCORED_COLUMNS = [
    "id_lectura", "modulo", "hora", "temperatura", "humedad", "co", "co2", "nh3",
    "anomalia", "anomaly_score",
]

# Live scoring settings: page size in distinct ids and rows of history kept.
PAGE_SIZE = 5000
CONTEXT_ROWS = 50

# Isolation forest defaults.
FOREST_TREES = 100
FOREST_MAX_SAMPLES = 256
FOREST_SEED = 42
CONTAMINATION = 0.005

# Report defaults.
TOP_ANOMALIES = 50
TOP_MODULES = 15
FIRST_ANOMALIES = 10
HISTOGRAM_BINS = 60
SERIES_TARGET = 30000
