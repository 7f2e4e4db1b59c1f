"""End-to-end jobs. Each public function takes ``(spark, data_dir)``, where
``data_dir`` holds the stored tables as ``<name>.parquet``, and returns the
job's result as a DataFrame. Jobs that publish tables write them below
``out_dir`` (by default a fresh folder under ``spark.checkpoint.dir``).
"""
