"""coopsense: anomaly detection for poultry-house air readings on Apache Spark.

The package turns stored sensor readings into cleaned, feature-rich rows,
standardizes them, fits and applies an isolation forest, scores live arrivals
with Structured Streaming and builds the report tables analysts read.

Layout:

* ``functions``  column expressions (parsing, labels, feature formulas)
* ``sources``    readers and writers (exports, tables, sinks, saved models)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  the live scoring stream
"""

__version__ = "0.1.0"
