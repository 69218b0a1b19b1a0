"""Behavioural-feature and churn analytics on Spark.

The package turns a subscriber export and a log of in-app feature use into
per-user features, day-by-feature usage images, churn models, scored
reports and submission files.  Everything runs as Spark DataFrame / SQL /
``pyspark.ml`` plans:

``sources``    typed readers, ingest with quarantine, incremental loads, sinks
``functions``  column expressions (strict date parsing, day rounding, ...)
``operators``  feature, image, sampling, evaluation and model operators
``plans``      named end-to-end jobs that read a folder of tables
``streaming``  Structured Streaming versions of the usage aggregates
"""

__version__ = "0.1.0"
