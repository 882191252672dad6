"""spendflow: e-commerce transaction analytics on Apache Spark.

The library turns shoppers' transactions -- as flat tables, as JSON batch
messages on a topic, or as archived files -- into live spend vectors,
breakdown reports, dashboard measures, archives and user segments.  Every
job is a DataFrame (or Structured Streaming) plan: functions take
DataFrames and return DataFrames, so Catalyst can prune columns, push
filters into the scan and choose the physical strategy.

Layout:

* ``spendflow.sources``   -- table readers, topic message codecs, the file
  archive and seeded synthetic traffic.
* ``spendflow.operators`` -- spend vectors, reports, ordered measures,
  data-quality checks and k-means segments.
* ``spendflow.functions`` -- column expressions: labels and vector codecs.
* ``spendflow.streaming`` -- Structured Streaming jobs.
* ``spendflow.plans``     -- the named jobs, each ``(spark, base_dir) ->
  DataFrame`` over a folder of Parquet tables.
"""

__version__ = "0.1.0"
