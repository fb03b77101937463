"""curbside: service-request analytics on Apache Spark.

The library takes a raw municipal service-request export (illegal-dumping
reports) through cleaning, profiling, spatial ZIP imputation, two star
schemas with quality gates, reporting measures, dashboard analyses, a daily
change feed and streaming state, all as DataFrame jobs that Spark plans and
distributes.

Layout:

* ``curbside.sources``   readers for the raw export, feed and reference tables;
  CSV/Parquet writers.
* ``curbside.functions`` Column-expression building blocks (cleaning rules,
  keys, polygon containment, ratios).
* ``curbside.operators`` DataFrame -> DataFrame operators (cleaning, star
  schemas, quality, spatial join, measures, analyses, feed merge, clustering,
  sketches, forecasting).
* ``curbside.streaming`` Structured Streaming jobs over the landed feed.
* ``curbside.plans``     runnable jobs: each takes ``(spark, data_dir)`` and
  returns the job's result DataFrame.
"""

__version__ = "0.1.0"
