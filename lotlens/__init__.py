"""lotlens: yield and process-sensor analytics for wafer fabs, built on Spark.

The package loads wide per-lot measurement exports into a star schema of
sensors, lots and readings, and answers the questions a fab's yield team asks
of it: what the yield is and when it was worst, which sensors separate good
lots from bad ones, and which sensors miss too many readings to be trusted.

Layout:

* ``functions`` - column expressions shared by all jobs (exact percentages,
  rounding, missing-value tests, codes, calendar keys).
* ``sources`` - readers and writers: the raw tables, wide exports, CSV and
  JDBC.
* ``operators`` - DataFrame-in, DataFrame-out analytics and load steps.
* ``plans`` - multi-step jobs: versioned star publication, merges, views,
  dashboard bundles and the ``(spark, folder)`` job entry points.
* ``streaming`` - Structured Streaming versions of ingest and yield jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
