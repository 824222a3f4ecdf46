"""Housing resale analytics on Spark.

Plain functions from DataFrames to DataFrames, grouped by domain:

* ``sources``   -- reading the stored tables and raw text formats, writing sinks
* ``functions`` -- shared column expressions (title case, haversine, rounding)
* ``operators`` -- cleaning, market queries, profiling, geo joins, features,
  model evaluation, valuation and usage analytics
* ``plans``     -- multi-step jobs that read, transform and write whole tables
* ``streaming`` -- Structured Streaming forms of the usage-log jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
