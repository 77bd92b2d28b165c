"""adpulse: mobile-advertising log analytics on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and keep the work inside whole-stage code generation.

Layout:

- ``functions``  column expressions (blank tests, lenient casts, device IDs,
  funnel measures, geohash cells, JSON helpers)
- ``sources``    readers and writers at the edges (raw log lines, dictionaries,
  geocoder responses, exports, versioned stores)
- ``operators``  the table-to-table work (reports, tags, profiles, identity
  graph, geographic enrichment, stores, sketches, models)
- ``plans``      end-to-end jobs that take a data folder and return a result
- ``streaming``  the same reports and stores kept current by Structured Streaming
"""

__version__ = "0.1.0"
