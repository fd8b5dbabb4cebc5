"""playlog: a Spark-native engine for one listener's music history.

Saved "recently played" responses are normalized into artist, album, track
and play tables, loaded insert-only so that overlapping or replayed pages are
stored once, and reported on with DataFrame and Structured Streaming jobs.

Subpackages:

* ``functions``  - column expressions (play times, play keys, release dates, checks)
* ``sources``    - page readers, the Parquet warehouse and its JDBC variant
* ``operators``  - DataFrame-to-DataFrame building blocks (normalize, validate,
  keep-first, anti-join load, joins, top-n, global ordering, graph iterations)
* ``plans``      - the jobs a user runs, each reading tables from a folder
* ``streaming``  - micro-batch loading and running counts over arriving pages
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
