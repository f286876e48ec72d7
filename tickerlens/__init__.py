"""tickerlens: a Spark-native analytics engine for social posts and daily market quotes.

The package follows a lambda layout:

* ``sources``   -- reading and writing tables, topics, landed payloads and the serving store;
* ``functions`` -- column expressions (text cleaning, sentiment scoring, dates, display formats);
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks (dedup, roll-ups, joins, merges);
* ``plans``     -- whole jobs that read named tables from a folder and compose operators;
* ``streaming`` -- Structured Streaming ingestion, incremental views and the speed layer.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
