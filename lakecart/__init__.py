"""lakecart: clickstream analytics for an online shop on Apache Spark.

The package loads raw shop events, refines them through bronze, silver and gold
tables, merges incremental batches with a recorded change history, clusters
tables for faster scans, answers revenue, conversion and funnel questions and
fits MLlib models on the results. Every transform takes and returns a Spark
DataFrame; only ``sources`` reads or writes storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
