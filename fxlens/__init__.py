"""fxlens: daily rate series ingest and analytics on Spark.

Snapshots and CSV backups become a clean rate history; per-series windows give
previous rate, percent change, 7-row mean, volatility and z-score, in full or
incrementally; reports return trend, anomaly and detail datasets. Everything is
built from DataFrame operations and built-in expressions.
"""

__version__ = "0.1.0"
