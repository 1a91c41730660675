"""Readership analytics for a news site's HTTP request log, built on Spark.

The library ranks the most viewed articles and authors, finds the days whose
error rate passes a threshold, checks the inputs against their declared keys,
lands the raw log as a clean day-partitioned table, and renders the results as
typed DataFrames or a plain-text report.  Every function builds a lazy Spark
plan from DataFrames; only the modules in ``sources`` and the writers in
``plans`` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas"]
