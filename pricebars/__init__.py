"""pricebars: daily market price bars on Apache Spark.

The package flattens daily-series responses into bars, lands them as dated
snapshots, loads a typed raw table, gates it with data-quality checks and
builds a cleaned staging view plus summary and performance marts. Every
transformation is a DataFrame -> DataFrame function, so Catalyst sees the
whole plan and the work runs on executors.
"""

__version__ = "0.1.0"
