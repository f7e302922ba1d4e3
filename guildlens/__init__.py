"""guildlens: analytics over online community activity, built on Spark.

The library turns half-hourly presence samples and daily member rosters into
clean, date-partitioned tables and answers questions about them: membership
overlap between servers, voice-channel load, activity by hour and week,
popular games, server growth, sessions, churn and more.

Every operator is a function from DataFrames (and plain parameters) to a
DataFrame, composed from Spark's built-in functions so Catalyst can push
filters into the Parquet scans and keep the work inside the JVM.
"""

__version__ = "0.1.0"
