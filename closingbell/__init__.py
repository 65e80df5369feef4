"""closingbell: end-of-day market data on Spark.

Loads vendor price files into a bar table partitioned by exchange, computes
per-symbol statistics snapshots (previous close, day and 52-week ranges,
average volumes, 52-week change, moving averages) for one date or for every
date at once, ranks symbols in monthly reports, and publishes the results as
partitioned tables, text records, CSV folders or an export table.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming so
that Catalyst and adaptive execution plan the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
