"""barsight: daily market price bar analytics on Apache Spark.

The library turns daily price bars (ticker, Date, open, high, low, close, volume)
into published metric tables and the queries that serve them.  Every public
function takes and returns Spark DataFrames; nothing is collected to the Spark
driver, so the same code runs on a laptop session and on a large cluster.

Subpackages
-----------
sources    readers for bar tables, vendor CSV files and published metric tables
functions  column expressions shared by the operators (percent rounding,
           completeness checks, date parsing)
operators  reusable DataFrame transformations: the bar series (previous close,
           returns), weighted moments, data quality checks, calendars, analytics
plans      end-to-end jobs: metric tables, serving, feed handling, service logs
streaming  Structured Streaming jobs over the revision feed and file drops
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
