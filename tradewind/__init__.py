"""tradewind: Spark jobs for exchange price bars, corporate actions and marketing reports.

Every operator is a function from DataFrames to a DataFrame, written with the
DataFrame API so that Catalyst plans it.  Jobs that read and write storage take
paths as arguments; scratch space comes from the session's
``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"
