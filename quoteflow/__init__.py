"""Spark-native analytics for market quotes.

Quotes arrive as vendor API responses, travel as JSON topic messages, land as
JSON objects, are loaded into a raw table and are refined into a clean tick
table, daily bars, indicators and dashboard KPI tables.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs in batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
