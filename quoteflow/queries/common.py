"""Shared helpers of the ready-to-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quotes import clean_quotes
from ..sources.tables import read_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_quotes")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over the raw table in one full run."""
    return clean_quotes(raw(spark, folder))
