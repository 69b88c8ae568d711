"""Treechart: latest-day mean price and all-time volatility per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import day_moments


def treechart(silver: DataFrame) -> DataFrame:
    """Per symbol with a tick on the table-wide latest New York date:

    ``avg_price`` (mean price that day), ``volatility`` (population standard
    deviation of all its prices, levels not returns) and ``relative_volatility``
    (volatility over the all-time mean, NULL when that mean is 0).

    Silver is scanned once into per-day moments; the all-time moments are merged
    from them (parallel variance formula), and the latest date is a one-row
    aggregate of the small day table.
    """
    return chart_of_days(day_moments(silver))


def chart_of_days(days: DataFrame) -> DataFrame:
    """:func:`treechart` from per-day moments (see ``day_moments``)."""
    per_symbol = Window.partitionBy("symbol")
    total_n = F.sum("n").over(per_symbol)
    mu = F.sum(F.col("n") * F.col("mean")).over(per_symbol) / total_n
    merged = days.withColumn("_mu", mu).withColumn("_N", total_n)
    stats = merged.groupBy("symbol").agg(
        F.max("_mu").alias("mu"),
        F.max("_N").alias("N"),
        (F.sum("m2") + F.sum(F.col("n") * (F.col("mean") - F.col("_mu")) ** 2)).alias("M2"),
    )
    latest = days.agg(F.max("trade_date").alias("_max_day"))
    on_day = days.join(F.broadcast(latest), F.col("trade_date") == F.col("_max_day")).select(
        "symbol", F.col("mean").alias("avg_price")
    )
    vol = F.sqrt(F.greatest(F.col("M2"), F.lit(0.0)) / F.col("N"))
    return on_day.join(stats, "symbol").select(
        "symbol",
        "avg_price",
        vol.alias("volatility"),
        F.when(F.col("mu") != 0, vol / F.col("mu")).alias("relative_volatility"),
    )
