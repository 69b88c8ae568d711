"""Daily bars from silver ticks, bucketed by New York calendar date.

Both bar kinds are one hash aggregate per ``(symbol, date)``: the first and last
tick come from ``min_by`` / ``max_by`` on a scalar order key, which combine
partially on the map side, so a hot symbol-day is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.checks import positive
from ..functions.clock import tick_order


def _with_day(silver: DataFrame) -> DataFrame:
    return silver.withColumn("trade_date", F.to_date("market_time_us")).withColumn(
        "_order", tick_order(F.col("market_timestamp_raw"), F.col("market_time_us"))
    )


def daily_ohlc(silver: DataFrame) -> DataFrame:
    """Open, high, low, close of tick prices per symbol and New York date.

    Only ticks with a positive price count.  ``open`` / ``close`` are the prices
    of the earliest / latest tick by wall clock (the repeated autumn hour is
    ordered by epoch second); the vendor's own day fields are not used.
    """
    ticks = _with_day(silver).where(positive(F.col("current_price")))
    price = F.col("current_price")
    return ticks.groupBy("symbol", "trade_date").agg(
        F.min_by(price, "_order").alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, "_order").alias("close"),
        F.max("market_time_us").alias("last_tick_time"),
    )


def bars_with_restated_close(silver: DataFrame) -> DataFrame:
    """Daily bars with the previous close that the vendor gave at the tick of ``open``.

    Unlike the bar before, that close already allows for share splits.
    """
    ticks = _with_day(silver).where(positive(F.col("current_price")))
    price = F.col("current_price")
    return ticks.groupBy("symbol", "trade_date").agg(
        F.min_by(price, "_order").alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, "_order").alias("close"),
        F.min_by("prev_close", "_order").alias("restated_close"),
    )


def candlesticks(silver: DataFrame, last_n: int | None = None) -> DataFrame:
    """Daily candles: vendor day range as wick, first / last tick, mean price.

    Every day is returned unless ``last_n`` asks for each symbol's latest days.
    """
    ticks = _with_day(silver)
    price = F.col("current_price")
    candles = ticks.groupBy("symbol", F.col("trade_date").alias("candle_time")).agg(
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.min_by(price, "_order").alias("candle_open"),
        F.max_by(price, "_order").alias("candle_close"),
        F.avg(price).alias("trend_line"),
    )
    return latest_days(candles, last_n, "candle_time") if last_n else candles


def day_summaries(silver: DataFrame) -> DataFrame:
    """Everything the daily tables need of each symbol-day, in one aggregate.

    Bars, candles and per-day moments are projections of it: ``OHLC_COLUMNS``, ``candles_of_days`` and ``n``,
    ``mean`` and ``m2``.  Silver holds only positive prices, so bars need no filter of their own.
    """
    price = F.col("current_price")
    return _with_day(silver).groupBy("symbol", "trade_date").agg(
        F.min_by(price, "_order").alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, "_order").alias("close"),
        F.max("market_time_us").alias("last_tick_time"),
        F.min("day_low").alias("candle_low"),
        F.max("day_high").alias("candle_high"),
        F.count(F.lit(1)).alias("n"),
        F.avg(price).alias("mean"),
        (F.var_pop(price) * F.count(F.lit(1))).alias("m2"),
    )


def candles_of_days(days: DataFrame) -> DataFrame:
    """:func:`candlesticks` from stored day summaries."""
    return days.select("symbol", F.col("trade_date").alias("candle_time"), "candle_low", "candle_high",
                       F.col("open").alias("candle_open"), F.col("close").alias("candle_close"), F.col("mean").alias("trend_line"))


def latest_days(bars: DataFrame, n: int, date_col: str = "trade_date") -> DataFrame:
    """Rows of each symbol's ``n`` most recent dates (dates are unique per symbol)."""
    w = Window.partitionBy("symbol").orderBy(F.col(date_col).desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def day_ranges(silver: DataFrame) -> DataFrame:
    """Per symbol-day, the tick range next to the vendor's reported range.

    One aggregate yields both bar kinds' ranges, so comparing them needs no join.
    """
    ticks = _with_day(silver)
    price = F.col("current_price")
    counted = F.when(positive(price), price)
    return ticks.groupBy("symbol", "trade_date").agg(
        F.max(counted).alias("tick_high"),
        F.max("day_high").alias("vendor_high"),
        F.min(counted).alias("tick_low"),
        F.min("day_low").alias("vendor_low"),
    )


def range_discrepancy(silver: DataFrame) -> DataFrame:
    """Days whose tick range differs from the vendor's range."""
    ranges = day_ranges(silver).where(F.col("tick_high").isNotNull())
    differs = (F.col("tick_high") != F.col("vendor_high")) | (F.col("tick_low") != F.col("vendor_low"))
    return ranges.where(differs)


def daily_median(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median tick price per symbol-day (rank error about 1/accuracy)."""
    ticks = _with_day(silver).where(positive(F.col("current_price")))
    return ticks.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("current_price", 0.5, accuracy).alias("median_price"),
    )


def day_moments(silver: DataFrame) -> DataFrame:
    """Per symbol-day: tick count, mean price and sum of squared deviations.

    These merge exactly into all-time moments per symbol, so a single scan of
    silver serves both the latest-day mean and the all-time volatility.
    """
    prices = silver.where(F.col("current_price").isNotNull()).select(
        "symbol", F.to_date("market_time_us").alias("trade_date"), F.col("current_price").alias("p")
    )
    return prices.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean"),
        (F.var_pop("p") * F.count(F.lit(1))).alias("m2"),
    )
