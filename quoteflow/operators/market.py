"""Market summaries over daily bars and silver ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.checks import positive
from ..functions.clock import tick_order
from .indicators import RSI_PERIOD, bar_window, with_rsi

SESSION_MINUTES = (570, 960)  # 09:30 to 16:00 New York time, as minutes of the day


def returns_volatility(bars: DataFrame) -> DataFrame:
    """Per symbol, the number and the population standard deviation of its close-to-close returns."""
    change = F.col("close") / F.lag("close").over(bar_window()) - 1
    return bars.select("symbol", change.alias("r")).groupBy("symbol").agg(
        F.count("r").alias("returns"), F.stddev_pop("r").alias("volatility"))


def rsi_alerts(bars: DataFrame, low: float = 30, high: float = 70) -> DataFrame:
    """Bars whose RSI enters the zone above ``high`` or below ``low``.

    The first bars of a symbol have no zone until a full period of price changes lies behind them.
    """
    w = bar_window()
    rsi = F.round("rsi_14", 6)
    zone = F.when(rsi > high, "overbought").when(rsi < low, "oversold")
    found = with_rsi(bars).withColumn("_n", F.row_number().over(w))
    found = found.withColumn("alert", F.when(F.col("_n") > RSI_PERIOD, zone)).withColumn("_before", F.lag("alert").over(w))
    entered = F.col("alert").isNotNull() & ~F.col("alert").eqNullSafe(F.col("_before"))
    return found.where(entered).select("symbol", "trade_date", "alert", "close", "rsi_14")


def market_day_summary(silver: DataFrame) -> DataFrame:
    """Per New York date: symbols that rose, fell or stayed by their last tick, and the extreme movers.

    The vendor's change fields are used as they are; NULL and NaN count for none.  Ties between
    movers go to the first symbol.
    """
    order = tick_order(F.col("market_timestamp_raw"), F.col("market_time_us"))
    last = silver.groupBy(F.to_date("market_time_us").alias("trade_date"), "symbol").agg(
        F.max_by("change_amount", order).alias("change"), F.max_by("change_percent", order).alias("percent"))
    known = F.col("percent").isNotNull() & ~F.isnan("percent")
    mover = F.struct("symbol", "percent")
    days = last.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(positive(F.col("change"))).alias("advancers"),
        F.count_if(F.col("change") < 0).alias("decliners"),
        F.count_if(F.col("change") == 0).alias("unchanged"),
        F.min_by(mover, F.when(known, F.struct(-F.col("percent"), "symbol"))).alias("gainer"),
        F.min_by(mover, F.when(known, F.struct("percent", "symbol"))).alias("loser"),
    )
    return days.select(
        "trade_date", "symbols", "advancers", "decliners", "unchanged",
        F.col("gainer.symbol").alias("top_gainer"), F.col("gainer.percent").alias("top_gain"),
        F.col("loser.symbol").alias("top_loser"), F.col("loser.percent").alias("top_loss"))


def session_coverage(silver: DataFrame) -> DataFrame:
    """Per symbol and trading date, the minutes of the regular session with a clean tick.

    A trading date is one on which any symbol has a session tick.  Each symbol has a row for every
    trading date since its first one, so days without a tick show up with 0.
    """
    start, end = SESSION_MINUTES
    at = F.col("market_time_us")
    minute = F.hour(at) * 60 + F.minute(at)
    ticks = silver.where((F.weekday(at) < 5) & (minute >= start) & (minute < end))
    covered = ticks.groupBy("symbol", F.to_date(at).alias("trade_date")).agg(F.count_distinct(minute).alias("minutes"))
    latest = covered.agg(F.max("trade_date")).scalar()
    days = covered.groupBy("symbol").agg(F.min("trade_date").alias("first")).select(
        "symbol", F.explode(F.sequence("first", latest)).alias("trade_date"))
    days = days.join(covered.select("trade_date").distinct(), "trade_date", "left_semi")
    minutes = F.coalesce("minutes", F.lit(0).cast("bigint"))
    return days.join(covered, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", minutes.alias("covered_minutes"), (minutes / (end - start)).alias("coverage"))
