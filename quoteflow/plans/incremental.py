"""Incremental model updates, one batch of raw rows at a time.

Silver and KPI history are insert-only: a batch removes keys already stored before it
appends, so the first stored version of a key is never replaced.  A key stays out as long as its
newest fetch so far is invalid; those fetches are kept aside, so no run has to read
raw rows of earlier runs again.

All large tables are stored by New York trade month, and a batch reads and rewrites only months
that it touches: keys are compared within the batch's months, day summaries (bars, candles and moments) are
recomputed for touched days, and indicators for the bars whose windows hold a touched one.  Each
batch writes under its own id and reads what came before it, so a batch replayed after a stop gives
the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import NEW_YORK, local_date
from ..operators.bars import candles_of_days, day_summaries
from ..operators.indicators import SMA_PERIODS, indicator_panel
from ..operators.kpi import kpi_history, kpi_latest, kpi_snapshot
from ..operators.quotes import KEY, is_valid, keyed_rows, newest_per_key, typed_silver
from ..operators.treechart import chart_of_days
from ..schemas import KPI_HISTORY_COLUMNS, OHLC_COLUMNS, PANEL_COLUMNS, RAW_FIELDS, SILVER_COLUMNS
from .store import MONTH, TableStore

SILVER = "silver_quotes"
INVALID = "invalid_quotes"
JUDGED = "judged_quotes"
HISTORY = "kpi_history"
DAYS = "day_summaries"
PANEL = "indicator_panel"
NEWEST = "newest_fetches"
LATEST = "latest_markets"
DAY_KEY = ["symbol", "trade_date"]
REACH = max(SMA_PERIODS) - 1  # bars before a bar that its indicators depend on


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def _months(df: DataFrame) -> list[str]:
    """The distinct months of a batch: a short list, whatever the size of the batch."""
    return sorted(row[MONTH] for row in df.select(MONTH).distinct().collect())


class IncrementalModels:
    """Silver, history and all daily and KPI tables kept current batch by batch in ``store``."""

    def __init__(self, store: TableStore, tz: str = NEW_YORK):
        self.store = store
        self.tz = tz

    def refresh(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Bring every table up to date with one batch of raw rows."""
        self.update_silver(raw_batch, batch_id)
        self.update_history(batch_id)
        self.refresh_days(batch_id)
        self.refresh_panel(batch_id)
        self.refresh_tiles(batch_id)

    # -- silver and history -------------------------------------------------
    def silver(self, through: int | None = None) -> DataFrame | None:
        before = None if through is None else through + 1
        df = self.store.read(SILVER, before_batch=before)
        return None if df is None else df.select(*SILVER_COLUMNS)

    def batch_silver(self, batch_id: int) -> DataFrame:
        return self.store.read(SILVER, only_batch=batch_id).select(*SILVER_COLUMNS)

    def stored_keys(self, months: list[str], before_batch: int) -> DataFrame | None:
        """Keys of silver rows in ``months``; no other month is read."""
        stored = self.store.read(SILVER, before_batch=before_batch, months=months)
        return None if stored is None else stored.select("symbol", F.col("market_timestamp_raw").alias("t"))

    def update_silver(self, raw_batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's new clean keys; returns the rows this batch stored."""
        month = month_of(local_date(F.col("t"), self.tz))
        newest = newest_per_key(keyed_rows(raw_batch.select(*RAW_FIELDS)))
        if self.store.last_batch(SILVER, before_batch=batch_id) is not None or self.store.exists(INVALID):
            months = _months(keyed_rows(raw_batch).select(month.alias(MONTH)))
            aside = self.store.read(INVALID, before_batch=batch_id, months=months)
            if aside is not None:
                earlier = aside.select(*RAW_FIELDS).join(newest.select(*KEY), KEY, "left_semi")
                newest = newest_per_key(newest.unionByName(earlier))
            newest = newest.join(self.stored_keys(months, batch_id), KEY, "left_anti")
        # Stored first, since a table can't grow while a cached result still reads it.
        self.store.append_batch(newest.withColumn("valid", is_valid()), JUDGED, batch_id, staging=True)
        judged = self.store.read(JUDGED, only_batch=batch_id)
        silver = typed_silver(judged.where("valid"), self.tz)
        self.store.append_batch(silver.withColumn(MONTH, month_of(F.to_date("market_time_us"))), SILVER, batch_id, (MONTH,))
        self.store.append_batch(judged.where("not valid").drop("valid").withColumn(MONTH, month), INVALID, batch_id, (MONTH,))
        return self.batch_silver(batch_id)

    def update_history(self, batch_id: int) -> DataFrame:
        """Append KPI rows of silver rows whose key is not in history.

        Silver is read from the last batch that history has, so a run left out earlier is made up.
        """
        last = self.store.last_batch(HISTORY, before_batch=batch_id)
        new = self.store.read(SILVER, before_batch=batch_id + 1, after_batch=last)
        rows = kpi_history(new).withColumn(MONTH, month_of(F.to_date("market_time_local")))
        if last is not None:
            existing = self.store.read(HISTORY, before_batch=batch_id, months=_months(new))
            rows = rows.join(existing.select("symbol", "market_time_utc"), ["symbol", "market_time_utc"], "left_anti")
        self.store.append_batch(rows, HISTORY, batch_id, (MONTH,))
        return self.history()

    def history(self) -> DataFrame:
        return self.store.read(HISTORY).select(*KPI_HISTORY_COLUMNS)

    # -- bars, candles and moments ------------------------------------------------
    def touched_bars(self, batch_id: int) -> DataFrame:
        """Symbol-days with rows added by the batch: new and earlier tick counts."""
        batch = self.store.read(SILVER, only_batch=batch_id)
        new = batch.groupBy("symbol", F.to_date("market_time_us").alias("trade_date")).agg(F.count(F.lit(1)).alias("new_ticks"))
        zero = F.lit(0).cast("bigint")
        old_rows = self.store.read(SILVER, before_batch=batch_id, months=_months(batch))
        old = old_rows.groupBy("symbol", F.to_date("market_time_us").alias("trade_date")).agg(F.count(F.lit(1)).alias("old_ticks"))
        return new.join(old, DAY_KEY, "left").select(*DAY_KEY, "new_ticks", F.coalesce("old_ticks", zero).alias("old_ticks"))

    def days(self, version: int | None = None) -> DataFrame | None:
        return self.store.read_months(DAYS, version)

    def bars(self, version: int | None = None) -> DataFrame:
        return self.days(version).select(*OHLC_COLUMNS)

    def candles(self, version: int | None = None) -> DataFrame:
        return candles_of_days(self.days(version))

    def treechart(self, version: int | None = None) -> DataFrame:
        return chart_of_days(self.days(version))

    def refresh_days(self, batch_id: int) -> DataFrame:
        """Recompute the days that the batch touched; months without one keep their files."""
        batch = self.store.read(SILVER, only_batch=batch_id)
        months = _months(batch)
        touched = batch.select("symbol", F.to_date("market_time_us").alias("trade_date")).distinct()
        ticks = self.store.read(SILVER, before_batch=batch_id + 1, months=months)
        ticks = ticks.withColumn("trade_date", F.to_date("market_time_us")).join(touched, DAY_KEY, "left_semi")
        days = day_summaries(ticks.select(*SILVER_COLUMNS)).withColumn(MONTH, month_of(F.col("trade_date")))
        previous = self.store.read_months(DAYS, batch_id - 1, months)
        if previous is not None:
            days = days.unionByName(previous.join(touched, DAY_KEY, "left_anti"))
        self.store.write_months(days, DAYS, batch_id, months)
        return self.days(batch_id)

    # -- indicators -----------------------------------------------------------
    def panel(self, version: int | None = None) -> DataFrame:
        return self.store.read_months(PANEL, version).select(*PANEL_COLUMNS)

    def _changed_indicators(self, batch_id: int) -> DataFrame:
        """Indicator rows whose windows hold a touched bar.

        Of each touched symbol, only the bars from ``REACH`` before its first touched one are computed.
        """
        touched = self.touched_bars(batch_id).select(*DAY_KEY, F.lit(True).alias("_touched"))
        bars = self.bars(batch_id).join(touched.select("symbol").distinct(), "symbol", "left_semi").join(touched, DAY_KEY, "left")
        symbol = Window.partitionBy("symbol")
        order = symbol.orderBy("trade_date")
        placed = bars.withColumn("_n", F.row_number().over(order))
        placed = placed.withColumn("_first", F.min(F.when(F.col("_touched"), F.col("_n"))).over(symbol))
        placed = placed.where(F.col("_n") >= F.col("_first") - REACH)
        near = F.max(F.coalesce("_touched", F.lit(False))).over(order.rowsBetween(-REACH, 0))
        return indicator_panel(placed.withColumn("_near", near)).where("_near").select(*PANEL_COLUMNS, month_of(F.col("trade_date")).alias(MONTH))

    def refresh_panel(self, batch_id: int) -> DataFrame:
        """Recompute indicators that the batch changed; months without one keep their files."""
        changed = self._changed_indicators(batch_id).persist()
        months = _months(changed)
        previous = self.store.read_months(PANEL, batch_id - 1, months)
        rows = changed if previous is None else changed.unionByName(previous.join(changed.select(*DAY_KEY), DAY_KEY, "left_anti"))
        self.store.write_months(rows, PANEL, batch_id, months)
        changed.unpersist()
        return self.panel(batch_id)

    # -- KPI tiles ------------------------------------------------------------
    def refresh_tiles(self, batch_id: int) -> None:
        """Keep each symbol's newest fetch and latest market time: one row per symbol, from the last version and the batch."""
        batch = self.batch_silver(batch_id)
        for name, order in ((NEWEST, ["fetched_at", "market_time_utc"]), (LATEST, ["market_time_utc"])):
            previous = self.store.read_version(name, batch_id - 1)
            rows = batch if previous is None else batch.unionByName(previous)
            first = Window.partitionBy("symbol").orderBy(*[F.col(column).desc_nulls_last() for column in order])
            top = rows.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
            self.store.write_version(top, name, batch_id)

    def snapshot(self) -> DataFrame:
        return kpi_snapshot(self.store.read_version(NEWEST))

    def latest(self) -> DataFrame:
        return kpi_latest(kpi_history(self.store.read_version(LATEST)))
