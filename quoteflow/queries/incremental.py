"""Jobs of incremental runs: two batches of raw rows split at a fetch time.

Batch 1 holds the raw rows fetched before ``SPLIT_AT`` (2024-01-01 00:00:00
UTC); batch 2 reads the whole raw table again, as a rescan after new arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quotes import clean_quotes
from ..plans.incremental import IncrementalModels
from ..plans.store import TableStore
from ..schemas import OHLC_COLUMNS, PANEL_COLUMNS, SILVER_COLUMNS
from .common import raw

SPLIT_AT = 1704067200


def _two_runs(spark: SparkSession, folder: str, label: str) -> IncrementalModels:
    models = IncrementalModels(TableStore.fresh(spark, label))
    r = raw(spark, folder)
    models.update_silver(r.where(F.col("fetched_at") < SPLIT_AT), 1)
    models.update_silver(r, 2)
    return models


def silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after two runs; keys stored by run 1 keep their run-1 rows."""
    return _two_runs(spark, folder, "silver-inc").silver().select(*SILVER_COLUMNS)


def kpi_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """KPI history appended after each of the two silver runs."""
    models = IncrementalModels(TableStore.fresh(spark, "history-inc"))
    r = raw(spark, folder)
    models.update_silver(r.where(F.col("fetched_at") < SPLIT_AT), 1)
    models.update_history(1)
    models.update_silver(r, 2)
    return models.update_history(2)


def silver_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run 2 rerun after a stop, then a run with nothing new: silver unchanged."""
    models = _two_runs(spark, folder, "silver-rerun")
    r = raw(spark, folder)
    models.update_silver(r, 2)
    models.update_silver(r, 3)
    return models.silver().select(*SILVER_COLUMNS)


def touched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days that run 2 added ticks to, with new and earlier tick counts."""
    return _two_runs(spark, folder, "touched").touched_bars(2)


def _bars_after_two_runs(spark: SparkSession, folder: str, label: str) -> IncrementalModels:
    models = IncrementalModels(TableStore.fresh(spark, label))
    r = raw(spark, folder)
    models.update_silver(r.where(F.col("fetched_at") < SPLIT_AT), 1)
    models.refresh_days(1)
    models.update_silver(r, 2)
    models.refresh_days(2)
    return models


def ohlc_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bars after run 2, recomputing only the bars run 2 touched."""
    return _bars_after_two_runs(spark, folder, "bars-inc").bars(2).select(*OHLC_COLUMNS)


def indicators_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator panel after run 2, recomputed where windows hold a touched bar."""
    models = IncrementalModels(TableStore.fresh(spark, "panel-inc"))
    r = raw(spark, folder)
    for run_id, rows in enumerate([r.where(F.col("fetched_at") < SPLIT_AT), r], 1):
        models.update_silver(rows, run_id)
        models.refresh_days(run_id)
        models.refresh_panel(run_id)
    return models.panel(2).select(*PANEL_COLUMNS)


def silver_by_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stored partitioned by New York trade date, read back."""
    store = TableStore.fresh(spark, "silver-by-date")
    silver = clean_quotes(raw(spark, folder)).withColumn("trade_date", F.to_date("market_time_us"))
    store.overwrite_by_date(silver, "silver_quotes")
    return store.read("silver_quotes").select(*SILVER_COLUMNS, "trade_date")
