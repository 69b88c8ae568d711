"""Jobs that run as Structured Streaming queries over the input tables.

Each reads its table as a file stream, processes everything available, stops,
and starts again from the same checkpoint (which must find nothing new), then
returns what the stream stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.incremental import IncrementalModels
from ..plans.load import RAW
from ..plans.refresh import refresh_models, table_sizes
from ..plans import load as P
from ..plans.store import TableStore
from ..schemas import LANDED_COLUMNS, OHLC_COLUMNS, RAW_FIELDS, SILVER_COLUMNS
from ..sources import landing as L
from ..sources.tables import read_table
from ..streaming import alerts as SA
from ..streaming import consumer as SC
from ..streaming import loader as SL
from ..streaming import models as SM
from ..streaming.sources import stream_table


def _twice(run) -> None:
    run()
    run()


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic continuously, with a quarantine side output; stop and resume."""
    store = TableStore.fresh(spark, "decode-stream")
    messages = stream_table(spark, folder, "quote_messages")
    _twice(lambda: SC.run_decode_stream(messages, store, store.path("_checkpoint")))
    return store.read(SC.DECODED)


def land_quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land topic messages as JSON objects per symbol continuously; the final listing."""
    store = TableStore.fresh(spark, "land-stream")
    messages = stream_table(spark, folder, "quote_messages")
    _twice(lambda: SC.run_land_stream(messages, store, store.path("_checkpoint")))
    listing = L.landing_listing(spark, store.path(SC.LANDING))
    return L.listing_fields(listing).select(*LANDED_COLUMNS)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts straight from the topic when a price moves five percent from the previous close; stop and resume."""
    store = TableStore.fresh(spark, "alert-stream")
    messages = stream_table(spark, folder, "quote_messages")
    _twice(lambda: SA.run_alert_stream(messages, store, store.path("_checkpoint")))
    return SA.current_alerts(store)


def stream_daily_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Running raw poll counts per symbol and New York date from a raw stream."""
    store = TableStore.fresh(spark, "polls-stream")
    raw = stream_table(spark, folder, "raw_quotes")
    _twice(lambda: SM.run_daily_polls(raw, store, store.path("_checkpoint")))
    return store.read_version(SM.POLLS).select("symbol", "trade_date", "polls")


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only silver fed by a raw stream, one micro-batch at a time."""
    models = IncrementalModels(TableStore.fresh(spark, "silver-stream"))
    raw = stream_table(spark, folder, "raw_quotes")
    _twice(lambda: SM.run_silver_stream(raw, models, models.store.path("_checkpoint")))
    return models.silver().select(*SILVER_COLUMNS)


def stream_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """KPI history appended from each micro-batch's newly stored silver rows."""
    models = IncrementalModels(TableStore.fresh(spark, "history-stream"))
    raw = stream_table(spark, folder, "raw_quotes")
    _twice(lambda: SM.run_silver_stream(raw, models, models.store.path("_checkpoint"), with_history=True))
    return models.history()


def stream_load_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming load of landing writes against cursors; the rows loaded."""
    store = TableStore.fresh(spark, "load-stream")
    writes = stream_table(spark, folder, "landing_writes")
    tracked = read_table(spark, folder, "tracked_symbols")
    cursors = read_table(spark, folder, "load_cursors")
    _twice(lambda: SL.run_load_stream(writes, store, tracked, cursors, store.path("_checkpoint")))
    manifest = store.read(P.MANIFEST)
    return P._rows(manifest).select(*LANDED_COLUMNS)


def stream_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Topic to dashboard: land, load, silver, history and gold per micro-batch."""
    store = TableStore.fresh(spark, "end-to-end")
    messages = stream_table(spark, folder, "quote_messages")
    tracked = read_table(spark, folder, "tracked_symbols")
    cursors = read_table(spark, folder, "load_cursors")
    _twice(lambda: SL.run_end_to_end(messages, store, tracked, cursors, store.path("_checkpoint")))
    return IncrementalModels(store).bars().select(*OHLC_COLUMNS)


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """One load; when it found new objects, rebuild every model table in order.

    Returns the size of each rebuilt table, and no row when nothing was new.
    """
    store = TableStore.fresh(spark, "refresh")
    listing = L.latest_writes(read_table(spark, folder, "landing_writes"))
    run = P.run_load(store, listing, read_table(spark, folder, "tracked_symbols"),
                     read_table(spark, folder, "load_cursors"), run_id=1)
    if not run.refresh().collect()[0].refresh:
        return spark.createDataFrame([], "table string, rows long")
    raw = read_table(spark, folder, "raw_quotes").unionByName(store.read(RAW).select(*RAW_FIELDS))
    refresh_models(store, raw)
    return table_sizes(spark, store)


def minute_refresh_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Load and refresh on a one-minute trigger; the log of runs."""
    store = TableStore.fresh(spark, "schedule")
    writes = stream_table(spark, folder, "landing_writes")
    SL.run_minute_schedule(writes, store, read_table(spark, folder, "tracked_symbols"),
                           read_table(spark, folder, "load_cursors"),
                           read_table(spark, folder, "raw_quotes"), store.path("_checkpoint"))
    return store.read(SL.RUN_LOG).select("run_id", "new_objects", "refreshed")
