"""Jobs of the load step: landing objects against per-symbol cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import daily_ohlc
from ..operators.quotes import clean_quotes
from ..plans import load as P
from ..plans.merge import merge_landing, merged_counts
from ..plans.repair import changed_bars, lost_quotes
from ..plans.replay import replay_history
from ..plans.store import TableStore
from ..schemas import LANDED_COLUMNS, RAW_FIELDS, SILVER_COLUMNS
from ..sources import cursors as C
from ..sources.landing import key_symbol, latest_writes
from ..sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    listing = latest_writes(read_table(spark, folder, "landing_writes"))
    return listing, read_table(spark, folder, "tracked_symbols"), read_table(spark, folder, "load_cursors")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    listing, tracked, cursors = _inputs(spark, folder)
    return C.classify_listing(listing, tracked, cursors)


def load_new_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Run one load.

    Returns the rows loaded (object key, landing second, ten fields); the raw
    table, quarantine, late list, counts and cursor versions are written too.
    """
    store = TableStore.fresh(spark, "load")
    listing, tracked, cursors = _inputs(spark, folder)
    return P.run_load(store, listing, tracked, cursors, run_id=1).loaded().select(*LANDED_COLUMNS)


def advanced_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor table version written last by one load."""
    store = TableStore.fresh(spark, "load")
    listing, tracked, cursors = _inputs(spark, folder)
    return P.run_load(store, listing, tracked, cursors, run_id=1).cursors().select("symbol", "last_ts")


def late_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects at or below their symbol's cursor, with the cursor they lost to."""
    return C.late_objects(_classified(spark, folder))


def corrupt_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects quarantined by the load: no symbol, bad name, unreadable body."""
    return C.corrupt_objects(_classified(spark, folder))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded symbol: new, loaded, unreadable and late objects."""
    return C.load_counts(_classified(spark, folder))


def refresh_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the model refresh runs after this load."""
    return C.refresh_decision(_classified(spark, folder))


def effective_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor each tracked symbol is loaded against."""
    return C.effective_cursors(read_table(spark, folder, "tracked_symbols"),
                               read_table(spark, folder, "load_cursors"))


def untracked_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects per symbol prefix that the load ignores."""
    listing = latest_writes(read_table(spark, folder, "landing_writes"))
    return C.untracked_objects(listing, read_table(spark, folder, "tracked_symbols"))


def load_runs_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily loads replayed over the write log; cursor changes stored per run."""
    store = TableStore.fresh(spark, "replay")
    loaded, changes = P.replay_daily_loads(
        read_table(spark, folder, "landing_writes"),
        read_table(spark, folder, "tracked_symbols"),
        read_table(spark, folder, "load_cursors"),
    )
    store.overwrite_by_date(changes, "cursor_changes", "run_date")
    return loaded.select("run_date", *LANDED_COLUMNS)


def replay_load_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily loads and incremental refreshes replayed: the KPI history, with the run that added each row."""
    loaded, _ = P.replay_daily_loads(
        read_table(spark, folder, "landing_writes"),
        read_table(spark, folder, "tracked_symbols"),
        read_table(spark, folder, "load_cursors"),
    )
    return replay_history(loaded)


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """One load that holds back rows the raw table can't store; per object, whether it was appended and why not."""
    store = TableStore.fresh(spark, "typed-load")
    listing, tracked, cursors = _inputs(spark, folder)
    run = P.run_load(store, listing, tracked, cursors, run_id=1, typed=True)
    return run.judged()


def compact_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing store's objects into few files; per symbol, what the merged store holds."""
    store = TableStore.fresh(spark, "merged")
    return merged_counts(merge_landing(store, read_table(spark, folder, "landing_writes"), 1))


def recover_late_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Add quotes that cursors skipped to the raw table; the daily bars that this changes."""
    store = TableStore.fresh(spark, "repair")
    raw = read_table(spark, folder, "raw_quotes")
    store.append_batch(lost_quotes(_classified(spark, folder), raw), P.RAW, 1)
    return changed_bars(raw, raw.select(*RAW_FIELDS).unionByName(store.read(P.RAW).select(*RAW_FIELDS)))


def raw_load_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One load, then silver rebuilt over the old raw rows plus the loaded ones."""
    store = TableStore.fresh(spark, "load")
    listing, tracked, cursors = _inputs(spark, folder)
    run = P.run_load(store, listing, tracked, cursors, run_id=1)
    raw = read_table(spark, folder, "raw_quotes").unionByName(run.raw().select(*RAW_FIELDS))
    store.overwrite(clean_quotes(raw), "silver_quotes")
    return store.read("silver_quotes").select(*SILVER_COLUMNS)


def backfill_new_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of tracked symbols without a cursor, from their whole landing history.

    Objects of other symbols are left out before anything else is done.
    """
    tracked, cursors = read_table(spark, folder, "tracked_symbols"), read_table(spark, folder, "load_cursors")
    new = C.tracked_list(tracked).join(cursors, "symbol", "left_anti")
    writes = read_table(spark, folder, "landing_writes").withColumn("symbol", key_symbol(F.col("object_key")))
    listing = latest_writes(writes.join(new, "symbol", "left_semi"))
    rows = C.new_rows(C.classify_listing(listing, tracked, cursors))
    return daily_ohlc(clean_quotes(rows.select(*RAW_FIELDS)))
