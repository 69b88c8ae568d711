"""The load job: landing objects newer than each symbol's cursor into the raw table.

One run:

1. classify the current listing against the allow-list and cursors, and write
   that decision per object as the run's manifest (this cuts the lineage every
   later output reads);
2. append the ten raw fields of readable new objects to the raw table;
3. write the quarantine (no symbol, bad name, unreadable body) and the late
   objects, which are returned instead of silently skipped;
4. only then write the advanced cursors, as a new version keyed by run id.

A typed load also holds back rows with values that the raw table can't store, so that one bad
row never stops the models; they are kept with their body, the field and a reason.

A run replayed after a stop reads the cursor version before its own id and
overwrites its own batch partitions, so no object is loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonfields import first_bad_field, is_json_object, parse_body, quote_fields
from ..schemas import RAW_FIELDS
from ..sources import cursors as C
from ..sources.landing import key_symbol, key_timestamp, read_object_folder
from .store import TableStore

MANIFEST = "load_manifest"
RAW = "raw_quotes"
QUARANTINE = "load_quarantine"
HELD_BACK = "held_back_rows"
LATE = "late_objects"
COUNTS = "load_counts"
CURSORS = "load_cursors"


def manifest(classified: DataFrame, typed: bool = False) -> DataFrame:
    """Per listed object: decision, cursor, body and (when new and readable) fields; ``bad`` in a typed load."""
    fields = quote_fields(F.col("_j"))
    bad = [F.when(F.col("_readable"), first_bad_field(F.col("_j"))).alias("bad")] if typed else []
    return classified.select(
        "object_key", "symbol", "landed_ts", "cursor", F.col("_status").alias("status"),
        F.col("_readable").alias("readable"), "body",
        *[F.when(F.col("_readable"), f).alias(f"f_{name}") for f, name in zip(fields, RAW_FIELDS)],
        *bad,
    )


def _rows(m: DataFrame) -> DataFrame:
    ok = m.where((F.col("status") == "new") & F.col("readable"))
    return ok.select("object_key", "landed_ts", *[F.col(f"f_{n}").alias(n) for n in RAW_FIELDS])


def _as_classified(m: DataFrame) -> DataFrame:
    return m.withColumnRenamed("status", "_status").withColumnRenamed("readable", "_readable")


@dataclass
class LoadRun:
    """Handles to what one load run wrote."""

    store: TableStore
    run_id: int

    def loaded(self) -> DataFrame:
        return _rows(self.store.read(MANIFEST, only_batch=self.run_id))

    def raw(self) -> DataFrame:
        return self.store.read(RAW)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE, only_batch=self.run_id)

    def held_back(self) -> DataFrame:
        """Rows of a typed load that the raw table can't store."""
        return self.store.read(HELD_BACK, only_batch=self.run_id)

    def judged(self) -> DataFrame:
        """Per readable object of a typed load: whether its row was appended, and its first bad field if not."""
        ok = self.store.read(MANIFEST, only_batch=self.run_id).where((F.col("status") == "new") & F.col("readable"))
        return ok.select("object_key", F.col("bad").isNull().alias("appended"), "bad.field", "bad.reason")

    def new_raw(self) -> DataFrame:
        """The rows that this run appended to the raw table."""
        return self.store.read(RAW, only_batch=self.run_id).select(*RAW_FIELDS)

    def late(self) -> DataFrame:
        return self.store.read(LATE, only_batch=self.run_id)

    def counts(self) -> DataFrame:
        return self.store.read(COUNTS, only_batch=self.run_id)

    def cursors(self) -> DataFrame:
        return self.store.read_version(CURSORS, self.run_id)

    def refresh(self) -> DataFrame:
        return C.refresh_decision(_as_classified(self.store.read(MANIFEST, only_batch=self.run_id)))


def current_cursors(store: TableStore, run_id: int, initial: DataFrame) -> DataFrame:
    """Cursors a run starts from: the newest version below its id.

    The starting cursors are stored once as version 0, so a replayed run finds
    exactly the version its first attempt started from.
    """
    if run_id < 1:
        raise ValueError("load runs are numbered from 1")
    if not store.exists(CURSORS):
        store.write_version(initial.select("symbol", "last_ts"), CURSORS, 0)
    return store.read_version(CURSORS, run_id - 1)


def run_load(store: TableStore, listing: DataFrame, tracked_symbols: DataFrame,
             initial_cursors: DataFrame, run_id: int, typed: bool = False) -> LoadRun:
    """Run one load against ``listing`` (``object_key``, ``body``) and write its outputs.

    With ``typed``, rows with a value that the raw table can't store are held back.
    """
    cursors = current_cursors(store, run_id, initial_cursors)
    classified = C.classify_listing(listing, tracked_symbols, cursors)
    store.append_batch(manifest(classified, typed), MANIFEST, run_id)
    stored = store.read(MANIFEST, only_batch=run_id)
    m = _as_classified(stored)
    good = stored.where("bad is null") if typed else stored
    store.append_batch(_rows(good).select(*RAW_FIELDS), RAW, run_id)
    if typed:
        store.append_batch(stored.where("bad is not null").select("object_key", "bad.*", "body"), HELD_BACK, run_id)
    store.append_batch(C.corrupt_objects(m), QUARANTINE, run_id)
    store.append_batch(C.late_objects(m), LATE, run_id)
    store.append_batch(C.load_counts(m), COUNTS, run_id)
    store.write_version(C.advance_cursors(cursors, m), CURSORS, run_id)
    return LoadRun(store, run_id)


def load_object_folder(store: TableStore, path: str, tracked_symbols: DataFrame) -> LoadRun:
    """Take over a folder with one file per object: the first load of every tracked symbol.

    The allow-list is small, so its symbols go to the driver to pick the files to open.
    """
    symbols = [row["symbol"] for row in C.tracked_list(tracked_symbols).collect()]
    listing = read_object_folder(store.spark, path, symbols)
    none = store.spark.createDataFrame([], "symbol string, last_ts long")
    return run_load(store, listing, tracked_symbols, none, run_id=1)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def replay_daily_loads(writes: DataFrame, tracked_symbols: DataFrame, cursors: DataFrame):
    """What a daily load would have loaded, run by run, over a write log.

    Run D sees writes up to the end of UTC day D.  After any run a symbol's
    cursor is at least every visible landing second, so an object can only be
    new on the first day it is visible, and only if its second exceeds both the
    starting cursor and every second of the symbol first seen on earlier days.
    That turns the chain of runs into one pass: a top-1 per key, a per-symbol
    running maximum over days (a small table) and one join, instead of one
    job per day driven from the driver.

    Returns ``(loaded, cursor_changes)``: loaded rows with ``run_date``, and per
    run the symbols whose cursor moved, with the new value.
    """
    tracked = C.tracked_list(tracked_symbols)
    init = cursors.select("symbol", F.col("last_ts").alias("_init"))
    w = writes.select(
        "object_key", "body", "written_at",
        key_symbol(F.col("object_key")).alias("symbol"),
        key_timestamp(F.col("object_key")).alias("landed_ts"),
        utc_day(F.col("written_at")).alias("run_date"),
    ).where(F.col("landed_ts").isNotNull() & (F.col("symbol") != C.NO_SYMBOL_PREFIX))
    w = w.join(tracked, "symbol", "left_semi")
    first = Window.partitionBy("object_key").orderBy(
        F.col("run_date").asc(), F.col("written_at").desc(), F.col("body").desc())
    objects = w.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    per_day = objects.groupBy("symbol", "run_date").agg(F.max("landed_ts").alias("_day_max"))
    before = Window.partitionBy("symbol").orderBy("run_date")
    per_day = per_day.withColumn(
        "_prior", F.max("_day_max").over(before.rowsBetween(Window.unboundedPreceding, -1))
    ).join(init, "symbol", "left")
    zero = F.lit(0).cast("bigint")
    start = F.coalesce(F.col("_init"), zero)
    per_day = per_day.withColumn("_threshold", F.greatest(start, F.coalesce(F.col("_prior"), start)))
    new = objects.join(per_day.select("symbol", "run_date", "_threshold"), ["symbol", "run_date"])
    new = new.where(F.col("landed_ts") > F.col("_threshold")).withColumn("_j", parse_body(F.col("body")))
    loaded = new.where(is_json_object(F.col("body"), F.col("_j"))).select(
        "run_date", "object_key", "landed_ts", *quote_fields(F.col("_j"))
    )
    changes = per_day.where(F.col("_day_max") > F.col("_threshold")).select(
        "run_date", "symbol", F.col("_day_max").alias("last_ts")
    )
    return loaded, changes
