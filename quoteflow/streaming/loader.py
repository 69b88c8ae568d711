"""Streaming load and the continuous topic-to-dashboard job.

Each micro-batch runs the load job against the objects written in that batch
(their latest write in the log), with the cursor version the previous batch
left; the batch's own id keys every table it writes, so a replayed batch does
not load an object twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import load as P
from ..plans.incremental import SILVER, IncrementalModels
from ..plans.store import TableStore
from ..schemas import RAW_FIELDS
from ..sources import landing as L
from ..sources import messages as M
from .sources import run_available

WRITE_LOG = "landing_writes"
RUN_LOG = "refresh_runs"


def load_batches(store: TableStore, tracked_symbols: DataFrame, initial_cursors: DataFrame,
                 raw_base: DataFrame | None = None, refresh: bool = False):
    """A ``foreachBatch`` function over landing writes: log, load, optionally refresh.

    Only the batch's own writes are looked at: an object written before has been loaded, so it is
    late whatever it holds now.  The first refresh also takes the raw rows of ``raw_base``.
    """
    models = IncrementalModels(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        store.append_batch(batch.select("object_key", "body", "written_at"), WRITE_LOG, run_id)
        listing = L.latest_writes(store.read(WRITE_LOG, only_batch=run_id))
        run = P.run_load(store, listing, tracked_symbols, initial_cursors, run_id, typed=True)
        decision = run.refresh().collect()[0]
        refreshed = bool(refresh and decision.refresh)
        if refreshed:
            first = raw_base is not None and store.last_batch(SILVER, before_batch=run_id) is None
            models.refresh(raw_base.select(*RAW_FIELDS).unionByName(run.new_raw()) if first else run.new_raw(), run_id)
        spark = batch.sparkSession
        entry = spark.createDataFrame(
            [(run_id, int(decision.new_objects), refreshed)],
            "run_id int, new_objects long, refreshed boolean")
        store.append_batch(entry.withColumn("finished_at", F.current_timestamp()), RUN_LOG, run_id)

    return handle


def run_load_stream(writes: DataFrame, store: TableStore, tracked_symbols: DataFrame,
                    cursors: DataFrame, checkpoint: str) -> None:
    run_available(writes.writeStream.foreachBatch(load_batches(store, tracked_symbols, cursors)), checkpoint)


def run_minute_schedule(writes: DataFrame, store: TableStore, tracked_symbols: DataFrame,
                        cursors: DataFrame, raw_base: DataFrame, checkpoint: str,
                        interval: str = "1 minute") -> None:
    """One load and refresh per interval.

    A processing-time trigger never runs two micro-batches at once; an interval
    missed while a batch was running is not made up later, and with no new
    objects the refresh is skipped.  Processes what is available, then stops.
    """
    query = (
        writes.writeStream.foreachBatch(load_batches(store, tracked_symbols, cursors, raw_base, refresh=True))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def end_to_end_batches(store: TableStore, tracked_symbols: DataFrame, initial_cursors: DataFrame):
    """A ``foreachBatch`` function over topic messages: land, load, then bring all models up to date.

    Each step reads the batch and the months it touches, not what earlier batches landed.
    """
    models = IncrementalModels(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        tagged = batch.persist()
        good, bad = M.split_messages(tagged, keep=("partition", "offset", "timestamp"))
        L.write_landing(L.landing_records(good), store.path("landing"), batch_id=run_id)
        store.append_batch(bad, "undecodable_messages", run_id)
        tagged.unpersist()
        landed = L.read_landing(batch.sparkSession, store.path("landing"), batch_id=run_id)
        run = P.run_load(store, L.last_landed(landed), tracked_symbols, initial_cursors, run_id, typed=True)
        if run.refresh().collect()[0].refresh:
            models.refresh(run.new_raw(), run_id)

    return handle


def run_end_to_end(messages: DataFrame, store: TableStore, tracked_symbols: DataFrame,
                   cursors: DataFrame, checkpoint: str) -> None:
    run_available(messages.writeStream.foreachBatch(end_to_end_batches(store, tracked_symbols, cursors)),
                  checkpoint)
