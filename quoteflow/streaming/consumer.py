"""Stream consumers of the quote topic: decoding with quarantine, and landing.

Both write through ``foreachBatch`` into batch-keyed tables, so a micro-batch
replayed after a failure overwrites its own output: with the source offsets in
the checkpoint, every message ends up processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..plans.store import TableStore
from ..sources import landing as L
from ..sources import messages as M
from .sources import run_available

DECODED = "decoded_quotes"
QUARANTINE = "undecodable_messages"
LANDING = "landing"


def decode_batches(store: TableStore):
    """A ``foreachBatch`` function: decoded records and quarantine per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist()
        good, bad = M.split_messages(tagged)
        store.append_batch(good, DECODED, batch_id)
        store.append_batch(bad, QUARANTINE, batch_id)
        tagged.unpersist()

    return handle


def land_batches(store: TableStore):
    """A ``foreachBatch`` function: land decoded records, quarantine the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist()
        good, bad = M.split_messages(tagged, keep=("partition", "offset", "timestamp"))
        L.write_landing(L.landing_records(good), store.path(LANDING), batch_id=batch_id)
        store.append_batch(bad, QUARANTINE, batch_id)
        tagged.unpersist()

    return handle


def run_decode_stream(messages: DataFrame, store: TableStore, checkpoint: str) -> None:
    run_available(messages.writeStream.foreachBatch(decode_batches(store)), checkpoint)


def run_land_stream(messages: DataFrame, store: TableStore, checkpoint: str) -> None:
    run_available(messages.writeStream.foreachBatch(land_batches(store)), checkpoint)
