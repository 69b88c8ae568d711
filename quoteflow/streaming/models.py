"""Streaming model updates: poll counts, silver and KPI history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import NEW_YORK, local_date
from ..operators.quotes import keyed_rows
from ..plans.incremental import IncrementalModels
from ..plans.store import TableStore
from .sources import run_available

POLLS = "daily_polls"


def daily_polls(raw_stream: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Running poll counts per symbol and New York market date.

    No watermark: an old market time still updates its day.  The state is one
    count per symbol-day, so it stays small however long the stream runs.
    """
    return keyed_rows(raw_stream).groupBy(
        "symbol", local_date(F.col("t"), tz).alias("trade_date")
    ).agg(F.count(F.lit(1)).alias("polls"))


def run_daily_polls(raw_stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Keep ``daily_polls`` current; each batch writes the complete counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_version(batch, POLLS, batch_id)

    writer = daily_polls(raw_stream).writeStream.outputMode("complete").foreachBatch(handle)
    run_available(writer, checkpoint)


def silver_batches(models: IncrementalModels, with_history: bool = False):
    """A ``foreachBatch`` function: insert-only silver (and history) per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        models.update_silver(batch, batch_id + 1)
        if with_history:
            models.update_history(batch_id + 1)

    return handle


def run_silver_stream(raw_stream: DataFrame, models: IncrementalModels, checkpoint: str,
                      with_history: bool = False) -> None:
    run_available(raw_stream.writeStream.foreachBatch(silver_batches(models, with_history)), checkpoint)
