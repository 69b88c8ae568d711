"""Replaying runs over a log in one pass, instead of one job per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.kpi import kpi_history
from ..operators.quotes import KEY, is_valid, keyed_rows, typed_silver
from ..schemas import PRICE_FIELDS, RAW_FIELDS

FETCH = ["fetched_at", *PRICE_FIELDS]


def first_accepted(loaded: DataFrame) -> DataFrame:
    """Per quote key, the run that first stored it in silver, with the row stored: ``run_date`` and the raw fields.

    ``loaded`` holds the raw fields and ``run_date`` of every row that the runs loaded.  A run takes a
    key's newest fetch among all rows so far and stores it if it is valid; a stored row never
    changes.  So the answer is the first run at which the running newest fetch is valid.  Each run's
    copies of a key are reduced to one before they meet, which leaves one row per key and run at most.
    Structs order like fetches do: by fetch time, then by prices, with NULL last and NaN first.
    """
    newest = F.max(F.struct(*FETCH))
    per_run = keyed_rows(loaded).groupBy(*KEY, "run_date").agg(newest.alias("_in_run"))
    so_far = Window.partitionBy(*KEY).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_run.select(*KEY, "run_date", F.max("_in_run").over(so_far).alias("_newest")).select(*KEY, "run_date", "_newest.*")
    accepted = running.where(is_valid()).groupBy(*KEY).agg(
        F.min("run_date").alias("run_date"), F.min_by(F.struct(*FETCH), "run_date").alias("_row"))
    return accepted.select("run_date", *KEY, "_row.*").select("run_date", *RAW_FIELDS)


def replay_history(loaded: DataFrame) -> DataFrame:
    """The KPI history that incremental refreshes after each run would have built, with the run that added each row."""
    return kpi_history(typed_silver(first_accepted(loaded), keep=("run_date",)), keep=("run_date",))
