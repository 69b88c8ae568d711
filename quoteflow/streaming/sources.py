"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_TABLES


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream ``{name}.parquet`` (or ``{name}*.parquet`` parts) in ``folder``; each may be a file or a folder of part files.

    Files are taken in arrival order; a restarted query resumes after the files
    its checkpoint has committed.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (one restartable run)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
