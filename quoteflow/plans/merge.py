"""The landing store's small objects, merged into few files.

A merge reads what was written since the last one, keeps each object's latest write and stores the result as a
new version of the whole store.  Readers see the old version until the new one is complete, so a merge that is
stopped halfway loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.landing import key_symbol, latest_writes
from .store import TableStore

MERGED = "merged_landing"
FILE_BYTES = 128_000_000


def merge_landing(store: TableStore, writes: DataFrame, version: int, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge ``writes(object_key, body, written_at)`` into the store and return all it holds.

    Keys, bodies and write times stay as they are; replaced writes are left out.  Files hold about ``file_bytes`` of
    text and follow the order of symbols, so a filter on ``symbol`` skips the files of others.  Without news nothing is written.
    """
    writes = writes.select("object_key", "body", "written_at")
    current = store.read_version(MERGED, version - 1)
    if current is not None:
        writes = writes.unionByName(current.select("object_key", "body", "written_at"))
    listing = latest_writes(writes)
    if current is not None and listing.join(current, ["object_key", "body", "written_at"], "left_anti").isEmpty():
        return current
    size = listing.agg(F.sum(F.octet_length("body") + F.octet_length("object_key"))).first()[0] or 0
    laid_out = listing.withColumn("symbol", key_symbol(F.col("object_key")))
    laid_out = laid_out.repartitionByRange(int(size // file_bytes) + 1, "symbol", "object_key")
    store.write_version(laid_out.sortWithinPartitions("symbol", "object_key"), MERGED, version)
    return store.read_version(MERGED, version)


def merged_counts(merged: DataFrame) -> DataFrame:
    """Per symbol: how many objects the merged store holds, and their first and last write times."""
    return merged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("objects"), F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written"))
