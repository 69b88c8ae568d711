"""Per-symbol load cursors and the classification of landing objects against them.

A symbol is loaded when the allow-list tracks it.  Its cursor is the newest
landing second already loaded (0 when it has none).  An object is new when its
name carries a second strictly above the cursor; at or below, it is late and
is returned rather than silently skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import is_json_object, parse_body, quote_fields
from ..functions.rows import rows_where
from .landing import key_symbol, key_timestamp

NO_SYMBOL_PREFIX = "None"


def tracked_list(tracked_symbols: DataFrame) -> DataFrame:
    """Symbols currently tracked (exact text), one row each."""
    return tracked_symbols.where(F.col("tracked")).select("symbol").distinct()


def effective_cursors(tracked_symbols: DataFrame, cursors: DataFrame) -> DataFrame:
    """The cursor each tracked symbol is loaded against; 0 when it has none."""
    cur = cursors.select("symbol", F.col("last_ts").alias("_ts"))
    return tracked_list(tracked_symbols).join(cur, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_ts"), F.lit(0).cast("bigint")).alias("last_ts"),
        F.col("_ts").isNotNull().alias("has_cursor"),
    )


def classify_listing(listing: DataFrame, tracked_symbols: DataFrame, cursors: DataFrame) -> DataFrame:
    """Tag each listed object with symbol, landed second, cursor and status.

    ``_status``: 'new', 'late', 'bad_name', 'no_symbol' or 'untracked'.  New
    objects also get ``_readable``.  The allow-list and cursor table hold one
    row per symbol; the joins let adaptive execution broadcast them when small.
    """
    objects = listing.select(
        "object_key",
        "body",
        key_symbol(F.col("object_key")).alias("symbol"),
        key_timestamp(F.col("object_key")).alias("landed_ts"),
    )
    tracked = tracked_list(tracked_symbols).withColumn("_tracked", F.lit(True))
    cur = cursors.select("symbol", F.col("last_ts").alias("_last_ts"))
    tagged = objects.join(tracked, "symbol", "left").join(cur, "symbol", "left")
    loaded = F.coalesce(F.col("_tracked"), F.lit(False)) & (F.col("symbol") != NO_SYMBOL_PREFIX)
    cursor = F.coalesce(F.col("_last_ts"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("symbol") == NO_SYMBOL_PREFIX, F.lit("no_symbol"))
        .when(~loaded, F.lit("untracked"))
        .when(F.col("landed_ts").isNull(), F.lit("bad_name"))
        .when(F.col("landed_ts") > cursor, F.lit("new"))
        .otherwise(F.lit("late"))
    )
    tagged = tagged.withColumn("cursor", cursor).withColumn("_status", status)
    tagged = tagged.withColumn("_j", F.when(F.col("_status") == "new", parse_body(F.col("body"))))
    readable = is_json_object(F.col("body"), F.col("_j"))
    return tagged.withColumn("_readable", F.when(F.col("_status") == "new", readable))


def new_rows(classified: DataFrame) -> DataFrame:
    """Readable new objects as raw rows: key, landed second and the ten fields."""
    cond = (F.col("_status") == "new") & F.col("_readable")
    return rows_where(classified, cond, F.col("object_key").alias("object_key"),
                      F.col("landed_ts").alias("landed_ts"), *quote_fields(F.col("_j")))


def late_objects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_status") == "late").select(
        "object_key", "symbol", "landed_ts", "cursor"
    )


def corrupt_objects(classified: DataFrame) -> DataFrame:
    """Objects the load cannot use: 'no_symbol', 'bad_name', 'unreadable'."""
    status = F.col("_status")
    reason = (
        F.when(status == "no_symbol", F.lit("no_symbol"))
        .when(status == "bad_name", F.lit("bad_name"))
        .when((status == "new") & ~F.col("_readable"), F.lit("unreadable"))
    )
    tagged = classified.withColumn("reason", reason)
    return rows_where(tagged, F.col("reason").isNotNull(), F.col("object_key").alias("object_key"),
                      F.col("reason").alias("reason"), F.col("body").alias("body"))


def advance_cursors(cursors: DataFrame, classified: DataFrame) -> DataFrame:
    """Each symbol's mark moves to its newest new object, readable or not."""
    newest = classified.where(F.col("_status") == "new").groupBy("symbol").agg(
        F.max("landed_ts").alias("_new_ts")
    )
    old = cursors.select("symbol", F.col("last_ts").alias("_old_ts"))
    return old.join(newest, "symbol", "full").select(
        "symbol", F.greatest(F.col("_new_ts"), F.col("_old_ts")).alias("last_ts")
    )


def load_counts(classified: DataFrame) -> DataFrame:
    """Per loaded symbol with new or late objects: new, loaded, unreadable, late."""
    status = F.col("_status")
    return (
        classified.where(status.isin("new", "late"))
        .groupBy("symbol")
        .agg(
            F.count_if(status == "new").alias("new_objects"),
            F.count_if((status == "new") & F.col("_readable")).alias("loaded_rows"),
            F.count_if((status == "new") & ~F.col("_readable")).alias("unreadable_objects"),
            F.count_if(status == "late").alias("late_objects"),
        )
    )


def refresh_decision(classified: DataFrame) -> DataFrame:
    """One row: how many new objects arrived and whether the refresh should run."""
    return classified.agg(F.count_if(F.col("_status") == "new").alias("new_objects")).withColumn(
        "refresh", F.col("new_objects") > 0
    )


def untracked_objects(listing: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Objects per symbol prefix that the load ignores because it is not tracked."""
    objects = listing.select("object_key", key_symbol(F.col("object_key")).alias("symbol"))
    objects = objects.where(F.col("symbol") != NO_SYMBOL_PREFIX)
    tracked = tracked_list(tracked_symbols)
    listed = tracked_symbols.select("symbol").distinct().withColumn("listed", F.lit(True))
    ignored = objects.join(tracked, "symbol", "left_anti")
    counts = ignored.groupBy("symbol").agg(F.count_distinct("object_key").alias("objects"))
    return counts.join(listed, "symbol", "left").select(
        "symbol", "objects", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )
