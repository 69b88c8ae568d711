"""Bronze and silver: from raw vendor rows to the clean tick table.

Silver keeps, per ``(symbol, t)``, the newest fetch and only then validates it,
so a key whose newest fetch is bad is dropped even when an older fetch was good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.checks import valid_quote
from ..functions.clock import NEW_YORK, possible_time, utc_instant, wall_clock
from ..schemas import BRONZE_NAMES, PRICE_FIELDS, RAW_FIELDS, SILVER_COLUMNS

KEY = ["symbol", "t"]


def normalize_quotes(raw: DataFrame) -> DataFrame:
    """Bronze: rename the vendor's short fields; every row kept, nothing cast."""
    cols = [F.col(short).alias(long) for short, long in BRONZE_NAMES.items()]
    return raw.select(*cols, "symbol", "fetched_at")


def fetch_order() -> list[Column]:
    """Newest fetch first; ties by the seven prices descending, NULL last, NaN first."""
    return [F.col("fetched_at").desc_nulls_last()] + [
        F.col(name).desc_nulls_last() for name in PRICE_FIELDS
    ]


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that carry a key: a symbol and a market time that a timestamp can hold.

    A fetch time beyond all timestamps doesn't count either, as it would make its row the newest for ever.
    """
    return raw.where(F.col("symbol").isNotNull() & possible_time(F.col("t")) & ~_impossible("fetched_at"))


def _impossible(name: str) -> Column:
    return F.coalesce(~possible_time(F.col(name)), F.lit(False))


def newest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(symbol, t)``: its newest fetch, by ``fetch_order``.

    ``row_number() == 1`` is planned as a group limit both before and after the
    shuffle, so a key polled millions of times sends one row per map task.
    """
    w = Window.partitionBy(*KEY).orderBy(*fetch_order())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def is_valid() -> Column:
    """Validity of a raw row (see ``valid_quote``)."""
    return valid_quote(F.col("c"), F.col("pc"), F.col("o"), F.col("h"), F.col("l"))


def typed_silver(rows: DataFrame, tz: str = NEW_YORK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project newest, valid raw rows to the silver schema, after the columns in ``keep``."""
    t = F.col("t")
    return rows.select(
        *keep,
        "symbol",
        F.col("c").alias("current_price"),
        F.col("d").alias("change_amount"),
        F.col("dp").alias("change_percent"),
        F.col("h").alias("day_high"),
        F.col("l").alias("day_low"),
        F.col("o").alias("day_open"),
        F.col("pc").alias("prev_close"),
        t.alias("market_timestamp_raw"),
        utc_instant(t).alias("market_time_utc"),
        wall_clock(t, tz).alias("market_time_us"),
        utc_instant(F.col("fetched_at")).alias("fetched_at"),
    )


def clean_quotes(raw: DataFrame, existing: DataFrame | None = None, tz: str = NEW_YORK) -> DataFrame:
    """Silver: newest fetch per key, then validated and typed.

    With ``existing`` (stored silver), keys already stored are removed first, so
    the first stored version of a key is never replaced.
    """
    newest = newest_per_key(keyed_rows(raw))  # first, so that copies of a key never meet in one task
    if existing is not None:
        stored = existing.select("symbol", F.col("market_timestamp_raw").alias("t"))
        newest = newest.join(stored, KEY, "left_anti")
    return typed_silver(newest.where(is_valid()), tz)


def _kept_rows(keyed: DataFrame) -> DataFrame:
    """Per key, the kept row's values and whether it is valid."""
    kept = newest_per_key(keyed.select(*RAW_FIELDS))
    return kept.select(
        *KEY,
        *[F.col(name).alias(f"_k_{name}") for name in PRICE_FIELDS + ["fetched_at"]],
        is_valid().alias("_valid"),
    )


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Every raw row silver does not keep, with ``reason``.

    ``null_key``: symbol or t missing.  ``impossible_time``: t or the fetch time lies outside the years 1
    to 9999.  ``invalid``: the kept (newest) row of a
    key that fails validation.  ``superseded``: every other row of a key.
    Identical repeats are first counted (a map-side combine), so a hot key
    never has to sit whole in one task; copies are re-expanded at the end.
    """
    no_key = F.col("symbol").isNull() | F.col("t").isNull()
    null_key = raw.where(no_key | _impossible("t") | _impossible("fetched_at")).select(
        *RAW_FIELDS, F.when(no_key, "null_key").otherwise("impossible_time").alias("reason")
    )
    keyed = keyed_rows(raw)
    copies = keyed.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    matched = copies.join(_kept_rows(keyed), KEY)
    same = None
    for name in PRICE_FIELDS + ["fetched_at"]:
        eq = F.col(name).eqNullSafe(F.col(f"_k_{name}"))
        same = eq if same is None else same & eq
    superseded_n = F.when(same, F.col("_n") - 1).otherwise(F.col("_n"))
    reasons = F.concat(
        F.array_repeat(F.lit("superseded"), superseded_n.cast("int")),
        F.when(same & ~F.col("_valid"), F.array(F.lit("invalid"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    expanded = matched.select(*RAW_FIELDS, F.explode(reasons).alias("reason"))
    return null_key.unionByName(expanded)


def key_outcomes(raw: DataFrame) -> DataFrame:
    """Per key: raw rows, and whether its kept row survives validation."""
    keyed = keyed_rows(raw)
    rows = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    kept = _kept_rows(keyed).select(*KEY, "_valid")
    return rows.join(kept, KEY)


def quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol: raw rows, null keys, distinct keys, superseded, invalid, kept."""
    per_symbol_raw = raw.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("t").isNull()).alias("null_key_rows"),
    )
    keys = key_outcomes(raw).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.col("rows") - 1).alias("superseded_rows"),
        F.count_if(~F.col("_valid")).alias("invalid_keys"),
        F.count_if(F.col("_valid")).alias("silver_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return per_symbol_raw.join(keys, "symbol", "left").select(
        "symbol",
        "raw_rows",
        "null_key_rows",
        F.coalesce("distinct_keys", zero).alias("distinct_keys"),
        F.coalesce("superseded_rows", zero).cast("bigint").alias("superseded_rows"),
        F.coalesce("invalid_keys", zero).alias("invalid_keys"),
        F.coalesce("silver_rows", zero).alias("silver_rows"),
    )


def silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)
