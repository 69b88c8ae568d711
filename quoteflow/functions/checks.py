"""Row predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive(x: Column) -> Column:
    """``x > 0`` where NULL and NaN fail (Spark orders NaN above every number)."""
    return F.coalesce((x > 0) & ~F.isnan(x), F.lit(False))


def valid_quote(c: Column, pc: Column, o: Column, h: Column, l: Column) -> Column:
    """A usable quote: positive price, previous close and open, and high >= low."""
    range_ok = F.coalesce((h >= l) & ~F.isnan(h) & ~F.isnan(l), F.lit(False))
    return positive(c) & positive(pc) & positive(o) & range_ok
