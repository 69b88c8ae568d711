"""Row selection that keeps an expensive parse evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, cond: Column, *cols: Column) -> DataFrame:
    """``df.where(cond).select(*cols)``, with ``cond`` and ``cols`` sharing one evaluation.

    A filter over a projection is pushed below it with the projection's
    expressions copied in, so a JSON parse feeding both the condition and the
    output columns would run twice.  Emitting the kept rows through ``inline``
    of a one-element array (NULL, hence no row, when ``cond`` fails) leaves no
    filter to push, and the parse below it runs once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))
