"""Exact de-duplication of documents by content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeeze(text: Column) -> Column:
    """The text with every run of white space replaced by one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs(doc_id, text, ...)`` the row that stands for its text.

    Texts are equal when they are identical after :func:`squeeze`.  Returns ``doc_id``,
    ``keep_id`` (smallest ``doc_id`` of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.

    Rows are grouped by a 128-bit ``digest`` together with the bytes of the text, so two
    texts whose digests collide form two groups.  Copies are merged before the shuffle, so
    a text that fills a third of the table sends one row per task.  Each row then finds its
    group by digest and SHA-256 in a join of short rows, whose skewed keys Spark can split.

    NULL and empty texts are one group.  Rows that repeat a ``doc_id`` are all returned and
    counted; a NULL ``doc_id`` is never chosen to stay unless the whole group has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", squeeze(F.col("text")).alias("body"))
    rows = rows.select("doc_id", "body", digest(F.col("body")).alias("digest"))
    groups = (
        rows.groupBy("digest", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
