"""Lines that repeat across documents, exactly or with a few edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import merge_join, stored

EDITS = 1
PARTS = 8
CROWD = 8
LEAST_CHARS = 20
LEAST_COPIES = 5
LEAST_DOCS = 10


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start and length of a segment when ``length`` characters are split into ``edits + 1`` even parts."""
    parts = edits + 1
    size, rest = F.floor(length / parts), length % parts
    return size * number + F.greatest(number + rest - parts, F.lit(0)), size + (rest + number >= parts).cast("int")


def segment_keys(line: Column, length: Column, edits: int = EDITS) -> list[tuple[Column, bool]]:
    """Keys under which a line of ``length`` characters is found, and whether it is stored under each.

    A line is stored under each of its ``edits + 1`` segments, of which ``edits`` edits leave one
    intact.  It also looks for the segments of lines up to ``edits`` shorter, at the places where
    one can lie that has no more edits before it than segments, and likewise behind it.  A key is
    NULL where the line is too short for it.
    """
    found = []
    for shorter in range(edits + 1):
        for number in range(edits + 1):
            start, size = _segment(length - shorter, number, edits)
            behind = edits - number
            for shift in range(max(-number, shorter - behind), min(number, shorter + behind) + 1):
                at = start + shift + 1
                key = F.xxhash64(length - shorter, F.lit(number), F.substr(line, at.cast("int"), size.cast("int")))
                found.append((F.when((at >= 1) & (at + size - 1 <= length), key), not shorter and not shift))
    return found


def _narrowed(start: Column, end: Column, parts: int = PARTS) -> Column:
    """The stretch from ``start`` to ``end`` in ``parts`` pieces; one of a single character becomes the gaps on both sides of it."""
    size = end - start
    width = F.ceil(size / parts).cast("int")
    pieces = F.transform(F.sequence(start, end - 1, width), lambda at: F.struct(at.alias("start"), F.least(at + width, end).alias("end")))
    gaps = F.transform(F.array(start, end), lambda at: F.struct(at.alias("start"), at.alias("end")))
    return F.when(size > 1, pieces).otherwise(gaps)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Bit-parallel dynamic programming over a band: only cells within ``edits`` of the diagonal count, and
    the differences between neighbours in one column of the band are the bits of two small numbers.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    a, b = "\0" * edits + a, "\0" * edits + b  # so that the band starts inside the table
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << 2 * edits + 1) - 1, 2 * edits
    up, down, distance = full >> edits << edits, 0, edits
    turn = len(a) - edits  # columns until the band's lowest row is the table's last
    for column, c in enumerate(b, 1):
        shift = column - edits - 1
        same = (places.get(c, 0) >> shift if shift >= 0 else places.get(c, 0) << -shift) & full
        level = (((same & up) + up ^ up) | same | down) & full
        right, left = (down | ~(level | up)) & full, level & up
        if column <= turn:
            distance += not level >> last & 1
        else:
            row = last - (column - turn)
            distance += (right >> row & 1) - (left >> row & 1)
        if distance > edits + len(b) - max(column, turn):
            return False
        up, down = (left | ~(level >> 1 | right)) & full, level >> 1 & right
    return distance <= edits


def _close(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_edits(x, y, edits) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
        yield batch.select(["id", "leader"]).filter(pa.array(keep, pa.bool_()))


def _met(keyed: DataFrame) -> DataFrame:
    """``keyed(key, own, ...)`` with the number ``n`` of lines under a key, where one of them can be linked with another."""
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own")).where("n > 1 and own").drop("own")
    return stored(merge_join(keyed, counts, "key"))


def _pairs(keyed: DataFrame) -> DataFrame:
    """``(id, leader)`` for lines under one key, the one that comes first as ``leader``; at least one has its ``own`` length there."""
    own = keyed.where("own").select("key", F.struct("place", "id").alias("a"))
    both = merge_join(own, keyed.select("key", "own", F.struct("place", "id").alias("b")), "key")
    both = both.where("a < b or a > b and not own")
    return both.select(F.greatest("a", "b")["id"].alias("id"), F.least("a", "b")["id"].alias("leader"))


def _crowded_pairs(crowded: DataFrame, texts: DataFrame, crowd: int) -> Iterator[DataFrame]:
    """Pairs of lines with one edit between them, of which more than ``crowd`` agree outside a stretch.

    ``crowded(id, place, own, short, start, end)`` says where the edit may be; ``short`` is the length of the shorter line of a
    pair.  The stretch is narrowed until few lines agree on all the rest, or until only one character or a gap is left
    and all that agree are linked.
    """
    while not crowded.isEmpty():
        parts = crowded.select("id", "place", "own", "short", F.inline(_narrowed(F.col("start"), F.col("end"))))
        outside = F.substr("line", F.lit(1), F.col("start")), F.right("line", F.col("short") - F.col("end"))
        keyed = merge_join(parts.distinct(), texts, "id").withColumn("key", F.xxhash64("short", "start", "end", *outside)).drop("line")
        keyed = _met(keyed)
        yield _pairs(keyed.where((F.col("n") <= crowd) | (F.col("start") == F.col("end"))))
        yield _pairs(keyed.where((F.col("n") > crowd) & (F.col("end") - F.col("start") == 1) & F.col("own")))
        crowded = keyed.where((F.col("n") > crowd) & (F.col("start") < F.col("end"))).drop("key", "n")


def similar_lines(lines: DataFrame, places: DataFrame, edits: int = EDITS, crowd: int = CROWD) -> DataFrame:
    """All pairs of different lines of ``lines(id, line)`` within ``edits``: ``(id, leader)``, the leader coming first.

    ``places(id, place, keys)`` holds each distinct line once, with its segment keys; ``place`` puts them in order.
    Lines meet under segments, of which ``edits`` edits leave one intact.  Where more than ``crowd`` share a segment, the place
    of the edit is narrowed down first, so pairs don't grow with the square of their number.  That needs a single edit;
    with more, all lines that share a segment are compared.  Only hashes are shuffled for all lines; texts only for those that
    share a segment.
    """
    checkpoint_root(lines.sparkSession)
    owns = F.array(*[F.lit(own) for _, own in segment_keys(F.lit(""), F.lit(0), edits)])
    keys = places.select("id", "place", F.posexplode("keys").alias("at", "key")).where("key is not null")
    keys = _met(keys.withColumn("own", owns[F.col("at")]))
    texts = stored(merge_join(lines, keys.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    found = [_pairs(keys.where(F.col("n") <= crowd) if edits == 1 else keys)]
    if edits == 1:
        many = merge_join(keys.where(F.col("n") > crowd), texts.select("id", F.char_length("line").alias("length")), "id")
        short = F.col("length") - (~F.col("own")).cast("int")
        half, first = F.floor(short / 2).cast("int"), F.col("at") % 2 == 0  # the segment that is the same
        many = many.select("id", "place", "own", short.alias("short"), F.when(first, half).otherwise(0).alias("start"), F.when(first, short).otherwise(half).alias("end"))
        found += _crowded_pairs(stored(many), texts, crowd)
    pairs = reduce(DataFrame.unionByName, found).distinct()
    both = merge_join(pairs, texts.select("id", F.col("line").alias("x")), "id")
    both = merge_join(both, texts.select(F.col("id").alias("leader"), F.col("line").alias("y")), "leader")
    return both.select("id", "leader", "x", "y").mapInArrow(partial(_close, edits=edits), "id long, leader long")


def repeated_lines(
    docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS, least_copies: int = LEAST_COPIES, least_docs: int = LEAST_DOCS
) -> DataFrame:
    """Numbers of the lines of ``docs(doc_id, text, ...)`` to remove: ``(doc_id, removed)``.

    Lines, without space at their ends, are put in order: those with more copies first, then by their first
    place.  A line belongs to each earlier one within ``edits`` edits that has no earlier one near itself.  If such a line
    and all that belong to it have ``least_copies`` places or more, its first place stays and all others go; so nothing
    goes that isn't within ``edits`` of a line that stays.  Lines under ``least_chars`` characters are only equal to
    themselves, and go likewise if ``least_docs`` documents or more have them; a refrain or list in
    one document doesn't count.  Empty lines stay.  Documents without such lines are left out.  Rows that repeat a
    ``doc_id`` are one document: a line number that goes, goes from each.
    """
    every = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    every = every.select("doc_id", "at", F.trim("line").alias("line")).where("line <> ''")
    every = every.select("doc_id", "at", F.xxhash64("line").alias("id"), "line")
    long = F.char_length("line") >= least_chars
    first = F.min(F.struct("doc_id", "at")).alias("first")
    keys = F.array(*[key for key, _ in segment_keys(F.col("line"), F.char_length("line"), edits)]).alias("keys")
    counts = every.where(long).select("id", "doc_id", "at", keys).groupBy("id").agg(F.count(F.lit(1)).alias("n"), first, F.min("keys").alias("keys"))
    counts = stored(counts.select("id", "n", "keys", F.struct(-F.col("n"), "first.doc_id", "first.at").alias("place")))
    links = stored(similar_lines(every.where(long).select("id", "line"), counts.select("id", "place", "keys"), edits))
    # Only a line without an earlier one near it keeps its place and others' lines.
    links = merge_join(links, links.select(F.col("id").alias("leader")).distinct(), "leader", "left_anti")
    sizes = counts.select("id", "n")
    classes = merge_join(links, sizes, "id").select("leader", "id", "n").unionByName(sizes.select(F.col("id").alias("leader"), "id", "n"))
    enough = classes.groupBy("leader").agg(F.sum("n").alias("n")).where(F.col("n") >= least_copies).select("leader")
    common = merge_join(classes.select("leader", "id"), enough, "leader")
    common = common.groupBy("id").agg(F.max(F.col("id") == F.col("leader")).alias("leads"), F.max(F.col("id") != F.col("leader")).alias("follows"))
    keeps = common.select("id", (F.col("leads") & ~F.col("follows")).alias("keeps"))
    short = every.where(~long).select("id", "doc_id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    keeps = keeps.unionByName(short.where(F.col("n") >= least_docs).select("id", F.lit(True).alias("keeps")))
    places = stored(merge_join(every.drop("line"), keeps, "id"))
    kept = places.where("keeps").groupBy("id").agg(first)
    rest = merge_join(places, kept, "id", "left").where(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    return rest.groupBy("doc_id").agg(F.collect_set("at").alias("removed"))


def drop_repeated_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """``docs`` with its columns, each text without its repeated lines, and ``n_removed``.

    Takes the limits of :func:`repeated_lines`.  Other lines keep their order and spaces.  A NULL
    text stays NULL; a text whose lines all go becomes empty.
    """
    removed = repeated_lines(docs, **limits)
    marked = merge_join(docs.drop("removed", "n_removed"), removed, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("removed", "n_removed")]
    return marked.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"))
