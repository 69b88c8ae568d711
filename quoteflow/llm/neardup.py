"""Near-duplicate documents: MinHash candidates from an inverted join, confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_join, stored
from .words import Words, mix, slices, window_hashes, word_hashes

SHINGLE = 5
COORDINATES = 64
# Two documents with a similarity of 0.75 agree in 48 of 64 coordinates on average, and in fewer
# than 28 about once in 40 million cases.
MATCHES = 28
SIMILARITY = (75, 100)
_FACTORS = mix(np.arange(COORDINATES, dtype=np.uint64), 7) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text.

    Letters A to Z are lower-cased.  A text with fewer than ``size`` words is one shingle; one
    without words has none.
    """
    words = Words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = word_hashes(words.distinct)[words.codes]
    windows = window_hashes(hashes, size)
    out = []
    for end, count in zip(words.ends, words.counts):
        if count >= size:
            out.append(np.unique(windows[end - count : end - size + 1]))
        else:
            out.append(window_hashes(hashes[end - count : end], int(count)) if count else np.zeros(0, np.uint64))
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part["text"])
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            values = np.zeros((len(sets), COORDINATES), np.uint64)
            prints = np.zeros((len(sets), 2), np.uint64)
            if len(filled):
                every = np.concatenate([sets[i] for i in filled])
                starts = np.cumsum(sizes[filled]) - sizes[filled]
                for c, factor in enumerate(_FACTORS):
                    values[filled, c] = mix(np.minimum.reduceat(every * factor, starts), c)
                for c in range(2):
                    prints[filled, c] = np.add.reduceat(mix(every, 100 + c), starts)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, pa.array(values.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([part["id"], sets], names=["id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    part, whole = similarity
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(whole * shared >= part * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirm_pairs(pairs: DataFrame, texts: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The ``pairs(a, b)`` of ``texts(id, text)`` whose shingle sets are similar enough, by intersection over union.

    Sets are built only for texts that are in a pair.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = merge_join(texts, wanted, "id", "left_semi")
    kind = texts.schema["id"].dataType.simpleString()
    sets = texts.mapInArrow(_sets, f"id {kind}, shingles binary")
    both = merge_join(pairs, sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = merge_join(both, sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return both.mapInArrow(partial(_confirmed, similarity=similarity), f"a {kind}, b {kind}")


def post_rarest(signed: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Postings ``(id, shared, value)`` of ``signed(id, signature)`` that meet in every pair with enough matches.

    Values that only one document has can't match.  Of the others, documents are posted under
    their rarest ones: if two documents agree in ``matches`` coordinates, those cannot all lie
    beyond the first ``COORDINATES - matches + 1`` of a common order.  Values of widespread passages are
    skipped this way without losing a pair.  ``shared`` counts the coordinates that others have too.
    """
    values = signed.select("id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = merge_join(values, shared, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("found"))
    room = F.greatest(F.size("found") - (matches - 1), F.lit(0))
    return ranked.select("id", F.size("found").alias("shared"), F.explode(F.slice("found", F.lit(1), room)).alias("f")).select("id", "shared", "f.value")


def matching_pairs(pairs: DataFrame, signed: DataFrame, matches: int = MATCHES) -> DataFrame:
    """The ``pairs(a, b)`` that agree in at least ``matches`` coordinates."""
    agree = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    both = merge_join(pairs, signed.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a")
    both = merge_join(both, signed.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
    return both.withColumn("agree", agree).where(F.col("agree") >= matches).select("a", "b")


def _leader_pairs(posted: DataFrame, signed: DataFrame, matches: int) -> DataFrame:
    """Pairs of each document with the leaders of the values it is posted under.

    A value is led by the document that shares most coordinates with others.  In a group of edited
    copies that is the original or the copy nearest to it, which is similar to more of them than any other.
    """
    leaders = posted.groupBy("value").agg(F.min(F.struct(-F.col("shared"), "id")).alias("first")).select("value", F.col("first.id").alias("b"))
    pairs = merge_join(posted, leaders, "value").select(F.col("id").alias("a"), "b").where("a <> b")
    return matching_pairs(pairs.distinct(), signed, matches)


def _in_components(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings with the component of each document; one without links is its own."""
    return merge_join(posted, groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _open_documents(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents posted under values that more than one component has."""
    members = _in_components(posted, groups)
    several = members.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("value")
    return merge_join(members, several, "value", "left_semi").select("id").distinct()


def _listed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part["text"])
            sizes = np.array([len(s) for s in sets], np.int64)
            marks = np.array([mix(s, 102).sum(dtype=np.uint64) for s in sets], np.uint64)
            every = np.concatenate(sets).view(np.int64)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(every))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(marks.view(np.int64)), pa.array(sizes), lists], names=["id", "mark", "size", "shingles"]
            )


def post_shingles(texts: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """Postings ``(id, size, place, value)`` of the rarest shingles of ``texts(id, text)``.

    ``place`` counts the rarer shingles of the same text, those of no other text included.  No text
    that is similar enough can have its first common shingle further on than the last place posted.
    """
    part, whole = similarity
    kind = texts.schema["id"].dataType.simpleString()
    sets = texts.mapInArrow(_listed_sets, f"id {kind}, mark long, size long, shingles array<long>")
    values = sets.select("id", "mark", "size", F.explode("shingles").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = merge_join(values, shared, "value").groupBy("id", "mark", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "value"))).alias("found"))
    placed = ranked.select("id", "size", (F.col("size") - F.size("found")).alias("alone"), F.posexplode("found"))
    placed = placed.select("id", "size", (F.col("alone") + F.col("pos")).alias("place"), "col.value")
    return placed.where((F.col("size") - F.col("place")) * whole >= F.col("size") * part)


def _open_pairs(posted: DataFrame, groups: DataFrame, texts: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Pairs that may be similar enough but aren't in one component yet.

    Only documents that share a posted value with another component are looked at.  In a large
    group of edited copies most of those differ too much from each other, so they are paired by
    their rarest shingles: from the place of the first common one on, both sets must still hold
    enough.  A posting that does not hold enough even for the smallest set under its shingle goes
    before the join.  Members of the largest component are only paired with the others, so a group
    that is already joined costs nothing however large it is.
    """
    part, whole = similarity
    texts = merge_join(texts, _open_documents(posted, groups), "id", "left_semi")
    members = stored(_in_components(post_shingles(texts, similarity), groups))
    sizes = members.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"))
    main = sizes.groupBy("value").agg(
        F.max_by("component", "n").alias("main"), F.min("least").alias("least"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    enough = lambda rest, size, other: rest * (part + whole) >= (size + other) * part
    members = stored(merge_join(members, main.drop("parts"), "value").where(enough(F.col("size") - F.col("place"), F.col("size"), F.col("least"))))
    others = members.where("component <> main").select(
        F.col("value").alias("v"), F.col("id").alias("a"), F.col("component").alias("of"), F.col("size").alias("s"), F.col("place").alias("p"))
    rest = F.least(F.col("size") - F.col("place"), F.col("s") - F.col("p"))
    both = (F.col("value") == F.col("v")) & (F.col("component") != F.col("of")) & enough(rest, F.col("size"), F.col("s"))
    found = merge_join(members, others, both)
    return found.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups(id, component)`` after more ``links(a, b)``, of which only those between components count."""
    for end in ("a", "b"):
        named = groups.select(F.col("id").alias(end), F.col("component").alias("to"))
        links = merge_join(links, named, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    tops = stored(connected_components(links).withColumnRenamed("component", "top"))
    moved = merge_join(groups, tops.withColumnRenamed("id", "component"), "component", "left").select("id", F.coalesce("top", "component").alias("component"))
    return moved.unionByName(tops.select("id", F.col("top").alias("component"))).distinct()


def near_duplicates(docs: DataFrame, matches: int = MATCHES, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """Groups of near-duplicate documents of ``docs(doc_id, text, ...)``.

    Documents are linked when their sets of five-word shingles have at least the ``similarity``
    (intersection over union, as a fraction).  Returns for each row ``doc_id``, ``n_shingles``
    (size of its set) and ``component_id``, the smallest ``doc_id`` that links reach.

    Equal sets are merged first.  The others are posted under the coordinates of their
    MinHash signatures and compared where they meet.  A first pass links each document to the most
    central ones it meets, which joins most of every group; a second pass takes all pairs of documents
    that meet others outside their component and whose rarest shingles allow the similarity.  Both
    confirm links on the full sets.

    A NULL text, an empty one and one without words have no shingles and are linked with
    nothing.  Rows that repeat a ``doc_id`` count as one document with several texts.  Other
    columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _signatures, f"doc_id {kind}, n_shingles long, print_a long, print_b long, signature array<long>"
    ))
    key = ["print_a", "print_b", "n_shingles"]
    sets = stored(signed.where("n_shingles > 0").groupBy(*key, "signature").agg(F.min("doc_id").alias("id")))
    posted = stored(post_rarest(sets.where("id is not null"), matches))
    # Only these can be in a pair, so the other texts are moved just once.
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    texts = stored(merge_join(texts, posted.select("id").distinct(), "id", "left_semi"))
    links = confirm_pairs(stored(_leader_pairs(posted, sets, matches)), texts, similarity)
    groups = stored(connected_components(links))
    rest = stored(_open_pairs(posted, groups, texts, similarity))
    groups = _joined(groups, stored(confirm_pairs(rest, texts, similarity)))
    named = merge_join(sets, groups, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return merge_join(signed.drop("signature"), named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
