"""Passages that repeat anywhere in a corpus, found as deep nodes of a partitioned suffix tree.

Every word starts a suffix.  Suffixes are grouped by a prefix, and only groups with more than
one member are extended: first to ``PREFIX`` words, then to a full window.  A window that
two suffixes share is an inner node of the tree at that depth, and so a repeated passage.
Nodes are named by hashes of their words, so no task ever holds a tree or a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import merge_join, stored
from .words import Words, mix, slices, window_hashes, word_hashes

WINDOW = 35
PREFIX = 8


def _inner_prefixes(hashes: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes, and for each window the least hash of a prefix inside it.

    Equal windows choose equal prefixes, so a window can only repeat if its choice does.
    Neighbouring windows mostly choose the same one, which leaves one in fourteen to count.
    """
    every = window_hashes(hashes, prefix)
    least, span = every, 1
    wanted = window - prefix + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = wanted - span
    return every, np.minimum(least[: len(least) - rest], least[rest:])


def _profiles(batches: Iterator[pa.RecordBatch], window: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """Number of words, a 128-bit name of the word sequence and the chosen prefixes of each text.

    The first ``n_prefixes`` are distinct; those that occur twice in the text are listed again after them.
    """
    for batch in batches:
        for part in slices(batch):
            words = Words(part["text"])
            hashes = word_hashes(words.distinct)[words.codes]
            prints, chosen, distinct = np.zeros((len(words.ends), 2), np.uint64), [], np.zeros(len(words.ends), np.int32)
            for i, (end, count) in enumerate(zip(words.ends, words.counts)):
                own = hashes[end - count : end]
                if count:
                    place = mix(np.arange(count, dtype=np.uint64), 1) | np.uint64(1)
                    prints[i] = mix(own, 2) @ place, mix(own, 3) @ place
                if count < window:
                    chosen.append(np.zeros(0, np.uint64))
                    continue
                every, least = _inner_prefixes(own, window, prefix)
                once = np.unique(least)
                found, times = np.unique(every[np.isin(every, once)], return_counts=True)
                chosen.append(np.concatenate([found, found[times > 1]]))
                distinct[i] = len(found)
            flat = np.concatenate(chosen) if chosen else np.zeros(0, np.uint64)
            offsets = np.r_[0, np.cumsum([len(c) for c in chosen])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(words.counts.astype(np.int64)), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), pa.array(distinct), pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))],
                names=["doc_id", "n_words", "print_a", "print_b", "n_prefixes", "prefixes"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int, prefix: int) -> Iterator[pa.RecordBatch]:
    """Name and place of every window whose chosen prefix is shared.

    A name has 96 bits: among 10^13 windows, two different ones share it with a chance under 0.1 %.
    """
    for batch in batches:
        for part in slices(batch):
            words = Words(part["text"])
            hashes = word_hashes(words.distinct)[words.codes]
            found, names = [], ([], [])
            for end, count, shared in zip(words.ends, words.counts, part["shared"]):
                own = hashes[end - count : end]
                wanted = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
                at = np.flatnonzero(np.isin(_inner_prefixes(own, window, prefix)[1], wanted)) if count >= window else np.zeros(0, np.int64)
                found.append(at)
                names[0].append(window_hashes(own, window)[at])
                names[1].append(window_hashes(mix(own, 9), window)[at])
            rows = np.repeat(np.arange(part.num_rows), [len(f) for f in found])
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(rows), pa.array(np.concatenate(found).astype(np.int32)),
                 pa.array(np.concatenate(names[0]).view(np.int64)), pa.array((np.concatenate(names[1]) >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                names=["id", "at", "name_a", "name_b"],
            )


def repeated_windows(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """Where windows of ``window`` words start that also start anywhere else in ``docs(doc_id, text, ...)``.

    Returns for each row ``doc_id``, ``n_words``, ``whole`` (its whole word sequence is in
    another row too, so every window repeats) and ``starts`` (word numbers from 0, NULL if
    none).  Equal sequences are merged first; the others are only read again when they
    share a prefix.  A NULL text and one with fewer words than a window have no repeats.  Rows
    that repeat a ``doc_id`` are judged as different places only if ``doc_id`` is unique: make it so first.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    profiles = texts.mapInArrow(
        partial(_profiles, window=window, prefix=prefix),
        f"doc_id {kind}, n_words long, print_a long, print_b long, n_prefixes int, prefixes array<long>",
    )
    profiles = stored(profiles)  # compressed, unlike a checkpoint
    key = ["print_a", "print_b", "n_words"]
    long = profiles.where(F.col("n_words") >= window)
    # A prefix is shared if two sequences hold it; its second place in one sequence counts as another.  Both sides of
    # the joins below come from tables, so that Spark can split a prefix or window that is very common.
    listed = long.select("print_a", "n_prefixes", F.posexplode("prefixes").alias("place", "prefix"))
    first = F.col("place") < F.col("n_prefixes")
    holder = F.when(first, F.col("print_a")).otherwise(F.bitwise_not("print_a")).alias("holder")
    shared = stored(listed.select("prefix", holder).groupBy("prefix").agg(
        F.min("holder").alias("low"), F.max("holder").alias("high")).where("low <> high").select("prefix"))
    wanted = merge_join(listed.where(first).select("prefix", "print_a"), shared, "prefix").groupBy("print_a").agg(
        F.collect_set("prefix").alias("shared"))
    groups = long.groupBy(*key).agg(F.min("doc_id").alias("id"))  # equal sequences are read once
    wanted = merge_join(groups.select("print_a", "id"), wanted, "print_a").select("id", "shared")
    found = merge_join(texts.withColumnRenamed("doc_id", "id"), wanted, "id").select("id", "text", "shared")
    places = stored(found.mapInArrow(partial(_windows, window=window, prefix=prefix), f"id {kind}, at int, name_a long, name_b int"))
    names = ["name_a", "name_b"]
    deep = stored(places.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*names))
    starts = merge_join(places, deep, names).groupBy("id").agg(F.collect_list("at").alias("starts"))
    twins = long.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    whole = merge_join(profiles.drop("n_prefixes", "prefixes"), twins.select(*key, F.lit(True).alias("whole")), key, "left")
    return merge_join(whole, starts.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("whole", F.lit(False)).alias("whole"), "starts"
    )


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = Words(part["text"])
            stays = np.ones(len(words.codes), bool)
            for end, count, whole, starts in zip(words.ends, words.counts, part["whole"].to_pylist(), part["starts"]):
                if whole:
                    stays[end - count : end] = False
                elif starts.is_valid:
                    edge = np.zeros(count + 1, np.int64)
                    at = starts.values.to_numpy(zero_copy_only=False)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                    stays[end - count : end] = np.cumsum(edge[:-1]) == 0
            left = np.r_[0, np.cumsum(stays)]
            bounds = np.r_[0, left[words.ends]]
            kept = pa.ListArray.from_arrays(bounds.astype(np.int32), words.distinct.take(pa.array(words.codes[stays])))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["n_words"], pa.array(words.counts - np.diff(bounds), pa.int64()), pc.binary_join(kept, " ")],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each text without the words that a repeated window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Windows are judged on the input, so all copies of a passage go.  Every row is returned once, also
    one whose ``doc_id`` is NULL or repeated.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Rows that agree in both parts have the same repeats.
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("code")).alias("doc_id"), "text")
    marked = merge_join(keyed, repeated_windows(keyed, window).dropDuplicates(["doc_id"]), "doc_id")
    return marked.select("doc_id.doc_id", "text", "n_words", "whole", "starts").mapInArrow(
        partial(_without, window=window), f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
