"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .words import slices

END_ID = 2
CAPACITY = 1024
SALTS = 4096
# How the byte-level vocabulary splits text before merging; merges never cross these parts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE ``tokenizer.json``.

    Such files write each byte as a printable character and number the merges in order, so
    the ids rank the merges.  The file also lists added tokens, which a text may hold by name.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], {token["content"]: token["id"] for token in content["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    plain = {piece: i for piece, i in vocabulary.items() if piece not in added and all(c in to_byte for c in piece)}
    ranks = {bytes(map(to_byte.__getitem__, piece)): i for piece, i in plain.items()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Token ids of many texts, encoding each distinct word of a slice once.

    No token crosses the start of a space that a word follows.  Texts where two white-space
    characters meet after a space, or that hold an added token, are rare and are encoded whole.
    """

    def __init__(self, path: str):
        self.encoding = byte_level_encoding(path)
        ranks = self.encoding._mergeable_ranks
        self.bytes_of = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, i in ranks.items():
            self.bytes_of[i] = len(piece)

        marks = [r"^(\s|\p{Z}|$)", r"[\x1c-\x1f\x85]", *map(re.escape, self.encoding.special_tokens_set)]
        self.odd = "|".join(marks)

    def _ids(self, text: str, added: frozenset[str] | set[str] = frozenset()) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=added, disallowed_special=())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(spaced)], spaced), "")[0].as_py()
        ids = self._ids(joined)
        word_ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False))
        token_ends = np.cumsum(self.bytes_of[ids])
        last = np.searchsorted(token_ends, word_ends, side="right")
        first = np.r_[0, last[:-1]]
        # A unit that starts with white space, or is empty, may merge with the space before it.
        odd = pc.match_substring_regex(coded.dictionary, self.odd).to_numpy(zero_copy_only=False)
        sizes = (last - first)[codes]
        ends = np.r_[0, np.cumsum(sizes)]
        tokens = ids[np.repeat(first[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        odd_before = np.r_[0, np.cumsum(odd[codes])]
        out = []
        for i in range(len(texts)):
            a, b = offsets[i], offsets[i + 1]
            if odd_before[b] > odd_before[a]:
                out.append(self._ids(texts[i].as_py() or "", self.encoding.special_tokens_set))
            else:
                start = self._ids(lists[i][0].as_py())  # the first word has no space before it
                out.append(np.concatenate([start, tokens[ends[a + 1] : ends[b]]]))
        return out


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each row of ``docs(doc_id, text, ...)``, in pieces of at most ``capacity``.

    A document is the ids of its whole text and then ``END_ID``.  One that is longer than
    ``capacity`` is cut into full pieces, the first of which may be shorter.  ``tokenizer`` is the path of a
    byte-level BPE ``tokenizer.json``, by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names on the machine of the task.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (unsigned little-endian 32-bit).  A NULL or empty text is one piece
    that holds only ``END_ID``; repeated rows are each returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            for part in slices(batch):
                rows, piece, start, length, ids = [], [], [], [], []
                for i, tokens in enumerate(encoder.encode(part["text"])):
                    tokens = np.append(tokens, np.uint32(END_ID))
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(i), piece.append(k), start.append(a), length.append(b - a)
                        ids.append(tokens[a:b].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _sums(size: int, count: int, sums: int, most: int) -> int:
    """Bit set of the sums up to ``most`` that up to ``count`` more parts of ``size`` make of the given ones."""
    count, step = min(count, most // size), 1
    while count:
        step = min(step, count)
        sums |= sums << step * size
        count -= step
        step *= 2
    return sums & (2 << most) - 1


def _dominated(filling: list[int], others: int, waste: int) -> bool:
    """Whether one part (of the bit set ``others``) could be added to a filling or replace smaller parts of it.

    The parts it replaces would fit wherever it would have gone, so the filling needn't be tried.
    """
    one = several = 0
    for size in filling:
        several |= several << size | one << size
        one |= 1 << size
    better = several | one << 1 | 2 if waste else several
    span = 1
    left = waste - 1 if waste else 0
    while left > 0:
        step = min(span, left)
        better |= better << step
        left -= step
        span += step
    return bool((better | several << waste) & others)


def fillings(free: int, counts: dict[int, int], most_waste: int, easy_waste: int) -> Iterator[tuple[int, list[int], bool]]:
    """All ways to fill ``free`` with the counted sizes, as waste, sizes and whether another filling dominates.

    Those with few parts come first as long as they waste no more than ``easy_waste``, which keeps small sizes for
    sequences that nothing else completes; then those with the least waste, largest sizes first.  Sets of reachable
    sums lead straight to fillings, so no branch ends without one.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= free), reverse=True)
    reach = [1]
    for size in reversed(sizes):
        reach.append(_sums(size, counts[size], reach[-1], free))
    reach.reverse()  # reach[k]: sums of sizes[k:]

    def ways(total: int) -> Iterator[list[int]]:
        stack = [(0, total, [])] if reach[0] >> total & 1 else []
        while stack:
            at, left, taken = stack.pop()
            if not left:
                yield taken
                continue
            while sizes[at] > left:
                at += 1
            for copies in range(min(counts[sizes[at]], left // sizes[at]) + 1):  # the most copies are tried first
                if reach[at + 1] >> left - copies * sizes[at] & 1:
                    stack.append((at + 1, left - copies * sizes[at], taken + [sizes[at]] * copies))

    wastes = range(min(most_waste, free) + 1)
    easy = [(waste, taken) for waste in wastes[: easy_waste + 1] for taken in islice(ways(free - waste), 1)]
    easy.sort(key=lambda filling: (len(filling[1]), filling[0]))
    others = ((waste, taken) for waste in wastes for taken in islice(ways(free - waste), int(waste <= easy_waste), None))
    for waste, taken in chain(easy, others):
        left_out = sum(1 << s for s in sizes if s not in taken or counts[s] > taken.count(s))
        yield waste, taken, _dominated(taken, left_out, waste)


def best_filling(free: int, sizes: list[int], counts: dict[int, int], effort: int) -> list[int]:
    """The sizes that leave the least of ``free`` unused; of equally full ones, those with the largest last part.

    Fillings are enumerated from the largest sizes down, so replacing a part by smaller ones,
    which would be dominated, comes later.  A branch ends when nothing fits or when it can't
    beat the best filling found; after ``effort`` steps the best so far is used.  Small sizes
    are thus kept for sequences that nothing else completes.
    """
    best, waste, last, steps = [], free, 0, 0
    stack: list[tuple[int, int, list[int]]] = [(0, free, [])]
    while stack and steps < effort:
        steps += 1
        at, left, taken = stack.pop()
        if left < waste or left == waste and taken and taken[-1] > last:
            best, waste, last = taken, left, taken[-1] if taken else 0
        while at < len(sizes) and (sizes[at] > left or taken.count(sizes[at]) >= counts[sizes[at]]):
            at += 1
        if at < len(sizes) and (waste or sizes[at] > last):
            stack.append((at + 1, left, taken))
            stack.append((at, left - sizes[at], [*taken, sizes[at]]))
    return best


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over counted sizes: many equal sequences are filled in one step."""
    open_at: dict[int, dict[tuple[int, ...], int]] = {capacity: {}}
    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            free = min((f for f, kinds in open_at.items() if f >= size and kinds), default=capacity)
            kind = next(iter(open_at[free]), ()) if free < capacity else ()
            copies = min(free // size, n)
            bins = n // copies if free == capacity else min(open_at[free][kind], n // copies)
            if free < capacity:
                open_at[free][kind] -= bins
                if not open_at[free][kind]:
                    del open_at[free][kind]
            filled = open_at.setdefault(free - copies * size, {})
            filled[kind + (size,) * copies] = filled.get(kind + (size,) * copies, 0) + bins
            n -= bins * copies
    return [(n, list(kind)) for kinds in open_at.values() for kind, n in kinds.items()]


def fewest_possible(counts: dict[int, int], capacity: int = CAPACITY) -> int:
    """A lower bound on the number of sequences.

    For each limit, sizes over half the capacity need a sequence each, and sizes from the limit up to half
    can only use the room beside those that leave as much as the limit.
    """
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    large = sum(n for s, n in counts.items() if 2 * s > capacity)
    for limit in [s for s in counts if 2 * s <= capacity]:
        room = sum((capacity - s) * n for s, n in counts.items() if capacity < 2 * s <= 2 * (capacity - limit))
        small = sum(s * n for s, n in counts.items() if limit <= s and 2 * s <= capacity)
        best = max(best, large + max(0, -(-(small - room) // capacity)))
    return max(best, large)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, efforts: tuple[int, ...] = (50, 100, 400),
                   shares: tuple[float, ...] = (4, 1, 0.25), most_steps: int = 2500) -> list[tuple[int, list[int]]]:
    """Contents of all sequences, as (how many, sizes): the fewest that were found.

    Best-fit solutions are the first incumbents; bin completion with branch and bound then looks for better ones, until
    the lower bound is met.  As packing is NP-hard, each search ends after ``most_steps`` steps.  The effort depends on
    the number of different sizes, not of documents.
    """
    counts = {s: n for s, n in counts.items() if n}
    total = lambda plan: sum(n for n, _ in plan)
    least = fewest_possible(counts, capacity)
    plan = best_fit(counts, capacity)
    for effort in efforts:
        if total(plan) > least:
            plan = min(plan, complete_sequences(counts, capacity, effort), key=total)
    for share in shares:
        if total(plan) > least:
            plan = branch_and_bound(counts, capacity, plan, least, share, most_steps)
    return plan


def branch_and_bound(counts: dict[int, int], capacity: int, best: list[tuple[int, list[int]]], least: int, share: float,
                     most_steps: int, most_open: int = 100) -> list[tuple[int, list[int]]]:
    """A solution with fewer sequences than ``best``, or ``best`` if none was found.

    Each step completes the largest size left with one of its undominated fillings, repeated as long as all of its sizes
    last.  A branch ends when its waste leaves no way to need fewer sequences than the incumbent.  A filling with few parts
    may waste ``share`` times its even part of what the least number of sequences wastes.  The search ends
    when ``least`` is met or nothing is left to try; only the last ``most_open`` choices stay open, which bounds memory.
    """
    tokens = sum(s * n for s, n in counts.items())
    spare = (sum(n for n, _ in best) - 1) * capacity - tokens  # what a better solution may waste
    ideal = least * capacity - tokens

    def choices(left: dict[int, int], wasted: int):
        largest = max(left)
        even = max(0, ideal - wasted) * capacity / sum(s * n for s, n in left.items())
        rest = left | {largest: left[largest] - 1}
        return largest, fillings(capacity - largest, rest, spare - wasted, int(share * even + 0.5))

    path, plan = deque([(0, counts, 0, *choices(counts, 0))], maxlen=most_open), []
    while path and most_steps:
        most_steps -= 1
        depth, left, wasted, largest, options = path[-1]
        waste, filling, dominated = next(options, (0, None, False))
        if filling is None:
            path.pop()
            continue
        if dominated or wasted + waste > spare:
            continue
        used = Counter([largest, *filling])
        times = min(left[s] // n for s, n in used.items())
        if waste:
            times = min(times, (spare - wasted) // waste)
        wasted += times * waste
        left = {s: n - times * used[s] for s, n in left.items() if n > times * used[s]}
        plan[depth:] = [(times, [largest, *filling])]
        if left:
            path.append((depth + 1, left, wasted, *choices(left, wasted)))
            continue
        best = list(plan)
        spare = (sum(n for n, _ in best) - 1) * capacity - tokens
        if spare < ideal:
            break
    return best


def complete_sequences(counts: dict[int, int], capacity: int, effort: int) -> list[tuple[int, list[int]]]:
    """A first solution by completing the largest size left with the best filling found within ``effort`` steps.

    The filling is repeated as long as all of its sizes last.  Every step uses up a size, so
    there are at most ``capacity`` kinds of sequences whatever the number of documents.
    """
    counts = {s: n for s, n in counts.items() if n}
    plan = []
    while counts:
        largest = max(counts)
        counts[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, sorted((s for s in counts if counts[s]), reverse=True), counts, effort)]
        counts[largest] += 1
        times = min(counts[s] // filling.count(s) for s in set(filling))
        plan.append((times, filling))
        for s in set(filling):
            counts[s] -= times * filling.count(s)
        counts = {s: n for s, n in counts.items() if n}
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces(doc_id, piece, length, ...)`` a place in a sequence.

    Adds ``sequence_id`` and ``offset``; places in a sequence are gapless from 0, and all other columns are kept.
    Input columns with these two names are replaced.
    Only the number of pieces of each length, at most ``capacity`` rows, reaches the driver.
    Pieces of a length are numbered in ``SALTS`` groups, so no group holds a common length
    alone.  An empty table gives an empty result; a length must be from 1 to ``capacity``.
    """
    checkpoint_root(pieces.sparkSession)
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).alias("_salt")
    pieces = pieces.drop("sequence_id", "offset").select("*", salt).checkpoint()
    groups = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, filling in plan_sequences(counts, capacity):
        offset = 0
        for size in dict.fromkeys(filling):
            copies = filling.count(size)
            runs.append((size, used[size], used[size] + times * copies, sequence, copies, offset))
            used[size] += times * copies
            offset += copies * size
        sequence += times
    runs = pieces.sparkSession.createDataFrame(
        runs, "length long, _first_rank long, _end_rank long, _first_sequence long, _copies long, _first_offset long"
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("n")
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = (
        pieces.withColumn("_rank", rank)
        .join(groups.select("length", "_salt", before.alias("_before")), ["length", "_salt"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    place = F.col("_rank") - F.col("_first_rank")
    # Kinds of sequences follow from the distinct lengths, not the rows: the table of runs stays small.
    return (
        ranked.join(F.broadcast(runs), "length")
        .where((F.col("_rank") >= F.col("_first_rank")) & (F.col("_rank") < F.col("_end_rank")))
        .withColumn("sequence_id", F.col("_first_sequence") + F.floor(place / F.col("_copies")))
        .withColumn("offset", F.col("_first_offset") + F.pmod(place, F.col("_copies")) * F.col("length"))
        .select(*[c for c in pieces.columns if c != "_salt"], "sequence_id", "offset")
    )
