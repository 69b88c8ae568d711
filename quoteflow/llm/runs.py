"""Periodic runs: stretches of a text in which the same words come again and again.

A run of period q holds two neighbouring multiples of q, so comparing the words at (k * q, k * q + q)
for every q finds a place in each run: n log n pairs in all.  How far the text agrees with itself from there, in both
directions, is answered exactly by a grammar.  Recompression builds it level by level: equal neighbours
become one symbol with a count, then certain pairs become one symbol.  Equal stretches turn into equal
symbols except near their ends, so two places are compared in a few steps on each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .words import Words, mix, slices, window_hashes

LEAST_WORDS = 12
PAIRS = 2_000_000  # pairs of places compared at once
GRID = 1 << 14  # words of a text whose pairs are listed at once
SEED = 4  # neighbouring words that must agree before the grammar is asked


class Grammar:
    """A run-length grammar of a sequence of numbers, for comparing any two places in it.

    All levels lie in one array of nodes: ``symbol``, ``repeats`` (how often the symbol follows from
    here on), ``words`` (how many numbers of the sequence it stands for), ``first`` (its first child) and
    ``parent`` (-1 unless it is a first child).
    """

    def __init__(self, sequence: np.ndarray, enough: int = 1):
        symbols = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        words, first = np.ones(len(symbols), np.int64), np.full(len(symbols), -1)
        levels, base, used, turn = [], 0, int(symbols.max(initial=-1)) + 1, 0
        while True:
            ends = np.flatnonzero(np.r_[symbols[1:] != symbols[:-1], True])
            lengths = np.diff(np.r_[-1, ends])
            repeats = np.repeat(ends + 1, lengths) - np.arange(len(symbols))
            parent = np.full(len(symbols), -1)
            levels.append((symbols, repeats, words, first, parent))
            above = base + len(symbols)
            if turn % 2 == 0:  # equal neighbours
                heads = ends - lengths + 1
                names = symbols[heads] * (int(lengths.max()) + 1) + np.where(lengths > 1, lengths, 0)
                changed = lengths > 1
            else:  # pairs of a left and a right symbol; a hash deals the symbols out
                left = mix(symbols.view(np.uint64), turn) & np.uint64(1) == 0
                starts = np.r_[left[:-1] & ~left[1:], False]
                heads = np.flatnonzero(~np.r_[False, starts[:-1]])
                changed = starts[heads]
                names = symbols[heads] * used + np.where(changed, symbols[np.minimum(heads + 1, len(symbols) - 1)] + 1, 0)
            if turn > 1 and len(symbols) <= enough or turn > 80:
                break
            parent[heads] = above + np.arange(len(heads))
            fresh, order = np.unique(names[changed], return_inverse=True)
            following = symbols[heads].copy()
            following[changed] = used + order
            used += len(fresh)
            words, symbols, first, base = np.add.reduceat(words, heads), following, base + heads, above
            turn += 1
        self.symbol, self.repeats, self.words, self.first, self.parent = (np.concatenate(part) for part in zip(*levels))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree from the places ``a`` and ``b`` on.

        The sequence must hold a number, found once, between every ``a`` and ``b`` or after the later one.
        """
        found, rows = np.zeros(len(a), np.int64), np.arange(len(a))
        a, b, rising = a.astype(np.int64), b.astype(np.int64), np.ones(len(a), bool)
        while len(rows):
            same = self.symbol[a] == self.symbol[b]
            steps = np.where(same, np.minimum(self.repeats[a], self.repeats[b]), 0)
            found[rows] += steps * self.words[a]
            a, b = a + steps, b + steps
            up = rising & same & (self.parent[a] >= 0) & (self.parent[b] >= 0)
            rising &= same
            down = ~same
            a = np.where(up, self.parent[a], np.where(down, self.first[a], a))
            b = np.where(up, self.parent[b], np.where(down, self.first[b], b))
            left = a >= 0
            a, b, rising, rows = a[left], b[left], rising[left], rows[left]
        return found


def _grid(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All (place, period) with ``low <= place < high`` and a place that is a multiple of its period, by place."""
    periods = np.arange(1, high)
    before = (max(low, 1) - 1) // periods
    counts = (high - 1) // periods - before
    period = np.repeat(periods, counts)
    nth = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.repeat(before, counts) + nth + 1) * period
    order = np.argsort(place, kind="stable")
    return place[order].astype(np.int32), period[order].astype(np.int32)


@cache
def _first_grid() -> tuple[np.ndarray, np.ndarray]:
    return _grid(0, GRID)


def _candidates(codes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all texts where ``SEED`` words agree with those one period earlier.

    A run of ``LEAST_WORDS`` words agrees in six neighbouring words or more, so with any of them
    ``SEED`` agree either from there on or up to there.
    """
    seeds = window_hashes(mix(codes.view(np.uint64), 5), SEED)
    seeds = np.r_[seeds, mix(np.arange(len(codes) - len(seeds) + SEED, dtype=np.uint64), 6)]
    for low in range(0, int(counts.max(initial=0)), GRID):
        place, period = _first_grid() if low == 0 else _grid(low, low + GRID)
        texts = np.flatnonzero(counts > low)
        sizes = np.searchsorted(place, counts[texts])
        group = np.cumsum(sizes) // PAIRS
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            many = sizes[part]
            pair = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at = np.repeat(starts[texts[part]], many) + place[pair]
            before = at - period[pair]
            hit = (seeds[at] == seeds[before]) | (seeds[at - SEED + 1] == seeds[before - SEED + 1])
            yield at[hit], period[pair[hit]].astype(np.int64)


def find_runs(codes: np.ndarray, ends: np.ndarray, counts: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of the texts whose words are ``codes``: rows of start, end and period, in order.

    Text ``i`` has the codes ``ends[i] - counts[i]`` to ``ends[i]``; starts and ends count in ``codes``.
    """
    starts = ends - counts
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _candidates(np.r_[codes, np.full(SEED, -1)], starts, counts):
        if not len(at):
            continue
        owner = np.searchsorted(ends, at, side="right")
        texts = np.unique(owner)
        # Only texts with a candidate are compressed, with a mark of its own before each and after the last.
        sizes = counts[texts] + 1
        offset = np.cumsum(sizes) - sizes
        marked = np.full(int(sizes.sum()) + 1, -1, np.int64)
        inner = np.ones(len(marked), bool)
        inner[np.r_[offset, len(marked) - 1]] = False
        nth = np.arange(int(counts[texts].sum())) - np.repeat(offset - np.arange(len(texts)), counts[texts])
        marked[inner] = codes[np.repeat(starts[texts], counts[texts]) + nth]
        marked[~inner] = int(codes.max()) + 1 + np.arange(len(texts) + 1)
        right = at - starts[owner] + offset[np.searchsorted(texts, owner)] + 1
        last = len(marked) - 1
        forward = Grammar(marked, 2 * len(texts)).common(right - period, right)
        backward = Grammar(marked[::-1], 2 * len(texts)).common(last - right + period + 1, last - right + 1)
        runs = np.stack([at - period - backward, at + forward, period], axis=1)
        length = runs[:, 1] - runs[:, 0]
        found.append(np.unique(runs[(length >= 2 * period) & (length >= least)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period fill the same stretch; the first row of each stretch has the smallest.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = Words(part["text"])
            runs = find_runs(words.codes.astype(np.int64), words.ends, words.counts, least)
            owner = np.searchsorted(words.ends, runs[:, 0], side="right")
            edges = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 1], -1)
            stays = np.cumsum(edges[:-1]) == 0
            bounds = np.r_[0, np.r_[0, np.cumsum(stays)][words.ends]].astype(np.int32)
            kept = pa.ListArray.from_arrays(bounds, words.distinct.take(pa.array(words.codes[stays])))
            fields = [runs[:, 0] - (words.ends - words.counts)[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
            listed = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["start", "length", "period"])
            offsets = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(offsets, listed), pc.binary_join(kept, " ")],
                names=["doc_id", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text of ``docs(doc_id, text, ...)``, and the text with each run cut to one period.

    Words are parted by space and the control characters 9 to 13.  A run has at least ``least`` words (12 or more) and two periods, and
    can't be made longer on either side; ``runs`` lists ``(start, length, period)`` in words, by start, then
    period.  ``collapsed`` joins the words that stay by one space.  A NULL or empty text has no
    runs and collapses to "".  Every row is returned once, whatever its ``doc_id``.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs have at least {LEAST_WORDS} words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _collapse(batches, least),
        f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
