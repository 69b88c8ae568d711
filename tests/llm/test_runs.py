"""Periodic runs against a plain search through all periods; the texts are made up."""

import random

from quoteflow.llm.runs import Grammar, collapse_runs
from quoteflow.llm.queries import run_digests

import numpy as np


def plain_runs(words):
    """Every (start, length, period) found by comparing the words one period apart."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(12, 2 * period) and end > at:
                best.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in best.items())


def made_up(rng, n, letters):
    words = []
    while len(words) < n:
        period = rng.randrange(1, 30)
        if rng.random() < 0.4 and len(words) >= period:
            words += (words[-period:] * 60)[: rng.randrange(1, 60)]
        else:
            words += rng.choices(letters, k=rng.randrange(1, 20))
    return words[:n]


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [made_up(rng, n, letters) for n in (0, 1, 11, 12, 60, 400) for letters in ("a", "ab", "abcdefghij") for _ in range(4)]
    docs = spark.createDataFrame([(i, "\t".join(words) + " \n") for i, words in enumerate(texts)], "doc_id long, text string")
    for row in collapse_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        want = plain_runs(words)
        assert [tuple(run) for run in row.runs] == want
        gone = {at for start, length, period in want for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)


def test_grammar_compares_any_two_places():
    rng = random.Random(6)
    sequence = np.array([ord(c) for c in made_up(rng, 300, "ab")] + [0])
    a, b = np.triu_indices(300, 1)
    found = Grammar(sequence).common(a, b)
    for i, j, common in zip(a, b, found):
        assert (sequence[i : i + common] == sequence[j : j + common]).all() and sequence[i + common] != sequence[j + common]


def test_a_long_period_at_the_end_of_a_long_text(spark):
    words = [str(n) for n in range(30_000)] + [str(n) for n in range(10_000, 30_000)]
    row = collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(run) for run in row.runs] == [(10_000, 40_000, 20_000)]
    assert row.collapsed == " ".join(words[:30_000])


def test_odd_rows(spark):
    repeated = "x " * 20
    rows = [(1, None, "a"), (1, repeated, "b"), (1, repeated, "b"), (None, "", "c"), (2, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = run_digests(docs)
    assert sorted(((row.doc_id or 0, row.n_runs, row.length) for row in found.collect()), key=str) == [
        (0, 0, None), (1, 0, None), (1, 1, 20), (1, 1, 20), (2, 0, None)]
    assert run_digests(docs.limit(0)).collect() == []
