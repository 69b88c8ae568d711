"""The search for the fewest sequences equals an exhaustive one on small cases."""

import random
from collections import Counter

from quoteflow.llm import packing


def fewest(sizes, capacity):
    """The least number of sequences, trying every part in every sequence."""
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[at]}:
            rest = list(rooms)
            rest[rest.index(room)] -= sizes[at]
            place(at + 1, rest)
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


def test_plans_need_the_fewest_sequences():
    rng, gained = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([10, 20, 30])
        sizes = [rng.randint(1, capacity if rng.random() < 0.3 else capacity // 2 + 1) for _ in range(rng.randint(1, 11))]
        counts, want = dict(Counter(sizes)), fewest(sizes, capacity)
        least, first = packing.fewest_possible(counts, capacity), packing.best_fit(counts, capacity)
        assert least <= want
        # Without the other first solutions, the branches alone have to find the best one.
        for plan in (packing.plan_sequences(counts, capacity), packing.branch_and_bound(counts, capacity, first, least, 1, 10_000)):
            assert sum(n for n, _ in plan) == want
            assert Counter(s for n, filling in plan for s in filling * n) == Counter(sizes)
            assert all(sum(filling) <= capacity for _, filling in plan)
        gained += sum(n for n, _ in first) > want
    assert gained


def test_fillings_are_complete_and_marked_if_dominated():
    counts = {5: 1, 4: 1, 3: 2, 2: 1, 1: 2}
    found = {tuple(sorted(f)): (w, d) for w, f, d in packing.fillings(6, counts, 6, 1)}
    want = {()}
    for size, n in counts.items():
        want |= {tuple(sorted((*f, *[size] * k))) for f in want for k in range(1, n + 1) if sum(f) + size * k <= 6}
    assert set(found) == want and all(w == 6 - sum(f) for f, (w, _) in found.items())
    assert found[1, 5] == (0, False) and found[2, 4] == (0, False)
    assert found[1, 1, 4] == (0, True)  # 2 could take the place of 1 and 1
    assert found[(4,)] == (2, True) and found[()] == (6, True)


def test_no_sizes_need_no_sequence():
    assert packing.plan_sequences({}) == [] and packing.fewest_possible({}) == 0


def test_columns_of_the_input_do_not_disturb_places(spark):
    rows = [(i, 0, 600 if i % 2 else 400, 7, 7, 7, "x") for i in range(10)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset int, rank int, copies int, note string")
    packed = packing.pack_pieces(pieces)
    assert packed.columns == ["doc_id", "piece", "length", "rank", "copies", "note", "sequence_id", "offset"]
    got = packed.toPandas()
    assert got["sequence_id"].nunique() == 5 and set(got["rank"]) == set(got["copies"]) == {7}
    assert sorted(got["offset"]) == [0] * 5 + [600] * 5
