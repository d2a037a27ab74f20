"""The network of all names, and similar sets, against plain computations. All names are made up."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from bibrank.operators import overlap


def most_similar(sets, top):
    want = []
    for one, mine in sets.items():
        scored = []
        for other, theirs in sets.items():
            shared = len(mine & theirs)
            if other != one and shared:
                scored.append((-shared / (len(mine) + len(theirs) - shared), -shared, other))
        want += [(one, k, other, -shared, -score) for k, (score, shared, other) in enumerate(sorted(scored)[:top], 1)]
    return sorted(want)


@pytest.mark.parametrize("few, most", [(5, 4096), (12, 70), (5, 3)])
def test_most_similar_sets_match_a_comparison_of_all(spark, few, most):
    # Some members are in most sets, and many small sets have nothing but those.
    rng = random.Random(few)
    sets = {}
    for i in range(150):
        wide = {f"w{k}" for k in range(80) if rng.random() < rng.choice((0.02, 0.1, 0.5))}
        sets[f"s{i}"] = (wide | {f"r{rng.randrange(300)}" for _ in range(rng.choice((0, 0, 3, 20)))}) or {"w0"}
    index = spark.createDataFrame([(owner, member) for owner, held in sets.items() for member in held], "owner string, member string")
    got = overlap.most_similar(index, top=4, few=few, most=most).collect()
    assert sorted(map(tuple, got)) == most_similar(sets, 4)


def test_one_member_in_very_many_sets(spark):
    sets = {f"s{i:04}": {"everywhere", *(f"m{i}-{k}" for k in range(i % 50))} for i in range(3000)}
    index = spark.createDataFrame([(owner, member) for owner, held in sets.items() for member in held], "owner string, member string")
    got = {}
    for r in overlap.most_similar(index).collect():
        got.setdefault(r.owner, []).append((r.position, r.similar, r.shared))
    smallest = [f"s{i:04}" for i in range(0, 3000, 50)]
    assert len(got) == 3000
    for owner, found in got.items():
        assert sorted(found) == [(k, name, 1) for k, name in enumerate([s for s in smallest if s != owner][:10], 1)]


def test_a_task_adds_up_its_pairs_before_they_leave_it(monkeypatch):
    rng = random.Random(1)
    lists = [sorted(rng.sample(range(1, 31), rng.choice((2, 3, 12)))) for _ in range(3000)]
    batches = [pa.record_batch({"owners": pa.array(lists[k : k + 500], pa.list_(pa.int64()))}) for k in range(0, 3500, 500)]
    want = Counter(pair for one in lists for pair in combinations(one, 2))

    def counted():
        return [((r["owner"], r["similar"]), r["rare"]) for batch in overlap._count_pairs(iter(batches)) for r in batch.to_pylist()]

    assert sorted(counted()) == sorted(want.items())
    # With room for fewer pairs than there are, some leave early and come again.
    monkeypatch.setattr(overlap, "BATCH_PAIRS", 100)
    total = Counter()
    for pair, times in counted():
        total[pair] += times
    assert total == want
