"""Runs of words against a search over all periods. All texts are made up for the tests."""

import random
from hashlib import sha256

from bibrank.llm import periodic, queries


def all_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(shortest, 2 * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def looped(rng, size):
    words = [str(rng.randrange(rng.choice((1, 2, 3, 5)))) for _ in range(size)]
    start, period = rng.randrange(size + 1), rng.randrange(1, 9)
    return [words[i] if i < start else words[start + (i - start) % min(period, size - start)] for i in range(size)]


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(6)
    for shortest in (12, 7, 4):
        for _ in range(300):
            texts = [[word.encode() for word in looped(rng, rng.randrange(60))] for _ in range(rng.randrange(1, 6))]
            assert periodic.runs(texts, shortest) == [all_runs(words, shortest) for words in texts]


def test_many_runs_in_one_long_text():
    words = [word for i in range(3000) for word in (b"x%d" % i, *b"a b c d e f a b c d e f".split())]
    assert periodic.runs([words])[0] == [(13 * i + 1, 12, 6) for i in range(3000)]
    assert periodic.runs([[b"a"] * 100_000]) == [[(0, 100_000, 1)]]


def test_digests_of_runs_and_collapsed_texts(spark):
    rng = random.Random(7)
    texts = [" \n".join(looped(rng, size)) for size in range(0, 90, 3)] + [None, "", "é " * 20, "tok en " * 12]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a b " * 9, "x"), (None, "a b " * 9, "x")]
    want = []
    for i, text, _ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        found = all_runs(words)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        best = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        want.append((
            i, len(found), *best, 1000 * best[1] // best[2] if found else None,
            sha256("".join("%d,%d,%d\n" % run for run in found).encode()).hexdigest(),
            sha256(" ".join(word for k, word in enumerate(words) if k not in gone).encode()).hexdigest(),
        ))
    got = queries.periodic_stretches(spark.createDataFrame(rows, "doc_id long, text string, found string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert dict(got.dtypes)["length"] == "bigint" and got.limit(0).count() == 0
