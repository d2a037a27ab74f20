"""Near-duplicates by MinHash against a comparison of all pairs. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from bibrank.llm import minhash

DOCS = "id long, text string, size string, component string"


def sets_of(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected(rows, size, percent):
    sets = [sets_of(text, size) for _, text, *_ in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            smallest[root(i)] = min(row[0], smallest.get(root(i), row[0]))
    return sorted(((row[0], len(sets[i]), smallest.get(root(i))) for i, row in enumerate(rows)), key=str)


def made_up_rows():
    rng = random.Random(3)
    texts = [None, "", " \n ", "One", "one", "one two", "two one", "ONE TWO"]
    for length in (3, 12, 40, 90, 200):
        for _ in range(4):
            words = [f"w{rng.randrange(400)}" for _ in range(length)]
            texts.append(" ".join(words))
            # Ever more changed words: some copies lie just within the limit, some just outside.
            for changes in range(1, 9):
                copy = words[:]
                for _ in range(changes):
                    copy[rng.randrange(length)] = f"w{rng.randrange(400)}"
                texts.append("  ".join(copy))
    texts += ["lorem ipsum dolor " * 20_000, texts[8], texts[8].upper(), texts[60]]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return rows + rows[:3] + [(None, texts[20], "x", "y"), (None, "nobody else says this", "x", "y")]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for size, percent in ((3, 85), (5, 80)):
        got = minhash.near_duplicates(docs, "id", "text", size, percent).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, size, percent)


def test_large_groups_and_crowded_bands_lose_no_link(spark):
    # A drifting chain of texts, each like the one before, with stray copies that only one member is like.
    rng = random.Random(4)
    words, rows = [f"w{i}" for i in range(120)], []
    for i in range(150):
        words = words[:]
        words[rng.randrange(120)] = f"n{i}"
        rows.append((i, " ".join(words), "x", "y"))
    docs = spark.createDataFrame(rows, DOCS)
    sets = docs.select(F.lit(0).alias("group"), F.col("id").alias("node"), minhash._shingle_sets("text", 3).alias("shingles")).cache()
    links = minhash.full_links(sets, 95, part_shingles=12_000)
    labels = {r.node: r.component for r in minhash.smallest_reachable(links).collect()}
    assert sorted((i, len(sets_of(text, 3)), labels.get(i, i)) for i, text, *_ in rows) == sorted(expected(rows, 3, 95))
    nodes = docs.select(F.col("id").alias("node"), minhash.sketch("text", 3).alias("s")).select("node", "s.*").cache()
    groups = {r.node: r.component for r in minhash.smallest_reachable(minhash.candidate_links(nodes, 90, block=16)).collect()}
    linked = {i: component for i, _, component in expected(rows, 3, 90)}
    assert all(groups.get(i, i) == groups.get(linked[i], linked[i]) for i in linked)


def test_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS), "id").count() == 0
