"""The dataset manifest against a plain hash tree. All texts are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from bibrank.llm import merkle, queries

DOCS = "doc_id long, source string, lang string, n_chars long, text string, delivered_text string, tree string, digest string"


def hashed(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    told = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return hashed("".join(told))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def proof(found, at):
    steps = []
    for level in found[:-1]:
        run = level[at - at % 3 : at - at % 3 + 3]
        steps.append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        at //= 3
    return steps


def expected(rows):
    """One line per row, as a multiset: repeated rows have a place each."""
    groups = {}
    for doc_id, source, lang, size, text, delivered, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, size, text), leaf(doc_id, source, lang, size, delivered)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([row[2] for row in sorted(groups[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for k, name in enumerate(names):
        for at, (there, doc_id, original, delivered) in enumerate(sorted(groups[name])):
            steps = proof(trees[name], at) + proof(top, k)
            node = delivered
            for before, after in steps:
                node = hashed(before + node + after)
            told = hashed("".join(before + after for before, after in steps))
            out.append((doc_id if there else None, original, trees[name][-1][0], top[-1][0], told, node, node == top[-1][0]))
    return sorted(out, key=str)


def test_proofs_match_a_plain_hash_tree(spark):
    rows = [(i, "hot", "en", i, f"text\n{i}", f"text\n{i}" if i % 3 else f"text{i}", "x", "y") for i in range(900)]
    rows += [(i, f"s{i % 5}", None, None, "é" * i, "é" * i, "x", "y") for i in range(300, 330)]
    rows += [(None, None, None, None, None, None, None, None), (7, None, "en", 1, "", None, "x", "y"), rows[3], rows[3], (3, "hot", "en", 0, "other", "other", "x", "y")]
    rows += [(900, "", "en", 2, "an empty source name is no missing one", "changed", "x", "y")]
    got = queries.checked_documents(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_one_row_and_no_row(spark):
    one = [(1, "s", "en", 1, "a", "a", "x", "y")]
    assert [tuple(r) for r in queries.checked_documents(spark.createDataFrame(one, DOCS)).collect()] == expected(one)
    none = queries.checked_documents(spark.createDataFrame([], DOCS))
    assert none.count() == 0 and none.schema["root"].dataType.simpleString() == "string"


def test_only_some_levels_are_written(spark):
    rows = spark.range(2000).select("id", F.lit("s").alias("source"), merkle.row_digest(["id"]).alias("digest"))
    manifest = merkle.build(rows, "source", "id", "digest")
    assert [level.count() for level in manifest.groups] == [2000, 3, 1]
