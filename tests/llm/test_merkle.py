"""Merkle manifests against a plain construction, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from crease.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf its neighbours from the bottom up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for leaf in below[i]:
                proofs[leaf].append(nodes[i + 1])
            for leaf in below[i + 1]:
                proofs[leaf].append(nodes[i])
        below = [sum(below[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def test_manifest_matches_plain_trees(spark):
    # One language has more leaves than a block, another a single one; ids and texts repeat or are missing.
    made = [(i, "en", f"text {i}") for i in range(2500)] + [(i, None, None) for i in range(7)] + [(1, "é", "")]
    made += [(3, "en", "text 3"), (None, "en", "x" * 300000), (8, "zz", "same"), (8, "zz", "same"), (8, "zz", "other")]
    docs = spark.createDataFrame([(*row, "clash", 5) for row in made], "doc_id long, lang string, text string, root string, tree int")
    leaf = {row: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]) for row in made}
    groups = {}
    for row in made:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for some in groups.values():
        some.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf[row]))
    trees = [plain_tree([leaf[row] for row in groups[lang]]) for lang in order]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    want = sorted((str(row[0]), leaf[row], trees[k][0], root, digest(*trees[k][1][i], *upper[k]), root)
                  for k, lang in enumerate(order) for i, row in enumerate(groups[lang]))
    rows = docs.withColumn("leaf", row_digest([F.col("doc_id"), F.col("lang"), F.col("text")]))
    proved = merkle_manifest(rows)
    found = proved.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root",
                          proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")))
    assert sorted(map(tuple, found.collect())) == want
    changed = proved.where("doc_id = 17").select(folded_root(F.sha2(F.lit("changed"), 256), F.col("proof"))).first()[0]
    assert changed != root


def test_a_single_row_is_its_own_root(spark):
    one = spark.createDataFrame([(1, "en", digest("a"))], "doc_id long, lang string, leaf string")
    row = merkle_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert merkle_manifest(one.limit(0)).count() == 0
