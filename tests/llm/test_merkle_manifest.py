"""The manifest against a tree that is built level by level. All rows are made up."""

import random
from hashlib import sha256

import pytest

from lakeloom.llm import merkle_manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and the siblings of every leaf from the bottom up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
        trees[name] = (ordered, *_tree([_leaf(row) for row in ordered]))
    root, above = _tree([trees[name][1] for name in names])
    return sorted(
        (_leaf(row), trees[name][1], root, "".join(proof + above[i]))
        for i, name in enumerate(names)
        for row, proof in zip(trees[name][0], trees[name][2])
    )


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_manifest_of_groups(spark, levels):
    chosen = random.Random(levels)
    sizes = {None: 5, "": 1, "a": 100, "é": 3, "Z": 28, "=": 1}
    rows = [(chosen.randrange(80), name, f"text {i}\n" * (i % 3)) for name, n in sizes.items() for i in range(n)]
    rows += [(7, "a", None), (7, "a", None), (None, "a", "x"), (None, None, None)]
    names = "doc_id long, source string, root string"  # a name that the manifest uses itself
    docs = spark.createDataFrame(rows, names).repartition(5)
    leaves = docs.withColumn("leaf", merkle_manifest.row_digest("doc_id", "source", "root"))
    found = merkle_manifest.manifest(leaves, "source", "doc_id", block_levels=levels)
    found = found.withColumn("folded", merkle_manifest.folded_root("leaf", "witness", "steps")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["witness"].hex()) for r in found) == _expected(rows)
    assert all(r["folded"] == r["root"] for r in found)
    assert merkle_manifest.fold(_hash("other"), found[0]["witness"], found[0]["steps"]) != found[0]["root"]


def test_empty_and_single(spark):
    one = spark.createDataFrame([(1, None, "leaf")], "doc_id long, source string, leaf string")
    assert merkle_manifest.manifest(one.limit(0), "source", "doc_id").count() == 0
    row = merkle_manifest.manifest(one, "source", "doc_id").first()
    assert (row["subroot"], row["root"], bytes(row["witness"])) == ("leaf", "leaf", b"")
