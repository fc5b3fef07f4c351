"""Merkle proofs against trees built in one piece."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ranksmith.llm import merkle

SCHEMA = "id bigint, `group` string, leaf string, claimed string, tree string, block int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of leaves, and for each leaf the digests to the left and right of its path."""
    paths, over = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        raised, covers = [], []
        for first in range(0, len(leaves), 8):
            run = leaves[first : first + 8]
            for k in range(len(run)):
                for leaf in over[first + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            raised.append(digest("".join(run)))
            covers.append([leaf for own in over[first : first + 8] for leaf in own])
        leaves, over = raised, covers
    return leaves[0], paths


def proofs_in_one_piece(rows):
    groups = defaultdict(list)
    for i, group, leaf, claimed, *_ in rows:
        groups[group].append((i is not None, i or 0, leaf, claimed))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names]
    root, upper = tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), above in zip(names, trees, upper, strict=True):
        for (known, i, leaf, claimed), path in zip(sorted(groups[name]), paths, strict=True):
            whole, folded = path + above, claimed
            for left, right in whole:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in whole))
            found.append((i if known else None, leaf, subroot, root, proof, folded, folded == root))
    return found


def made(sizes: dict) -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for group, n in sizes.items():
        for _ in range(n):
            leaf = digest(str(rng.random()))
            i = None if rng.random() < 0.01 else rng.randrange(100_000)
            rows.append((i, group, leaf, leaf if rng.random() < 0.7 else digest(leaf), "t", 0))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes,levels",
    [
        ({"en": 700, "de": 65, None: 9, "": 8, "fr": 1, "Ä": 64, "a": 2, "b": 3, "c": 130, "d": 17}, 1),
        ({"en": 5000, "de": 513, "fr": 512}, 3),
        ({"only": 73}, 1),
        ({"only": 1}, 3),
    ],
)
def test_proofs_match_trees_in_one_piece(spark, sizes, levels):
    rows = made(sizes)
    rows += rows[:3]
    found = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), levels)
    key = lambda row: tuple(str(value) for value in row)
    assert sorted((tuple(row) for row in found.collect()), key=key) == sorted(proofs_in_one_piece(rows), key=key)


def test_no_rows(spark):
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digest_tells_fields_apart(spark):
    row = spark.createDataFrame([(7, None, "", "é:1")], "a int, b string, c string, d string")
    columns = [F.col(name) for name in row.columns]
    assert row.select(merkle.row_digest(*columns)).first()[0] == digest("1:7-0:4:é:1")
