"""Recommender jobs on saved models, raw files and held-out ratings."""

from __future__ import annotations

import random

import numpy as np
import pytest
from ranksmith.plans import evaluation


@pytest.fixture(scope="module")
def lines():
    # Made-up ratings; user 1 rates most, and a few lines can't be parsed.
    rng = random.Random(6)
    found = []
    for i in range(900):
        user, item = rng.choice([1, 1, *range(2, 40)]), rng.randrange(25)
        found.append(f"{user}\t{item}\t{1 + (user * item) % 5}\t{1451606400 + i}")
    return [*found, "9\t9\tfive\t1", "", "u1 2 3 4", found[0]]


@pytest.fixture(scope="module")
def tables(spark, lines, scratch):
    folder = scratch("tables")
    spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").write.parquet(f"{folder}/rating_lines.parquet")
    return folder


def parsed(lines):
    found = []
    for i, line in enumerate(lines):
        parts = line.split("\t")
        if len(parts) == 4 and parts[2] != "five":
            found.append((i, int(parts[0]), int(parts[1]), float(parts[2])))
    return found


def test_cross_validation_counts_and_errors(spark, tables, lines, scratch):
    output = scratch("folds")
    rows = parsed(lines)
    n = len(rows)
    found = {r.fold: r for r in evaluation.cross_validation(spark, tables, output=output).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for fold, row in found.items():
        test = [one for k, one in enumerate(rows) if k * 5 // n + 1 == fold]
        base = [one for k, one in enumerate(rows) if k * 5 // n + 1 != fold]
        users, items = {one[1] for one in base}, {one[2] for one in base}
        written = spark.read.parquet(f"{output}/fold={fold}").collect()
        assert sorted((r.line_id, r.user_id, r.item_id, r.rating) for r in written) == sorted(test)
        scored = [r for r in written if r.prediction is not None]
        assert len(scored) == row.scored_count == sum(one[1] in users and one[2] in items for one in test)
        assert (row.base_count, row.test_count) == (len(base), len(test))
        assert row.rmse == pytest.approx(np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in scored])))
        assert row.mean_rmse == pytest.approx(np.mean([one.rmse for one in found.values()]))


def test_cross_validation_of_few_ratings(spark, scratch):
    for n in (0, 1):
        folder = scratch("few")
        spark.createDataFrame([(i, f"1\t{i}\t3\t5") for i in range(n)], "line_id bigint, line string").write.parquet(f"{folder}/rating_lines.parquet")
        found = evaluation.cross_validation(spark, folder).collect()
        assert sorted(r.fold for r in found) == [1, 2, 3, 4, 5]
        assert sum(r.test_count for r in found) == n and all(r.rmse is None and r.mean_rmse is None for r in found)
