"""The mix against targets found step by step, and its order against the schedules."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ranksmith.llm import mixing

SCHEMA = "doc_id int, source string, words bigint, size string, position string"


def targets_by_rounds(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Share out all words by weight and pass on what a source can't give, until none is above its limit."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        total = sum(weight[name] for name in names if name not in full) or 1
        target = {name: most * sizes[name] if name in full else rest * weight[name] / total for name in names}
        above = {name for name in names if target[name] > most * sizes[name] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: one source holds most of them, names differ in case and script, ids repeat.
    rng = random.Random(8)
    sources = ["web"] * 40 + ["Web", "books", "news", "code", "ähre", "語", "", None, "empty"]
    found = [(i, source, 0 if source == "empty" else rng.choice([0, 1, 7, 30, 80, 200]), "s", "p") for i, source in enumerate(rng.choices(sources, k=6000))]
    return found + [(1, "web", 50, "s", "p")] * 3 + [(None, None, None, None, None), (7000, "books", 9000, "s", "p")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return mixing.mix_documents(docs, F.col("words"), mixing.in_turn(mixing.SCHEDULES)).collect()


def test_sources_meet_their_targets(rows, mix):
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, source, words, *_ in rows:
        sizes[source] += words or 0
        largest[source] = max(largest[source], words or 0)
    expected = targets_by_rounds(sizes)
    taken = defaultdict(int)
    for row in mix:
        taken[row.source] += row.size if row.copies else 0
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert row.copies <= 2
    for source, target in expected.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def test_every_document_has_its_copies(rows, mix):
    key = lambda one: tuple(str(value) for value in one)
    assert sorted((tuple(row.document) for row in mix if row.copy == 0), key=key) == sorted(rows, key=key)
    per_copy = defaultdict(int)
    for row in mix:
        per_copy[row.copies, row.copy] += 1
    assert per_copy[2, 0] == per_copy[2, 1] > 0 and per_copy[0, 0] > 0


def test_order_follows_the_schedules(mix):
    positions = [row.position for row in mix if row.position is not None]
    assert positions == sorted(positions) and all(row.position is None for row in mix[len(positions) :])
    assert 0 <= positions[0] and positions[-1] <= 1
    # "web" is the seventh source by name, so it has the first of the three schedules.
    phases = [0, 0, 0]
    for row in mix:
        if row.source == "web" and row.copies:
            phases[min(2, int(row.position * 3))] += row.size
    assert [n / sum(phases) for n in phases] == pytest.approx([6 / 15, 5 / 15, 4 / 15], abs=0.01)


def test_a_phase_without_weight_gets_no_documents(spark):
    docs = spark.createDataFrame([(i, "one", 10) for i in range(200)], "doc_id int, source string, words int")
    late = mixing.mix_documents(docs, F.col("words"), F.array(F.lit(0.0), F.lit(3.0), F.lit(0.0), F.lit(1.0)), share=1.0)
    positions = [row.position for row in late.collect()]
    assert len(positions) == 200 and min(positions) == pytest.approx(0.25)
    assert not any(0.5 < one < 0.75 for one in positions) and sum(one < 0.5 for one in positions) == pytest.approx(150, abs=1)


def test_reruns_agree_and_nothing_gives_nothing(spark, rows, mix):
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(2)
    again = mixing.mix_documents(docs, F.col("words"), mixing.in_turn(mixing.SCHEDULES)).collect()
    assert again == mix
    none = mixing.mix_documents(docs.limit(0), F.col("words"), mixing.in_turn(mixing.SCHEDULES))
    assert none.count() == 0
    empty = mixing.mix_documents(docs.where("words = 0"), F.col("words"), mixing.in_turn(mixing.SCHEDULES))
    assert {(row.target, row.copies) for row in empty.collect()} == {(0.0, 0)}


def test_words(spark):
    texts = spark.createDataFrame([("a  b\nc\x0b",), (" ",), (None,), ("",), ("é x y",)], "text string")
    assert [row[0] for row in texts.select(mixing.word_count("text")).collect()] == [3, 0, 0, 0, 2]
