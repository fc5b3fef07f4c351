"""Operators on documents against brute-force versions over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ranksmith.llm import decontaminate, line_windows, quality, simhash, suffixes, toxicity
from ranksmith.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_cover_reaches_every_distance():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


def without_copies(texts, size=400):
    """By trying every string: what is left of each text, and how much went in how many pieces."""
    plain = {i: (t or "").encode() for i, t in texts}
    seen = Counter(hash(t[k : k + size]) for t in plain.values() for k in range(len(t) - size + 1))
    expected = {}
    for i, t in plain.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if seen[hash(t[k : k + size])] > 1:
                gone[k : k + size] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected[i] = (len(t), len(t) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest())
    return expected


def test_copies_are_removed(docs, texts):
    found = {i: (*row[:3], bytes(row[3]), row[4]) for i, row in by_id(suffixes.remove_copies(docs)).items()}
    assert found == without_copies(texts)


def test_copies_of_every_length_and_place_are_removed(spark):
    """Made-up texts around passages of 380 to 1,500 bytes, some of them periodic, at starts, ends and in between."""
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passages = [letters(rng.choice([*range(380, 420), *range(420, 1500, 60)])) for _ in range(60)] + ["abc" * 200, "x" * 450, letters(90) * 7]
    texts = []
    for i in range(400):
        parts = [rng.choice(passages) if rng.random() < 0.6 else letters(rng.randint(0, 900)) for _ in range(rng.randint(1, 4))]
        whole = "".join(parts)
        texts.append((i, whole[rng.randint(0, 30) :] if rng.random() < 0.8 or i < 9 else texts[rng.randrange(9)][1]))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(5)
    found = {i: (*row[:3], bytes(row[3]), row[4]) for i, row in by_id(suffixes.remove_copies(docs)).items()}
    assert found == without_copies(texts)


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_sorted_neighbours_are_compared_across_batches(spark, batch_rows):
    names = [5, -7, 5, 2**62, 9, 5, -7, 1, -(2**63), 2**63 - 1, 2**63 - 1]
    rows = [(name, 0, 0, k, k, 0) for k, name in enumerate(names)] + [(9, 1, 0, 90, 90, 0), (77, 0, 2, 91, 91, 0)]
    strings = spark.createDataFrame(rows, suffixes._NAMES).repartition(3)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        every = suffixes._compared(strings, copies_only=False).collect()
        copies = suffixes._compared(strings).collect()
    finally:
        spark.conf.set(setting, before)
    repeated = {0, 1, 2, 5, 6, 9, 10, 91}
    assert {row.doc_id for row in every if row.repeats} == {row.doc_id for row in copies} == repeated
    assert len(every) == len(rows)
    assert Counter(names[row.doc_id] for row in every if row.speaks and row.doc_id < 90) == Counter(set(names))


def test_copies_of_nothing(no_docs):
    assert suffixes.remove_copies(no_docs).count() == 0


def test_repeated_lines(docs, texts):
    first, split = {}, {}
    for i, t in texts:
        lines = (t or "").split("\n")
        filled = [k for k, line in enumerate(lines) if WORD.search(line)]
        split[i] = lines, [filled[k : k + 3] for k in range(len(filled) - 2)]
        for window in split[i][1]:
            first.setdefault(tuple(lines[k] for k in window), (i, window[0]))
    cut = {row["doc_id"]: row for row in line_windows.drop_repeated_lines(docs).collect()}
    for i, t in texts:
        lines, windows = split[i]
        gone = {k for w in windows if first[tuple(lines[k] for k in w)] != (i, w[0]) for k in range(w[0], w[-1] + 1)}
        assert cut[i]["text"] == (t if t is None else "\n".join(line for k, line in enumerate(lines) if k not in gone))
        assert (cut[i]["hash"], cut[i]["places"]) == ("h", "p")


def test_repeated_rows_and_missing_ids_keep_their_lines(spark, no_docs):
    text = "one\ntwo\nthree\nfour"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    found = sorted(((r[0] or 0, r[1]) for r in line_windows.drop_repeated_lines(rows).collect()))
    assert found == [(0, text), (1, text), (1, text), (2, "")]
    assert line_windows.drop_repeated_lines(no_docs).count() == 0


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(values: list[int], bits: int) -> list[int]:
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(docs, texts, no_docs):
    prints = [fingerprint(t or "") for _, t in texts]
    groups = linked(prints, 4)
    expected = {i: (f"{p:016x}", g) for (i, _), p, g in zip(texts, prints, groups, strict=True)}
    assert by_id(simhash.near_duplicates(docs)) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_fingerprints_of_odd_rows(spark):
    """Null and repeated ids, texts without words and with fewer than a shingle, and white space that does not separate words."""
    texts = [None, "", " \t\n", "one", "Two  WORDS", "a b\x0bc\x0cd\re", "a\xa0b \x1c c\u2003d É é", "word " * 3000]
    rows = [(i, t) for t in texts for i in (None, 1, 1)]
    found = simhash.fingerprints(spark.createDataFrame(rows, "id bigint, text string").coalesce(1)).collect()
    assert [(r["doc_id"], r["fingerprint"] % 2**64) for r in found] == [(i, fingerprint(t or "")) for i, t in rows]


def test_one_document_of_each_near_group_stays(spark, texts, no_docs):
    a, b, c = texts[6][1], texts[7][1], texts[8][1]
    assert (fingerprint(a) ^ fingerprint(b)).bit_count() > 4
    rows = [(3, a), (3, a), (3, a.replace(" ", "  ")), (4, a), (5, a), (5, b), (5, b), (6, b), (8, c), (None, a), (None, a)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component string")
    found = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert found.columns == table.columns
    kept = Counter((r["doc_id"], r["text"].replace("  ", " ")) for r in found.collect())
    assert kept == Counter([(3, a), (5, b), (8, c), (None, a), (None, a)])
    assert corpus_pipeline.drop_near_duplicates(spark, no_docs, "").count() == 0


@pytest.mark.parametrize("top", [0, 3])
def test_trie_join_finds_all_chains(top):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 25, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 400)).astype(np.uint64)
    values = np.unique(np.concatenate([centres, rng.choice(centres, 400) ^ flips[0] ^ flips[1] ^ flips[2]]))
    expected = np.arange(len(values))
    for block in range(1 << top):
        own = np.flatnonzero(values >> np.uint64(64 - top) == block) if top else expected.copy()
        expected[own] = own[linked(values[own].tolist(), 4)] if len(own) else own
    assert simhash.trie_components(values, 4, top).tolist() == expected.tolist()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    found = by_id(connected_components(spark.createDataFrame(edges, "x bigint, y bigint")))
    assert found == {k: (0,) for k in range(1, 41)} | {k: (100,) for k in range(101, 160)}


def test_quality_counts(docs, texts, no_docs):
    found = {row["doc_id"]: row for row in quality.judge(docs).collect()}
    for i, t in texts:
        words, lines = WORD.findall(t or ""), [line for line in (t or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        inside = {n for k, w in enumerate(windows) if seen[w] > 1 for n in range(k, k + 5)}
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == sum(c in quality.SYMBOLS for c in t or "")
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality.judge(no_docs).count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark):
    prose = "The river that runs by the old mill was high in spring and it carried leaves to the sea."
    rows = spark.createDataFrame([(1, prose), (2, prose.replace(" ", "### "))], "doc_id bigint, text string")
    assert by_id(quality.judge(rows).select("doc_id", "kept")) == {1: (True,), 2: (False,)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_benchmark_hits(spark, docs, texts, no_docs, block_bytes):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    long = [t for _, t in texts if t and len(t.split()) > 40]
    items = [(1, " ".join(long[0].split()[5:30]).upper()), (2, " ".join(long[2].split()[:13])), (10, "the, OF"), (4, None), (5, ""), (6, "?!"), (None, "a")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows: dict[tuple[str, ...], set[str]] = {}
    for i, t in items:
        words = word.findall((t or "").translate(LOWER)) if i else []
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(i))
    expected = {}
    for i, t in texts:
        words, hit, names = word.findall((t or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    names |= found
                    hit.update(range(k, k + size))
        expected[i] = (len(words), len(hit), sorted(names))
    found = decontaminate.benchmark_hits(docs, benchmark, block_bytes=block_bytes)
    assert by_id(found.select("doc_id", "hits.n_words", "hits.n_hit", "hits.items")) == expected
    assert decontaminate.benchmark_hits(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("hits.n_hit > 0").count() == 0


def test_toxicity_on_held_out_texts(spark, no_docs):
    words = F.expr("concat_ws(' ', transform(sequence(1, 30), k -> concat('w', pmod(xxhash64(id, k), 300))))")
    # The insults are made up for this test.
    rows = spark.range(1200).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7 == 0).cast("int").alias("toxic"), (F.col("id") % 3 > 0).cast("int").alias("quality"),
        F.concat(words, F.when(F.col("id") % 7 == 0, " zonk. Blarg").otherwise(" fine"), F.when(F.col("id") % 3 == 0, " ###spam").otherwise("")).alias("text"),
    )
    labels = rows.where("doc_id < 600").select("doc_id", "quality", "toxic")
    scored = toxicity.score_toxicity(rows.select("doc_id", "text"), labels).select("document.doc_id", "toxic")
    wrong = scored.join(rows.select("doc_id", F.col("toxic").alias("label")), "doc_id").where("toxic != (label = 1)")
    assert wrong.count() <= 12
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id bigint, text string")
    assert [r["toxic"] for r in toxicity.score_toxicity(odd, labels).collect()] == [False] * 3
    assert toxicity.score_toxicity(no_docs, labels.limit(0)).count() == 0
