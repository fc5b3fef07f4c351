"""Tokens, vocabulary, count vectors, topics and word vectors."""

from __future__ import annotations

import numpy as np
import pytest
from ranksmith.operators import text as ops
from ranksmith.plans import text as plans
from tests.helpers import duck_rows, spark_rows


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_term_frequencies_and_distinct_terms(spark):
    toks = ops.tokenize_documents(_docs(spark, ["b a b", "", None, "中文中"]))
    tf = sorted(tuple(r) for r in ops.term_frequencies(toks).collect())
    assert tf == [(0, "a", 1.0), (0, "b", 2.0), (3, "中文", 1.0), (3, "文中", 1.0)]
    terms = dict(ops.distinct_terms(toks).collect())
    assert terms == {0: ["a", "b"], 1: [], 2: [], 3: ["中文", "文中"]}


def test_vocabulary_order_and_caps(spark):
    toks = ops.tokenize_documents(_docs(spark, ["c b a b c c", "d b"]))
    vocab, n = ops.vocabulary(toks)
    assert n == 4
    assert [tuple(r) for r in vocab.orderBy("idx").collect()] == [("b", 0, 3), ("c", 1, 3), ("a", 2, 1), ("d", 3, 1)]
    capped, m = ops.vocabulary(toks, min_count=2, max_size=1)
    assert m == 1 and [r.term for r in capped.collect()] == ["b"]


def test_count_vectors_sum_to_totals_and_ignore_unknown(spark):
    toks = ops.tokenize_documents(_docs(spark, ["c b a b c c", "d b", ""]))
    vocab, n = ops.vocabulary(toks)
    vecs = ops.count_vectors(ops.term_frequencies(toks), vocab, n, toks).collect()
    sums = {}
    for r in vecs:
        assert r.size == 4 and r.indices == sorted(r.indices)
        for i, v in zip(r.indices, r.values):
            sums[i] = sums.get(i, 0) + v
    assert sums == {r.idx: r.total for r in vocab.collect()}
    unseen = ops.tokenize_documents(_docs(spark, ["zz b b", "qq"]))
    out = {r.doc_id: (r.indices, r.values) for r in ops.count_vectors(ops.term_frequencies(unseen), vocab, n, unseen).collect()}
    assert out == {0: ([0], [2.0]), 1: ([], [])}


def test_total_word_count_rule(spark):
    docs = _docs(spark, ["a b", "a  b\n", " ", "", None, "x\ny z"])
    # lines: "a b"=2, "a  b"=3, ""=1, " "=0, ""=1, "x"=1, "y z"=2
    assert ops.total_word_count(docs).first().total == 10
    assert ops.total_word_count(_docs(spark, [None])).first().total == 0


def test_split_fields(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, ""), (3, "   ")], "line_id bigint, value string")
    got = sorted(tuple(r) for r in ops.split_fields(df).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]


def test_approx_sketches(spark):
    texts = [" ".join(f"w{i % 300}" for i in range(j, j + 200)) for j in range(40)] + ["hot " * 500]
    toks = ops.tokenize_documents(_docs(spark, texts))
    exact = {r.term: r.total for r in ops.vocabulary(toks)[0].collect()}
    total = sum(exact.values())
    est = ops.approx_vocabulary_size(toks).first()
    assert abs(est.terms - len(exact)) <= 0.05 * len(exact) and est.tokens == total
    top = {r.term: r.est for r in ops.top_terms(toks, 0.01).collect()}
    assert set(top) == {t for t, c in exact.items() if c >= 0.01 * total}
    assert all(abs(top[t] - exact[t]) <= 0.0001 * total for t in top)


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.tokens, plans.TOKENS_SQL),
        (plans.term_frequencies, plans.TERM_FREQUENCIES_SQL),
        (plans.distinct_terms, plans.DISTINCT_TERMS_SQL),
        (plans.total_words, plans.TOTAL_WORD_COUNT_SQL),
    ],
)
def test_matches_duckdb(spark, sf001, duck, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.document_term_matrix, plans.DOCUMENT_TERM_MATRIX_SQL),
        (plans.vectorize_unseen, plans.VECTORIZE_UNSEEN_SQL),
    ],
)
def test_count_vectors_match_duckdb(spark, sf001, duck, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck, sql)


def test_vocabulary_matches_duckdb(spark, sf001, duck):
    vocab, _ = ops.vocabulary(plans.corpus_tokens(spark, sf001))
    assert spark_rows(vocab) == duck_rows(duck, plans.VOCABULARY_SQL)


def _planted_corpus(spark):
    # Two disjoint planted topics: documents draw words from one group only.
    rng = np.random.default_rng(0)
    group_a = [f"alpha{i}" for i in range(8)]
    group_b = [f"beta{i}" for i in range(8)]
    texts = []
    for d in range(60):
        words = group_a if d % 2 == 0 else group_b
        texts.append(" ".join(rng.choice(words, 40)))
    return _docs(spark, texts)
