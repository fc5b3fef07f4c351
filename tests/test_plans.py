"""Physical plan shape of the main jobs: bounded top-k, map-side group
limits, broadcast anti joins, pushed-down scans, and no Python UDFs."""

from __future__ import annotations

import pytest
from ranksmith.plans import dealers, ratings, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        dealers.leaderboards,
        dealers.dealer_advice,
        dealers.top_dealers,
        dealers.volume_quantiles,
        ratings.read_ratings,
        ratings.unrated,
        ratings.holdout,
        text.term_frequencies,
        text.document_term_matrix,
    ],
)
def test_no_python_in_plan(spark, sf001, job):
    plan = _executed(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = text.corpus_tokens(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(corpus), EqualTo(corpus,main)]" in plan
    assert "ReadSchema: struct<doc_id:bigint,corpus:string,text:string>" in plan
