"""Dealer parsing, leaderboards and user lookups on hand-built lines, and
against the DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest
from ranksmith.plans import dealers as plans
from tests.helpers import duck_rows, spark_rows

LINE = "{day}::AC1::{email}::{vol}::1::2::3::{rng}"


def _lines(spark, rows):
    data = [(i, f"{t}_all.csv", line) for i, (t, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, source_file string, line string")


def _pos(t, email, vol, rng="1d", extra=""):
    return (t, LINE.format(day="2016-01-01", email=email, vol=vol, rng=rng) + extra)


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.read_positions, plans.POSITIONS_SQL),
        (plans.leaderboards, plans.LEADERBOARDS_SQL),
        (plans.user_positions_by_type, plans.USER_POSITIONS_SQL),
        (plans.dealer_advice, plans.DEALER_ADVICE_SQL),
        (plans.top_dealers, plans.TOP_DEALERS_SQL),
        (plans.user_position, plans.USER_POSITION_SQL),
        (plans.filter_range, plans.FILTER_RANGE_SQL),
        (plans.filter_user, plans.FILTER_USER_SQL),
        (plans.dealer_keys, plans.DEALER_KEY_SQL),
        (plans.first_line, plans.FIRST_ROW_SQL),
        (plans.positions_json, plans.POSITIONS_JSON_SQL),
        (plans.leaderboards_json, plans.LEADERBOARDS_JSON_SQL),
    ],
)
def test_matches_duckdb(spark, sf001, duck, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck, sql)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_and_limit(spark, sf001):
    board = plans.leaderboards(spark, sf001)
    board.collect()
    plan = board._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    top = plans.top_dealers(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(top)
    for df in (board, top, plans.dealer_advice(spark, sf001)):
        text = _plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
