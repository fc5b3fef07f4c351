"""Raw files turned into tables, and dealer reports from them."""

from __future__ import annotations

import os
import shutil

import pytest

from ranksmith import cli
from ranksmith.operators import dealers as ops
from ranksmith.plans import dealers, text
from tests.helpers import duck_rows, spark_rows


@pytest.fixture(scope="module")
def type_files(duck, scratch):
    """The dealer lines as one raw file per asset type."""
    folder = scratch("types")
    for (name,) in duck.sql("SELECT DISTINCT source_file FROM dealer_lines").fetchall():
        os.makedirs(folder, exist_ok=True)
        rows = duck.sql(f"SELECT line FROM dealer_lines WHERE source_file = '{name}' ORDER BY line_id").fetchall()
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.writelines(line + "\n" for (line,) in rows)
    return folder


def test_mailing_from_raw_files(spark, sf001, duck, type_files, scratch):
    output, result = scratch("mailing"), scratch("result")
    arguments = ["dealer_advice_mailing", sf001, result, "--param", "n=4", "--param", f"positions_folder={type_files}", "--param", f"output={output}"]
    cli.main(arguments)
    strip = lambda rows: sorted((r.email, [tuple(p)[:5] for p in r.own]) for r in rows.collect())
    assert strip(spark.read.parquet(result)) == strip(dealers.advice_mailing(spark, sf001))
    board = spark.read.parquet(f"{output}/leaderboards").drop("line_id")
    assert spark_rows(board) == spark_rows(dealers.leaderboards(spark, sf001, 4).drop("line_id"))
    assert spark.read.parquet(f"{output}/positions").where("outcome = 'rejected'").count() > 0


def test_reports_match_sql(spark, sf001, duck):
    assert spark_rows(dealers.advice_mailing(spark, sf001)) == duck_rows(duck, dealers.ADVICE_MAILING_SQL)
    assert spark_rows(dealers.rank_changes(spark, sf001)) == duck_rows(duck, dealers.RANK_CHANGES_SQL)
    assert spark_rows(text.document_keywords(spark, sf001)) == duck_rows(duck, text.DOCUMENT_KEYWORDS_SQL)


def test_own_positions_agree_with_a_single_dealers(spark, sf001):
    rows = dealers.positions(spark, sf001).rows
    own = {r.email: r.own for r in ops.own_positions(rows).collect()}
    for email in [dealers.DEFAULT_USER, *sorted(own)[:3]]:
        single = {r.asset_type: (r.volume, r.line_id) for r in ops.user_positions_by_type(rows, email).collect()}
        assert {p.asset_type: (p.volume, p.line_id) for p in own[email]} == single


def test_type_filter_reaches_the_scan(spark, sf001):
    for job in (dealers.top_dealers, dealers.user_position):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [In(source_file, [4conscn,4conscn_all.csv])]" in plan
