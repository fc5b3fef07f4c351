"""Ratings parsing, the grid, order-based numbering and splits."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from ranksmith.operators.ordering import with_row_index
from ranksmith.plans import ratings as plans
from ranksmith.sources.ratings import parse_ratings
from tests.helpers import duck_rows, spark_rows


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_parse_rules(spark):
    lines = [
        "1\t10\t4\t1451606400",
        "1 11 3 1451606400",
        "2\t\t10\t5\t1",
        "2\t10\t5\t1\t",
        "3\t10\t4",
        "3\t10\t4\t1\t9",
        "u3\t10\t4\t1",
        "3\t10\tfive\t1",
        "3\t10\t3.5\t1",
        "3\t10\t0\t1",
        "",
        "007\t10\t2\t1",
    ]
    parsed = parse_ratings(_lines(spark, lines))
    ok = {r.line_id: (r.user_id, r.item_id, r.rating) for r in parsed.rows.collect()}
    assert ok == {0: (1, 10, 4.0), 1: (1, 11, 3.0), 3: (2, 10, 5.0), 8: (3, 10, 3.5), 9: (3, 10, 0.0), 11: (7, 10, 2.0)}
    reasons = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert reasons == {2: "wrong field count", 4: "wrong field count", 5: "wrong field count", 6: "bad user", 7: "bad rating", 10: "wrong field count"}
    first = parsed.rows.where("line_id = 0").select(F.unix_timestamp("rated_at")).first()[0]
    assert first == 1451606400


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_row_index_is_gap_free_under_any_partitioning(spark, buckets):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1000).alias("line_id")).repartition(5)
    indexed, n = with_row_index(df, ["line_id"], "idx", num_buckets=buckets)
    rows = sorted((r.line_id, r.idx) for r in indexed.collect())
    assert n == 500
    assert [idx for _, idx in rows] == list(range(500))


def _ratings(spark, triples):
    data = [(i, u, it, 3.0, f"{u}\t{it}\t3\t1") for i, (u, it) in enumerate(triples)]
    return spark.createDataFrame(data, "line_id bigint, user_id int, item_id int, rating double, line string")


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.read_ratings, plans.READ_RATINGS_SQL),
        (plans.distinct_ids, plans.DISTINCT_VALUES_SQL),
        (plans.pair_counts, plans.COUNT_BY_KEY_SQL),
        (plans.grid, plans.GRID_SQL),
        (plans.unrated, plans.UNRATED_PAIRS_SQL),
        (plans.row_index, plans.ROW_INDEX_SQL),
        (plans.folds, plans.KFOLD_SQL),
        (plans.holdout, plans.PER_USER_HOLDOUT_SQL),
        (plans.sorted_export, plans.SORTED_EXPORT_SQL),
        (plans.kfold_files, plans.KFOLD_FILES_SQL),
        (plans.holdout_files, plans.HOLDOUT_FILES_SQL),
    ],
)
def test_matches_duckdb(spark, sf001, duck, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck, sql)


def test_approx_distinct_within_five_percent(spark, sf001, duck):
    got = {r.kind: (r.n, r.ratings) for r in plans.approx_distinct_ids(spark, sf001).collect()}
    exact = dict(duck.sql(plans.DISTINCT_VALUES_SQL.replace("SELECT DISTINCT", "SELECT DISTINCT")).df().groupby("kind").size())
    total = duck.sql(f"SELECT count(*) FROM ({plans.RATINGS_SQL})").fetchall()[0][0]
    for kind in ("user", "item"):
        assert abs(got[kind][0] - exact[kind]) <= 0.05 * exact[kind]
        assert got[kind][1] == total


def test_iterate_rows_delivers_every_row(spark, sf001):
    from ranksmith.sources.files import iterate_rows

    df = plans.rating_lines(spark, sf001).repartition(5)
    seen = [r.line_id for r in iterate_rows(df)]
    assert sorted(seen) == sorted(r.line_id for r in df.collect())


def test_pieces_are_bounded_and_resume(spark, scratch):
    from ranksmith.sources import files

    df = spark.range(1000).withColumnRenamed("id", "line_id").repartition(3)
    folder = scratch("pieces")
    files.write_pieces(df, folder, max_rows=60)
    pieces = files.read_pieces(spark, folder)
    seen, last = [], None
    for _ in range(5):
        last, rows = next(pieces)
        seen.append(rows)
    seen += [rows for _, rows in files.read_pieces(spark, folder, after=last)]
    assert max(map(len, seen)) <= 60
    assert sorted(row.line_id for rows in seen for row in rows) == list(range(1000))


def test_kfold_files_sort_the_ratings_once(spark, sf001, scratch):
    rows = plans.kfold_files(spark, sf001, output := scratch("kfold"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # Ratings are copied to their five files after the last exchange.
    assert "RepartitionByExpression" not in plan[: plan.index("Generate")]
    assert sorted(os.listdir(output))[-10:] == [f"u{i}.{part}" for i in range(1, 6) for part in ("base", "test")]
    for name in ("u2.base", "u2.test"):
        lines = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(output, name, "part-*")))).splitlines()
        assert lines == [r.line for r in rows.where(f"file = '{name}'").orderBy("pos").collect()]
