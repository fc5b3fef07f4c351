"""Ratings jobs over ``rating_lines``: parsing, ids, the grid and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.operators import ratings as ops
from ranksmith.session import load_table, scratch_path
from ranksmith.sources.files import read_numbered_lines, write_pieces
from ranksmith.sources.parsed import Parsed
from ranksmith.sources.ratings import RATING_COLUMNS, parse_ratings

# DuckDB: ratings parsed from raw lines (single space or tab separators,
# trailing empty pieces dropped, exactly four pieces).
RATINGS_SQL = r"""
WITH raw AS (
  SELECT line_id, line, string_split_regex(line, '[ \t]') AS p FROM rating_lines
), pieces AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN [''] ELSE
           list_slice(p, 1, len(p) - coalesce(nullif(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true), 0) - 1, len(p)))
         END AS f
  FROM raw
)
SELECT line_id,
       TRY_CAST(f[1] AS INTEGER) AS user_id,
       TRY_CAST(f[2] AS INTEGER) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating,
       make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000000) AS rated_at,
       line
FROM pieces
WHERE len(f) = 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

# DuckDB: the raw ratings lines.
RATING_LINES_SQL = """
SELECT line_id, line FROM rating_lines
"""

# DuckDB: parsed ratings without the line text.
READ_RATINGS_SQL = f"""
SELECT line_id, user_id, item_id, rating, rated_at FROM ({RATINGS_SQL})
"""

# DuckDB: distinct users and items.
DISTINCT_VALUES_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT DISTINCT 'user' AS kind, user_id AS id FROM r
UNION ALL
SELECT DISTINCT 'item' AS kind, item_id AS id FROM r
"""

# DuckDB: ratings per (user, item).
COUNT_BY_KEY_SQL = f"""
SELECT user_id, item_id, count(*) AS n FROM ({RATINGS_SQL}) GROUP BY user_id, item_id
"""

# DuckDB: every distinct user with every distinct item.
GRID_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT u.user_id, i.item_id
FROM (SELECT DISTINCT user_id FROM r) u CROSS JOIN (SELECT DISTINCT item_id FROM r) i
"""

# DuckDB: grid pairs without a rating.
UNRATED_PAIRS_SQL = f"""
WITH r AS ({RATINGS_SQL}), g AS ({GRID_SQL})
SELECT user_id, item_id FROM g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = g.user_id AND r.item_id = g.item_id)
"""

# DuckDB: gap-free index in line order.
ROW_INDEX_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS idx FROM ({RATINGS_SQL})
"""

# DuckDB: five contiguous folds in line order.
KFOLD_SQL = f"""
WITH i AS (SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS idx, count(*) OVER () AS n FROM ({RATINGS_SQL}))
SELECT line_id, CAST(floor(idx * 5 / n) + 1 AS INTEGER) AS fold FROM i
"""


def _holdout_sql(start: int, stop: int, max_test: int) -> str:
    return f"""
WITH r AS ({RATINGS_SQL}),
o AS (SELECT line_id, row_number() OVER (PARTITION BY user_id ORDER BY line_id) AS ord FROM r),
c AS (SELECT line_id, row_number() OVER (ORDER BY line_id) AS k FROM o WHERE ord BETWEEN {start} AND {stop})
SELECT r.line_id, r.user_id, r.item_id, r.rating, r.rated_at,
       CASE WHEN c.k IS NOT NULL AND ({max_test} <= 0 OR c.k <= {max_test}) THEN 'test' ELSE 'base' END AS split
FROM r LEFT JOIN c USING (line_id)
"""


HOLDOUT_START, HOLDOUT_STOP, HOLDOUT_MAX_TEST = 1, 10, 100_000
# DuckDB: each user's 1st to 10th ratings as test, at most 100000 in all.
PER_USER_HOLDOUT_SQL = _holdout_sql(HOLDOUT_START, HOLDOUT_STOP, HOLDOUT_MAX_TEST)

# DuckDB: all ratings in export order with their position.
SORTED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id, item_id, line) - 1 AS pos, user_id, item_id, line
FROM ({RATINGS_SQL})
"""

# DuckDB: the rows of u1.base .. u5.test with positions per file.
KFOLD_FILES_SQL = f"""
WITH r AS ({RATINGS_SQL}),
i AS (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS idx, count(*) OVER () AS n FROM r),
f AS (SELECT *, CAST(floor(idx * 5 / n) + 1 AS INTEGER) AS fold FROM i),
x AS (
  SELECT 'u' || k || CASE WHEN k = fold THEN '.test' ELSE '.base' END AS file, user_id, item_id, line
  FROM f CROSS JOIN range(1, 6) t(k)
)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY user_id, item_id, line) - 1 AS pos, user_id, item_id, line
FROM x
"""

# DuckDB: the rows of ua/ub base and test files with positions per file.
HOLDOUT_FILES_SQL = f"""
WITH r AS ({RATINGS_SQL}),
a AS (SELECT 'ua.' || split AS file, line_id FROM ({_holdout_sql(1, 10, 100_000)})),
b AS (SELECT 'ub.' || split AS file, line_id FROM ({_holdout_sql(11, 20, 100_000)})),
x AS (SELECT file, user_id, item_id, line FROM (SELECT * FROM a UNION ALL SELECT * FROM b) JOIN r USING (line_id))
SELECT file, row_number() OVER (PARTITION BY file ORDER BY user_id, item_id, line) - 1 AS pos, user_id, item_id, line
FROM x
"""


def parsed_ratings(spark: SparkSession, tables_dir: str, keep_line: bool = False, ratings_file: str | None = None) -> Parsed:
    """Parsed ``rating_lines`` with its quarantine; or a ratings file, or folder of them, in place of the table."""
    lines = load_table(spark, tables_dir, "rating_lines") if ratings_file is None else read_numbered_lines(spark, ratings_file)
    return parse_ratings(lines, keep_line=keep_line)


def ratings(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    """Valid ratings."""
    return parsed_ratings(spark, tables_dir, keep_line).rows


def read_ratings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Valid ratings, parsed once into ``output`` together with the quarantine
    (``outcome=rejected``: line_id, line, reason).  The number of lines of each
    outcome goes to ``<output>-counts``."""
    path = output or scratch_path(spark, "ratings")
    parsed = parsed_ratings(spark, tables_dir).write_split(path)
    parsed.counts().write.parquet(f"{path}-counts")
    return parsed.rows.select(*RATING_COLUMNS)


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of parsed lines and of each reject reason."""
    return parsed_ratings(spark, tables_dir).counts()


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and items."""
    return ops.distinct_values(ratings(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per (user, item)."""
    return ops.count_by_key(ratings(spark, tables_dir))


def grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user with every distinct item."""
    return ops.user_item_grid(ratings(spark, tables_dir))


def unrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid pairs with no rating."""
    return ops.unrated_pairs(ratings(spark, tables_dir))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, idx``: gap-free index in line order."""
    indexed, _ = ops.row_index(ratings(spark, tables_dir).select("line_id"))
    return indexed


def folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``line_id, fold`` for ``k`` contiguous folds."""
    return ops.kfold(ratings(spark, tables_dir).select("line_id"), k)


def holdout(
    spark: SparkSession,
    tables_dir: str,
    start: int = HOLDOUT_START,
    stop: int = HOLDOUT_STOP,
    max_test: int = HOLDOUT_MAX_TEST,
) -> DataFrame:
    """Ratings marked 'test' (a user's start-th..stop-th) or 'base'."""
    return ops.per_user_holdout(ratings(spark, tables_dir), start, stop, max_test)


def sorted_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All ratings written as sorted lines; returns ``pos, user_id, item_id, line``."""
    rows, _ = ops.sorted_export(ratings(spark, tables_dir, keep_line=True))
    target = output or scratch_path(spark, "sorted-ratings")
    rows.sortWithinPartitions("pos").select(F.col("line").alias("value")).write.option("lineSep", "\n").text(target)
    return rows


def kfold_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The five cross-validation files, written sorted; returns their rows."""
    rows = ops.kfold_files(ratings(spark, tables_dir, keep_line=True), 5)
    ops.write_split_files(rows, output or scratch_path(spark, "kfold-files"))
    return rows


def holdout_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The ua/ub holdout files, written sorted; returns their rows."""
    rows = ops.holdout_files(ratings(spark, tables_dir, keep_line=True))
    ops.write_split_files(rows, output or scratch_path(spark, "holdout-files"))
    return rows


def rating_lines(spark: SparkSession, tables_dir: str, output: str | None = None, max_rows: int = 100_000) -> DataFrame:
    """The raw ``rating_lines``, laid out in ``output`` for a caller that takes them piece by piece (``files.read_pieces``)."""
    return write_pieces(load_table(spark, tables_dir, "rating_lines"), output or scratch_path(spark, "rating-pieces"), max_rows)


def approx_distinct_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items, and the exact rating count."""
    agg = ratings(spark, tables_dir).agg(
        F.approx_count_distinct("user_id", rsd).alias("u"),
        F.approx_count_distinct("item_id", rsd).alias("i"),
        F.count(F.lit(1)).alias("ratings"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("user").alias("kind"), F.col("u").alias("n")),
                F.struct(F.lit("item").alias("kind"), F.col("i").alias("n")),
            )
        ).alias("_k"),
        "ratings",
    ).select("_k.kind", F.col("_k.n").cast("bigint").alias("n"), F.col("ratings").cast("bigint").alias("ratings"))
