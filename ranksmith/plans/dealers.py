"""Dealer jobs over ``dealer_lines`` (raw ``::`` lines, one source file per type)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.operators import dealers, relational
from ranksmith.session import load_table, saved, scratch_path
from ranksmith.sources.parsed import Parsed
from ranksmith.sources.positions import FILE_SUFFIX, POSITION_COLUMNS, parse_positions, read_position_files

DEFAULT_USER = "desk.alpha@hub.example.net"
DEFAULT_TYPE = "4conscn"

# DuckDB: positions parsed from raw lines (Java split rule: trailing empty
# pieces dropped, an empty line is one empty piece).
POSITIONS_SQL = r"""
WITH raw AS (
  SELECT line_id, source_file, line, string_split(line, '::') AS p FROM dealer_lines
), pieces AS (
  SELECT line_id, source_file,
         CASE WHEN line = '' THEN [''] ELSE
           list_slice(p, 1, len(p) - coalesce(nullif(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true), 0) - 1, len(p)))
         END AS f
  FROM raw
)
SELECT line_id,
       regexp_replace(source_file, '_all\.csv$', '') AS asset_type,
       f[3] AS email,
       TRY_CAST(f[4] AS INTEGER) AS volume,
       f[5] AS qty_in, f[6] AS qty_out, f[7] AS net_in, f[8] AS "range"
FROM pieces
WHERE len(f) >= 8 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
"""

# DuckDB: per-type top 10 one-day positions, leader rule, one row per dealer.
LEADERBOARDS_SQL = f"""
WITH positions AS ({POSITIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_type ORDER BY volume DESC, line_id) AS rank
  FROM positions WHERE "range" = '1d'
), top AS (SELECT * FROM ranked WHERE rank <= 10),
led AS (
  SELECT * FROM top WHERE asset_type NOT IN (SELECT asset_type FROM top WHERE rank = 1 AND email = '')
), last AS (
  SELECT *, row_number() OVER (PARTITION BY asset_type, email ORDER BY rank DESC) AS k FROM led
)
SELECT asset_type, CAST(rank AS INTEGER) AS rank, email, volume, qty_in, qty_out, net_in, "range", line_id
FROM last WHERE k = 1
"""

# DuckDB: the default user's first one-day position per type.
USER_POSITIONS_SQL = f"""
WITH positions AS ({POSITIONS_SQL}),
mine AS (
  SELECT *, row_number() OVER (PARTITION BY asset_type ORDER BY line_id) AS k
  FROM positions WHERE "range" = '1d' AND email = '{DEFAULT_USER}'
)
SELECT asset_type, email, volume, qty_in, qty_out, net_in, "range", line_id FROM mine WHERE k = 1
"""

# DuckDB: leaderboards and the default user's positions as one table.
DEALER_ADVICE_SQL = f"""
SELECT 'leader' AS section, asset_type, rank, email, volume, qty_in, qty_out, net_in, "range", line_id
FROM ({LEADERBOARDS_SQL})
UNION ALL
SELECT 'user' AS section, asset_type, CAST(NULL AS INTEGER) AS rank, email, volume, qty_in, qty_out, net_in, "range", line_id
FROM ({USER_POSITIONS_SQL})
"""

# DuckDB: the default type's ten largest one-day positions, dealers not merged.
TOP_DEALERS_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY volume DESC, line_id) AS INTEGER) AS rank,
       email, volume, qty_in, qty_out, net_in, "range", line_id
FROM positions WHERE asset_type = '{DEFAULT_TYPE}' AND "range" = '1d'
ORDER BY volume DESC, line_id LIMIT 10
"""

# DuckDB: the default user's first one-day position in the default type.
USER_POSITION_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT email, volume, qty_in, qty_out, net_in, "range", line_id
FROM positions WHERE asset_type = '{DEFAULT_TYPE}' AND "range" = '1d' AND email = '{DEFAULT_USER}'
ORDER BY line_id LIMIT 1
"""

# DuckDB: one-day positions.
FILTER_RANGE_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT * FROM positions WHERE "range" = '1d'
"""

# DuckDB: the default user's one-day positions.
FILTER_USER_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT * FROM positions WHERE "range" = '1d' AND email = '{DEFAULT_USER}'
"""

# DuckDB: type and email joined without separator.
DEALER_KEY_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT line_id, asset_type || email AS dealer_key FROM positions
"""

# DuckDB: the raw line with the lowest line_id.
FIRST_ROW_SQL = """
SELECT line_id, source_file, line FROM dealer_lines ORDER BY line_id LIMIT 1
"""


# DuckDB: every dealer's first one-day position per type, as a list.
ADVICE_MAILING_SQL = f"""
WITH positions AS ({POSITIONS_SQL}),
o AS (
  SELECT *, row_number() OVER (PARTITION BY email, asset_type ORDER BY line_id) AS k
  FROM positions WHERE "range" = '1d' AND email <> ''
)
SELECT email, list((asset_type, volume, qty_in, qty_out, net_in, line_id) ORDER BY asset_type) AS own
FROM o WHERE k = 1 GROUP BY email
"""

# DuckDB: the ten largest dealers of each type and trade day, with their rank on the type's previous day.
RANK_CHANGES_SQL = f"""
WITH positions AS ({POSITIONS_SQL}),
days AS (
  SELECT line_id, TRY_CAST(d AS DATE) AS trade_day
  FROM (SELECT line_id, string_split(line, '::')[1] AS d FROM dealer_lines) WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), v AS (
  SELECT asset_type, trade_day, email, CAST(sum(volume) AS BIGINT) AS volume
  FROM positions JOIN days USING (line_id)
  WHERE "range" = '1d' AND email <> '' AND trade_day IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asset_type, trade_day ORDER BY volume DESC, email COLLATE "C") AS INTEGER) AS rank,
         dense_rank() OVER (PARTITION BY asset_type ORDER BY trade_day) AS day_no
  FROM v
)
SELECT r.asset_type, r.trade_day, r.rank, r.email, r.volume, p.rank AS previous_rank, p.rank - r.rank AS change
FROM r LEFT JOIN r p ON p.asset_type = r.asset_type AND p.email = r.email AND p.day_no = r.day_no - 1
WHERE r.rank <= 10
"""


def positions(spark: SparkSession, tables_dir: str, asset_type: str | None = None, positions_folder: str | None = None) -> Parsed:
    """Parsed positions of ``dealer_lines``, or of a folder of raw type files, of one asset type or all.

    Lines of other types are left out by their file before they are parsed.
    """
    lines = load_table(spark, tables_dir, "dealer_lines") if positions_folder is None else read_position_files(spark, positions_folder)
    if asset_type is not None:
        lines = lines.where(F.col("source_file").isin(asset_type, asset_type + FILE_SUFFIX))
    return parse_positions(lines)


def read_positions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed positions, parsed once into ``output`` (``outcome=parsed`` and the
    quarantine ``outcome=rejected``, with line_id and reason)."""
    parsed = positions(spark, tables_dir).write_split(output or scratch_path(spark, "positions"))
    return parsed.rows.select(*POSITION_COLUMNS)


def read_positions_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``read_positions`` writing to a fresh scratch folder."""
    return read_positions(spark, tables_dir)


def leaderboards(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per-type top-``n`` one-day positions with the leader and per-dealer rules."""
    return dealers.leaderboards(positions(spark, tables_dir).rows, n)


def user_positions_by_type(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """The user's first one-day position in each type."""
    return dealers.user_positions_by_type(positions(spark, tables_dir).rows, user)


def dealer_advice(
    spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER, n: int = 10, output: str | None = None
) -> DataFrame:
    """Leaderboards plus the user's own positions.

    The lines are parsed once into ``output`` (rows and quarantine); both
    sections read the written positions.
    """
    parsed = positions(spark, tables_dir).write_split(output or scratch_path(spark, "positions"))
    return dealers.dealer_advice(parsed.rows, user, n)


def advice_mailing(
    spark: SparkSession, tables_dir: str, n: int = 10, positions_folder: str | None = None, output: str | None = None
) -> DataFrame:
    """Every dealer's own one-day positions, ready to be sent with the leaderboards that all receive.

    ``output`` gets the dealers' rows (``dealers``), the leaderboards
    (``leaderboards``) and the parsed and rejected lines (``positions``).
    """
    target = output or scratch_path(spark, "advice-mailing")
    rows = positions(spark, tables_dir, positions_folder=positions_folder).write_split(f"{target}/positions").rows
    saved(dealers.leaderboards(rows, n), "leaderboards", f"{target}/leaderboards")
    return saved(dealers.own_positions(rows), "dealers", f"{target}/dealers")


def rank_changes(spark: SparkSession, tables_dir: str, n: int = 10, positions_folder: str | None = None) -> DataFrame:
    """The ``n`` largest dealers of each asset type and trade day, and how far each moved since the day before."""
    lines = load_table(spark, tables_dir, "dealer_lines") if positions_folder is None else read_position_files(spark, positions_folder)
    return dealers.rank_changes(parse_positions(lines, keep_day=True).rows, n)


def top_dealers(spark: SparkSession, tables_dir: str, asset_type: str = DEFAULT_TYPE, n: int = 10) -> DataFrame:
    """The ``n`` largest one-day positions of one type."""
    return dealers.top_dealers(positions(spark, tables_dir, asset_type).rows, asset_type, n)


def user_position(spark: SparkSession, tables_dir: str, asset_type: str = DEFAULT_TYPE, user: str = DEFAULT_USER) -> DataFrame:
    """The user's first one-day position in one type."""
    return dealers.user_position(positions(spark, tables_dir, asset_type).rows, asset_type, user)


def filter_range(spark: SparkSession, tables_dir: str, label: str = "1d") -> DataFrame:
    """Positions with range ``label``."""
    return dealers.filter_range(positions(spark, tables_dir).rows, label)


def filter_user(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER, label: str = "1d") -> DataFrame:
    """Positions with range ``label`` and email ``user``."""
    return dealers.filter_user(positions(spark, tables_dir).rows, user, label)


def dealer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, dealer_key`` for every position."""
    return positions(spark, tables_dir).rows.select("line_id", dealers.dealer_key().alias("dealer_key"))


def positions_json(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Positions as JSON objects; written as JSON Lines to ``output`` (or a scratch folder)."""
    out = positions(spark, tables_dir).rows.select("line_id", dealers.position_json().alias("json"))
    target = output or scratch_path(spark, "positions-json")
    out.select(F.col("json").alias("value")).write.text(target)
    return out


def leaderboards_json(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Leaderboard rows with each position serialised as a JSON object."""
    board = dealers.leaderboards(positions(spark, tables_dir).rows, n)
    return board.select("asset_type", "email", "rank", dealers.position_json().alias("json"))


def volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of one-day volume per type."""
    return dealers.volume_quantiles(positions(spark, tables_dir).rows)


def first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line with the lowest ``line_id`` (a bounded top-1, no full sort)."""
    return relational.first_row(load_table(spark, tables_dir, "dealer_lines"), "line_id")

# DuckDB: every position as a JSON object.
POSITIONS_JSON_SQL = f"""
WITH positions AS ({POSITIONS_SQL})
SELECT line_id, json_object('email', email, 'volume', volume, 'in', qty_in, 'out', qty_out, 'net_in', net_in, 'range', "range")::VARCHAR AS json
FROM positions
"""

# DuckDB: leaderboard rows with their positions as JSON objects.
LEADERBOARDS_JSON_SQL = f"""
SELECT asset_type, email, rank,
       json_object('email', email, 'volume', volume, 'in', qty_in, 'out', qty_out, 'net_in', net_in, 'range', "range")::VARCHAR AS json
FROM ({LEADERBOARDS_SQL})
"""
