"""Ratings files: ``user item rating unix_seconds`` per line.

Fields are separated by single white-space characters (space or tab).
Adjacent separators make an empty field, so a doubled tab fails the arity
check, while trailing separators are dropped (Java ``split`` rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranksmith.functions.text import decimal_number, split_pieces, strict_int, strict_long
from ranksmith.sources.parsed import Parsed, split_labelled

RATING_COLUMNS = ["line_id", "user_id", "item_id", "rating", "rated_at"]
FIELD_SEPARATOR = r"[ \t]"
# Largest magnitude of Unix seconds that converts to a microsecond timestamp.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def parse_ratings(lines: DataFrame, sep_regex: str = FIELD_SEPARATOR, keep_line: bool = False) -> Parsed:
    """Parse ``(line_id, line)`` rows into typed ratings plus a quarantine.

    Seconds that no timestamp can hold leave ``rated_at`` null.
    Ratings outside 1..5 are kept; repeated lines and re-rated pairs are
    kept as separate observations.  ``keep_line`` adds the original text as
    ``line`` (needed to export splits).
    """
    split = lines.select("line_id", "line", split_pieces(F.col("line"), sep_regex).alias("_p"))
    pieces = F.col("_p")
    user = strict_int(F.get(pieces, 0))
    item = strict_int(F.get(pieces, 1))
    rating = decimal_number(F.get(pieces, 2))
    seconds = strict_long(F.get(pieces, 3))
    has_timestamp = seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS)
    labelled = split.select(
        "line_id",
        "line",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        F.when(has_timestamp, F.timestamp_seconds(seconds)).alias("rated_at"),
        F.when(F.coalesce(F.size(pieces), F.lit(0)) != 4, F.lit("wrong field count"))
        .when(user.isNull(), F.lit("bad user"))
        .when(item.isNull(), F.lit("bad item"))
        .when(rating.isNull(), F.lit("bad rating"))
        .when(seconds.isNull(), F.lit("bad timestamp"))
        .alias("_reason"),
    )
    row_cols = RATING_COLUMNS + (["line"] if keep_line else [])
    return split_labelled(labelled, "_reason", row_cols, ["line_id", "line"])
