"""Splitting, strict and lenient number parsing, tokenising and escaping.

Patterns are Java regular expressions (Spark evaluates them on the JVM).
Anchors use ``\\A`` and ``\\z`` because ``$`` also matches before a final
line break, which would let ``"12\\n"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed ASCII integer, nothing around it.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal number with optional fraction and exponent; NaN and infinities
# do not match, so they are rejected.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Sign, digits, and an optional fraction: the shape a lenient integer
# retype accepts after trimming.
LENIENT_INT_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
# A token is a run of Han characters, or a run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_RUN_PATTERN = r"\A\p{IsHan}{2,}\z"


def literal_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_pieces(col: Column, sep_regex: str, literal_sep: str | None = None) -> Column:
    """Split ``col`` at every match of ``sep_regex`` like Java's ``String.split``.

    Leading and inner empty pieces are kept and trailing empty pieces are
    dropped; an empty string gives one empty piece and a string made only of
    separators gives none.  Spark's own ``split`` keeps trailing empties, so
    when the text ends with a separator they are cut off with array
    functions; other rows take the plain split.  Pass ``literal_sep`` when
    the separator is a fixed string, so the end test is a cheap suffix check.
    """
    parts = F.split(col, sep_regex, -1)
    if literal_sep is not None:
        ends_with_sep = col.endswith(F.lit(literal_sep))
    else:
        ends_with_sep = col.rlike("(?:" + sep_regex + ")\\z")
    first_filled_from_end = F.array_position(
        F.transform(F.reverse(parts), lambda piece: piece != F.lit("")), True
    )
    keep = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - first_filled_from_end + 1
    )
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(~ends_with_sep, parts)
        .otherwise(F.slice(parts, F.lit(1), keep))
    )


def split_literal(col: Column, sep: str) -> Column:
    """``split_pieces`` at a fixed separator string."""
    return split_pieces(col, literal_regex(sep), sep)


def strict_int(col: Column) -> Column:
    """Signed ASCII digits that fit a 32-bit int, else null."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """Signed ASCII digits that fit a 64-bit int, else null."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("bigint"))


def decimal_number(col: Column) -> Column:
    """A decimal number (optional exponent) as double; null if it is none or too large for a finite one."""
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")


def lenient_int(col: Column) -> Column:
    """Lenient text-to-int retype.

    White space around the value is ignored; an optional sign, digits and an
    optional fraction give the whole-number part (truncated toward zero) if it
    fits a 32-bit int.  Anything else, including exponents, gives null.
    """
    trimmed = trim_space(col)
    whole = F.regexp_extract(trimmed, r"\A([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(LENIENT_INT_PATTERN), whole.try_cast("int"))


def tokenize(col: Column) -> Column:
    """Lower-cased tokens of mixed Latin and Han text, in reading order.

    Runs of Han characters and runs of other letters or digits are tokens;
    everything else separates.  A Han run of two or more characters becomes
    its overlapping two-character pieces; a lone Han character stays whole.
    Null or blank text gives an empty array.
    """
    runs = F.regexp_extract_all(
        F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    pieces = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(HAN_RUN_PATTERN),
            F.transform(
                F.sequence(F.lit(1), F.length(run) - 1),
                lambda i: F.substring(run, i, F.lit(2)),
            ),
        ).otherwise(F.array(run)),
    )
    return F.flatten(pieces)


def quote_line(col: Column) -> Column:
    """Wrap text in double quotes, escaping quotes, backslashes and ``\\n``."""
    escaped = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def xml_escape(col: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` as XML entities."""
    escaped = F.replace(col, F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    escaped = F.replace(escaped, F.lit(">"), F.lit("&gt;"))
    return F.replace(escaped, F.lit('"'), F.lit("&quot;"))
