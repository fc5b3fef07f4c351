"""Column expressions shared by the jobs.

Everything here builds ``pyspark.sql.Column`` objects from built-in Spark SQL
functions, so the logic runs inside whole-stage code generation on the
executors and never round-trips rows through Python.
"""

from ranksmith.functions.text import (
    decimal_number,
    lenient_int,
    literal_regex,
    quote_line,
    split_literal,
    split_pieces,
    strict_int,
    strict_long,
    tokenize,
    trim_space,
    xml_escape,
)

__all__ = [
    "decimal_number",
    "lenient_int",
    "literal_regex",
    "quote_line",
    "split_literal",
    "split_pieces",
    "strict_int",
    "strict_long",
    "tokenize",
    "trim_space",
    "xml_escape",
]
