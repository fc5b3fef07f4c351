"""File sources and sinks: text lines, delimited text, JSON Lines, JDBC.

All readers return lazy DataFrames; nothing is collected.  Options are
chosen so that text survives a round trip unchanged: no trimming, RFC 4180
quoting (a quote inside a quoted value is doubled), nulls as empty fields
and empty texts as ``""``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ranksmith.functions.text import quote_line
from ranksmith.session import saved

# Marker the CSV reader puts in place of a quoted empty value.  Spark's reader
# turns ``""`` into null when the null marker is the empty field, so a
# distinct marker is read and mapped back to ''.
EMPTY_MARK = "\ue000empty\ue000"


def read_text_lines(
    spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """One row per line of every file under ``folder``.

    Returns ``file_path, file_name, line_no, value``.  Lines end only at
    ``\\n``; ``\\r`` stays in the value.  ``line_no`` is the 0-based position
    in the file, computed per file split: each split's lines are numbered in
    place and the sizes of the earlier splits of the same file are added, so
    a large file is never funnelled through one task.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_mid"),
        "value",
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = (
        Window.partitionBy("file_path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(
        "file_path",
        "block_start",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # Written first, so that the planner knows its size and leaves the lines in place when it is small.
    blocks = saved(blocks, "file-blocks")
    return raw.join(blocks, ["file_path", "block_start"]).select(
        "file_path",
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"),
        "value",
    )


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of a file, or of all files below a folder, as ``line_id, source_file, line``.

    ``line_id`` orders lines by the path of their file and then by their place
    in it: the file's ordinal times 2**40 plus the 0-based line number.
    """
    lines = read_text_lines(spark, path, glob)
    # One row per file, numbered by path.
    names = lines.select("file_path").distinct()
    names = names.select("file_path", (F.row_number().over(Window.orderBy("file_path")) - 1).cast("bigint").alias("_file_no"))
    return lines.join(saved(names, "file-numbers"), "file_path").select(
        (F.col("_file_no") * F.lit(1 << 40) + F.col("line_no")).alias("line_id"),
        F.col("file_name").alias("source_file"),
        F.col("value").alias("line"),
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text: RFC 4180 quoting, text kept exactly."""
    (
        df.write.mode(mode)
        .option("lineSep", "\n")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = False,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read delimited text written with RFC 4180 quoting.

    Without a schema every column is text.  An empty field is null and a
    quoted empty value is ''.  Quoted values with line breaks need ``multiline``,
    which makes each file one task.  If it isn't given, a first pass looks for such
    values, and files without any are split over many tasks.
    """
    if multiline is None:
        # A value that goes on in the next line leaves an odd number of quotes behind.
        lines = spark.read.option("lineSep", "\n").text(path)
        multiline = not lines.where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()
    reader = (
        spark.read.option("sep", sep)
        .option("lineSep", "\n")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .option("multiLine", multiline)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(
        *[
            _unmark_empty(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _unmark_empty(col: Column) -> Column:
    return F.when(col == F.lit(EMPTY_MARK), F.lit("")).otherwise(col)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row; null fields are left out."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines; infer one schema over all lines unless one is given.

    Inference is a single pass over the files.  At scale, pass ``schema`` to
    skip it.
    """
    reader = spark.read.option("samplingRatio", 1.0)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def jdbc_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str], quote: str = '"'
) -> tuple[int, int] | None:
    """Minimum and maximum of ``column`` in ``table``, read with one small query.

    ``quote`` quotes the column name as the database expects (ANSI ``"`` by
    default; MySQL without ANSI quotes uses a backtick).
    """
    name = f"{quote}{column}{quote}"
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str],
    push_down_predicate: bool = True,
    quote: str = '"',
) -> DataFrame:
    """Read a whole database table with parallel range reads on a numeric column.

    The bounds only decide the split points: Spark's first and last ranges
    are open-ended and the first also takes nulls, so every row is read
    exactly once.  Turn ``push_down_predicate`` off for databases that cannot
    compare the column types involved (for example Derby CLOB text).
    """
    bounds = jdbc_bounds(spark, url, table, partition_column, properties, quote)
    reader = spark.read.option("pushDownPredicate", push_down_predicate)
    if bounds is None:
        return reader.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return reader.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=properties,
    )


def write_quoted_lines(df: DataFrame, path: str, value_col: str, order_col: str, mode: str = "errorifexists") -> None:
    """Write each value as one double-quoted, escaped line, ordered within each file."""
    (
        df.sortWithinPartitions(order_col)
        .select(quote_line(F.col(value_col)).alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )


def write_lines(df: DataFrame, path: str, value_col: str, mode: str = "errorifexists") -> None:
    """Write one text line per row as it is partitioned and ordered."""
    df.select(F.col(value_col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def iterate_rows(df: DataFrame, prefetch: bool = False) -> Iterator[Row]:
    """Yield the rows of ``df`` one partition at a time.

    Only one partition (two with ``prefetch``) is held by the caller at once,
    unlike ``collect()``.  Partitions can be of any size; ``read_pieces`` bounds
    them and can go on after a stop.
    """
    yield from df.toLocalIterator(prefetchPartitions=prefetch)


def write_pieces(df: DataFrame, folder: str, max_rows: int = 100_000) -> DataFrame:
    """Write ``df`` in files of at most ``max_rows`` rows, to be handed over with ``read_pieces``."""
    df.write.option("maxRecordsPerFile", max_rows).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_pieces(spark: SparkSession, folder: str, after: str | None = None) -> Iterator[tuple[str, list[Row]]]:
    """Hand over written rows piece by piece, each with its name.

    The caller never holds more than one piece.  To go on after a stop, pass the
    name of the last piece that was dealt with as ``after``.
    """
    table = spark.read.parquet(folder)
    for name in sorted(table.inputFiles()):
        if after is None or name > after:
            yield name, spark.read.schema(table.schema).parquet(name).collect()


def records_from_text(
    df: DataFrame,
    text_col: str,
    schema: StructType,
    record_sep: str = ";",
    field_sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn a text column of separated records into typed rows.

    Each text is split into records at ``record_sep`` and each record into
    fields at ``field_sep`` (both literal, with Java's empty-piece rule).
    Field ``i`` fills schema column ``i``; missing fields are null and values
    that do not convert to the column type are null.  ``keep`` columns and the
    record position ``record_no`` are carried along.
    """
    from ranksmith.functions.text import split_literal

    records = df.select(
        *keep,
        F.posexplode(split_literal(F.col(text_col), record_sep)).alias(
            "record_no", "_record"
        ),
    )
    fields = split_literal(F.col("_record"), field_sep)
    return records.select(
        *keep,
        "record_no",
        *[
            F.get(fields, i).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
