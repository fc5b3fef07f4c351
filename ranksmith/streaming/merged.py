"""Streams whose result does not depend on how the input is cut into batches.

Each micro-batch leaves a partial result in a folder of its own, and partial
results can be merged in any order: counts add up, and the latest of several
latest ratings is the latest of all.  There is no state to expire, so input
counts however late it arrives.  A batch that runs again after a stop replaces
its folder.  From time to time all partial results are merged into one, so that
readers open few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ranksmith.functions.text import split_literal
from ranksmith.sources.parsed import Parsed
from ranksmith.sources.ratings import parse_ratings

Merge = Callable[[DataFrame], DataFrame]


def arriving_rows(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d")
    return reader.parquet(folder)


def read_merged(spark: SparkSession, output: str, merge: Merge, before: int | None = None) -> DataFrame:
    """The result so far, which other jobs can read between batches.

    Merged results from batch ``before`` on are passed over, for a batch that runs
    again and is about to replace its own.
    """
    parts = spark.read.option("basePath", output).parquet(f"{output}/kind=*")
    older = F.col("number") < before if before is not None else F.lit(True)
    last = parts.where((F.col("kind") == "merged") & older).agg(F.max("number")).first()[0]
    news = parts.where((F.col("kind") == "batch") & (F.col("number") > (-1 if last is None else last)))
    if last is not None:
        news = news.unionByName(parts.where((F.col("kind") == "merged") & (F.col("number") == last)))
    return merge(news.drop("kind", "number"))


def start_merging(
    rows: DataFrame,
    split: Callable[[DataFrame], Parsed],
    merge: Merge,
    output: str,
    checkpoint: str,
    merge_every: int = 100,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the merged result of a stream in ``output``.

    ``split`` gives the usable rows of a batch and the others, which are set aside
    in ``<output>-rejected``; ``merge`` turns rows or partial results into one
    result.  Runs until stopped with ``processing_time``, or else until all files
    that are there have been read.  A restart with the same folders goes on where
    the last run ended.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        found = split(batch)
        merge(found.rows).write.mode("overwrite").parquet(f"{output}/kind=batch/number={number}")
        found.rejects.write.mode("overwrite").parquet(f"{output}-rejected/number={number}")
        if number and number % merge_every == 0:
            read_merged(spark, output, merge, before=number).write.mode("overwrite").parquet(f"{output}/kind=merged/number={number}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


# ---------------------------------------------------------------- words by the hour

HOURLY_SCHEMA = "line_id bigint, written_at timestamp, value string"


def dated_words(lines: DataFrame) -> Parsed:
    """``hour, word, count`` of one for each word of a line; lines without a time are set aside."""
    dated = F.col("written_at").isNotNull()
    # Hours of UTC, whatever the time zone of the session.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("written_at") / 3600) * 3600)
    words = lines.where(dated).select(hour.alias("hour"), F.explode(split_literal(F.col("value"), " ")).alias("word"), F.lit(1).cast("bigint").alias("count"))
    return Parsed(words, lines.where(~dated))


def add_counts(words: DataFrame) -> DataFrame:
    """One row per hour and word with the sum of the counts."""
    return words.groupBy("hour", "word").agg(F.sum("count").alias("count"))


def start_hourly_words(spark: SparkSession, source: str, output: str, checkpoint: str, **settings) -> StreamingQuery:
    """Count the words of arriving lines by the hour in which each line was written."""
    return start_merging(arriving_rows(spark, source, HOURLY_SCHEMA), dated_words, add_counts, output, checkpoint, **settings)


# ---------------------------------------------------------------- current ratings


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of each user and item; of several at one time, the one with the highest line id."""
    # A rating without a time comes before all others.
    newest = F.max_by(F.struct("line_id", "rating", "rated_at"), F.struct(F.col("rated_at").isNotNull(), "rated_at", "line_id"))
    return ratings.groupBy("user_id", "item_id").agg(newest.alias("last")).select("user_id", "item_id", "last.*")


def start_current_ratings(spark: SparkSession, source: str, output: str, checkpoint: str, **settings) -> StreamingQuery:
    """Keep a table of every user's current rating of each item from arriving rating lines."""
    lines = arriving_rows(spark, source, "line_id bigint, line string")
    return start_merging(lines, parse_ratings, latest_ratings, output, checkpoint, **settings)
