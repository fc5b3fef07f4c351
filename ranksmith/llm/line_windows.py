"""Removing passages that repeat across documents, by windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm.common import written
from ranksmith.session import load_table

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row for each three consecutive lines: doc_id, start and stop line, and two hashes.

    Blank lines do not count as lines, but lie inside a window that spans them.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, k: F.struct(k.alias("place"), line.alias("line")))
    filled = docs.select("doc_id", F.filter(lines, lambda one: one["line"].rlike(r"[^\x20\x09-\x0D]")).alias("lines"))

    def window(k):
        of = [F.get("lines", k + n) for n in range(WINDOW)]
        own = [one["line"] for one in of]
        return F.struct(
            of[0]["place"].alias("start"),
            (of[-1]["place"] + 1).alias("stop"),
            F.xxhash64(*own).alias("hash"),
            F.hash(*own).alias("second_hash"),
        )

    windows = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), window)
    return filled.where(F.size("lines") >= WINDOW).select("doc_id", F.inline(windows))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every window of three lines that occurs earlier from the texts.

    The first occurrence, by document id and then by line, stays; the lines that
    later ones cover are removed.  Texts are compared as they come in, not as cut.
    All columns and rows are returned, with the text replaced.  Documents without
    a repeated window, with fewer than three lines that are not blank, with a null
    text or with a null id stay as they are.  Repeated rows of one id count as one
    document: neither is a later occurrence of the other.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).dropna()
    windows = written(line_windows(plain), "line-windows")
    key = ["hash", "second_hash"]
    place = F.struct("doc_id", "start")
    repeated = windows.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = windows.join(repeated.drop("last"), key).where(place != F.col("first"))
    spans = later.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    lines = F.split(F.col("document")[text_col], "\n")
    # Spans are in order, so what stays is the lines between the end of one and the start of the next.
    stays = F.transform(
        "spans",
        lambda span, k: F.slice(
            "lines", span["stop"] + 1, F.greatest(F.lit(0), F.coalesce(F.get("spans", k + 1)["start"], F.size("lines")) - span["stop"])
        ),
    )
    kept = F.concat(F.slice("lines", F.lit(1), F.get("spans", F.lit(0))["start"]), F.flatten(stays))
    joined = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("document")).join(spans, "doc_id", "left")
    cut = joined.withColumn("lines", F.when(F.col("spans").isNotNull(), lines)).select(
        "document", F.when(F.col("spans").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("document")[text_col]).alias("text")
    )
    return cut.select(*[(F.col("text") if name == text_col else F.col("document")[name]).alias(name) for name in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that earlier documents have in the same order."""
    return drop_repeated_lines(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
