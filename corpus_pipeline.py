"""A training corpus from raw documents: clean, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last one returns the packed pieces.  The result of each
stage is written to shared storage and read again, so a lost executor costs no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm import decontaminate, line_windows, packing, simhash, toxicity
from ranksmith.llm.common import written
from ranksmith.llm.tokens import vocabulary_path
from ranksmith.session import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers do not reject."""
    scored = toxicity.score_toxicity(docs, load_table(spark, tables_dir, "labels"))
    return scored.where(~F.col("toxic")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of three lines or more that earlier documents have; n_chars follows the text."""
    cut = line_windows.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; documents without an id stay.

    If that id repeats within the group, one of its rows stays.  Texts that
    share an id but are no near duplicates are documents of their own.
    """
    groups = written(simhash.near_groups(docs).where("doc_id is not null"), "near-duplicates")
    repeated = written(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    dropped = groups.where("doc_id != component_id").select("doc_id")
    once = docs.join(dropped.unionByName(repeated).distinct(), "doc_id", "left_anti").select(*docs.columns)
    # The id does not tell the group of these rows; the fingerprint of their text does.
    rows = docs.join(repeated, "doc_id", "left_semi").select(
        "doc_id", "text", F.xxhash64("text").alias("content"), F.struct(*docs.columns).alias("document")
    )
    prints = simhash.fingerprints(rows.select(F.col("content").alias("doc_id"), "text")).distinct()
    first = groups.where("doc_id = component_id").select("doc_id", "fingerprint", "component").distinct()
    kept = (
        rows.join(prints.withColumnRenamed("doc_id", "content"), "content").join(first, ["doc_id", "fingerprint"])
        .groupBy("doc_id", "component").agg(F.min_by("document", "content").alias("document"))
    )
    return once.unionByName(kept.select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    found = decontaminate.benchmark_hits(packed, load_table(spark, tables_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
