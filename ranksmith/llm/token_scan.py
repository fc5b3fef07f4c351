"""Token counts of documents in flat token files that have no index.

A flat file is a long run of ids in which only an end-of-document id tells
where a document stops.  Blocks of a file are searched independently; what
a document has in earlier blocks follows from the last end before the block,
which a prefix scan over the blocks carries forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that one task scans in a row; the scan over whole files then sees one row for so many blocks.
RUN = 1024


def separator_places(blocks: DataFrame, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Find ``end_id`` in each block: file, block, first, n_ids and ends (places in the file)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, block, first, payload = batch.columns
            ids = [np.frombuffer(one.as_buffer() or b"", f"<u{id_bytes}") if one.is_valid else np.empty(0) for one in payload]
            places = [np.flatnonzero(one == end_id) + start for one, start in zip(ids, first.to_pylist(), strict=True)]
            columns = file, block, first, pa.array(map(len, ids), pa.int64()), pa.array(places, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns), ["file", "block", "first", "n_ids", "ends"])

    return blocks.select("file", "block", "first", "ids").mapInArrow(
        search, "file bigint, block bigint, first bigint, n_ids bigint, ends array<bigint>"
    )


def document_token_counts(blocks: DataFrame, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Place and token count of every document in flat token files.

    ``blocks`` has file, block (ascending), first (place of its first id in the
    file) and ids (binary, unsigned little-endian integers of ``id_bytes``);
    other columns are ignored, a null payload is empty, and a repeated row of
    the same block repeats its documents.  Returns one row for each end id:
    file, block, nth (its place among the ends of the block), start and
    n_tokens without the end id, so neighbouring ends give a document of 0.  Ids
    after the last end of a file are an unfinished document: the same columns
    with nth null.
    """
    found = separator_places(blocks, end_id, id_bytes).withColumns(
        {"run": F.expr(f"block div {RUN}"), "last_end": F.try_element_at("ends", F.lit(-1)), "stop": F.col("first") + F.col("n_ids")}
    )
    before = Window.unboundedPreceding, -1
    in_run = Window.partitionBy("file", "run").orderBy("block").rowsBetween(*before)
    over_runs = Window.partitionBy("file").orderBy("run").rowsBetween(*before)
    runs = (
        found.groupBy("file", "run").agg(F.max("last_end").alias("run_end"), F.max("stop").alias("run_stop"))
        .select(
            "file", "run", F.max("run_end").over(over_runs).alias("carried"),
            F.max("run_end").over(Window.partitionBy("file")).alias("file_end"),
            (F.max("run_stop").over(Window.partitionBy("file"))).alias("file_stop"),
        )
    )
    carried = found.withColumn("in_run", F.max("last_end").over(in_run)).join(runs, ["file", "run"]).withColumn(
        "previous", F.coalesce("in_run", "carried", F.lit(-1))
    )
    finished = carried.select("file", "block", "previous", "ends", F.posexplode("ends").alias("nth", "end")).withColumn(
        "start", F.when(F.col("nth") == 0, F.col("previous")).otherwise(F.get("ends", F.col("nth") - 1)) + 1
    )
    rest = carried.where("stop = file_stop and n_ids > 0 and file_stop > coalesce(file_end, -1) + 1")
    columns = "file", "block", "nth", "start", "n_tokens"
    return finished.withColumn("n_tokens", F.col("end") - F.col("start")).select(*columns).unionByName(
        rest.select(
            "file", "block", F.lit(None).cast("int").alias("nth"), (F.coalesce("file_end", F.lit(-1)) + 1).alias("start"),
            (F.col("file_stop") - F.coalesce("file_end", F.lit(-1)) - 1).alias("n_tokens"),
        )
    )
