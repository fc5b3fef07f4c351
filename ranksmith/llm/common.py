"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ranksmith.session import scratch_path

#: Bytes of text that array code works on at a time; longer single texts still go through whole.
SLICE_BYTES = 2 << 20

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The shuffle files behind ``df`` have served their purpose then, and go.
    """
    return _written_to(df, scratch_path(df.sparkSession, name))


def _written_to(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Tables that one job writes on its way, each to be dropped once nothing reads it any more."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """As ``written``; ``name`` must be new to this job."""
        if name in self._made:
            raise ValueError(f"{name} is written already")
        self._made[name] = scratch_path(self._spark, name)
        return _written_to(df, self._made[name])

    def drop(self, name: str) -> None:
        """Delete a table that ``write`` made."""
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a string column; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return starts, np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)


def row_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into runs of about ``limit``, one row at least."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, last
        first = last
