"""Line jobs, text folders, quoted exports and per-batch streaming counts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from ranksmith.sources import files


def test_global_max_code_point_order_and_nulls(spark):
    df = spark.createDataFrame([("Zeta",), ("alpha",), ("alp",), (None,)], "value string")
    assert df.agg(F.max("value")).first()[0] == "alpha"
    empty = spark.createDataFrame([(None,)], "value string")
    assert empty.agg(F.max("value")).first()[0] is None


def test_quoted_lines_written_in_order(spark, scratch):
    df = spark.createDataFrame([(2, 'b"'), (1, "a\nz"), (3, "")], "line_id bigint, value string")
    out = scratch("quoted")
    files.write_quoted_lines(df.coalesce(1), out, "value", "line_id")
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.splitlines() == ['"a\\nz"', '"b\\""', '""']


def _stage(folder, batches):
    os.makedirs(folder)
    for i, text in enumerate(batches):
        path = os.path.join(folder, f"f{i:03d}.txt")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
