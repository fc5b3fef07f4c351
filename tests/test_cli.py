"""The command-line launcher runs a job and writes its result."""

from __future__ import annotations

from ranksmith import cli
from ranksmith.plans import dealers


def test_cli_writes_job_result(spark, sf001, scratch):
    out = scratch("cli")
    cli.main(["dealer_leaderboards", sf001, out, "--param", "n=3"])
    written = spark.read.parquet(out)
    expected = dealers.leaderboards(spark, sf001, n=3)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
