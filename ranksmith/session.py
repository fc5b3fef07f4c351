"""Session helpers: where jobs may write, and how tables are loaded.

Jobs that write side outputs (models, sorted exports, quarantine tables) or
cut lineage need a folder every executor can reach.  That folder is the
cluster's checkpoint directory, read from the session.  Only a local session,
whose tasks all run in one process, gets a temporary folder when it has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Looks at ``spark.checkpoint.dir`` first and then at a directory set with
    ``SparkContext.setCheckpointDir``.  On a cluster it raises if neither is
    set, because checkpoints and side outputs must live on storage shared by
    all executors; only a ``local[...]`` session gets a fresh folder here.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        # Local mode runs every task in this one process, so a fresh folder
        # on this machine is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ranksmith-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ranksmith-work/{name}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``; session settings decide its splits."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks if it has fewer.

    A large input already has many splits and is returned unchanged; a few
    big files with few row groups would otherwise keep CPU-heavy stages on a
    handful of cores.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def saved(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once, to ``path`` or a fresh folder named after ``name``, and read it back.

    For results that several later steps read, and for those that a job leaves behind.
    """
    target = path or scratch_path(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a result feeds several later stages whose answers must agree
    row for row (numbering by partition, iterative fits).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
