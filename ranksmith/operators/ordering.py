"""Order-dependent numbering that stays distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``with_row_index`` instead range-partitions the rows, numbers them
inside each range, and adds the running total of the sizes of the earlier
ranges, which is a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranksmith.session import materialize

_BUCKET = "_rs_bucket"
_MID = "_rs_mid"


def _buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    idx_col: str = "idx",
    num_buckets: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a gap-free 0-based index in ``order_by`` order; also return the count.

    ``order_by`` must be a total order (add a unique tiebreaker).  The ranges
    are checkpointed once so that the numbering and the per-range sizes come
    from the same partitioning.  The returned frame keeps the range
    partitioning and the sort order, so part files written from it are in
    index order.
    """
    cols = df.columns
    ordered = (
        df.repartitionByRange(_buckets(df, num_buckets), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    stats = ordered.groupBy(_BUCKET).agg(
        F.count(F.lit(1)).alias("_rs_n"), F.min(_MID).alias("_rs_first")
    )
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: its size is bounded by the bucket count, so it is
    # safe to collect and to broadcast.
    offsets = stats.select(
        _BUCKET,
        "_rs_first",
        F.coalesce(F.sum("_rs_n").over(earlier), F.lit(0)).alias("_rs_offset"),
        "_rs_n",
    ).collect()
    total = sum(r["_rs_n"] for r in offsets)
    spark = df.sparkSession
    offsets_df = spark.createDataFrame(
        [(r[_BUCKET], r["_rs_first"], r["_rs_offset"]) for r in offsets],
        f"{_BUCKET} int, _rs_first bigint, _rs_offset bigint",
    )
    indexed = ordered.join(F.broadcast(offsets_df), _BUCKET).select(
        *[F.col(c) for c in cols],
        (F.col("_rs_offset") + F.col(_MID) - F.col("_rs_first")).alias(idx_col),
    )
    return indexed, total


def with_group_index(
    df: DataFrame, group_col: str, groups: Column, order_by: Sequence[str | Column], columns: Sequence[str], idx_col: str = "idx"
) -> DataFrame:
    """Copy each row to the groups that its array ``groups`` names, and index it in each of them.

    Returns ``group_col``, ``columns`` and a gap-free 0-based index in ``order_by``
    order, which must be a total order.  There must be few groups.  Rows are moved
    once, before they are copied, and each range keeps the order of its groups.
    """
    ranges = df.repartitionByRange(_buckets(df, None), *order_by)
    copies = ranges.select("*", F.explode(groups).alias(group_col)).sortWithinPartitions(group_col, *order_by)
    copies = materialize(
        copies.select(group_col, *columns, F.spark_partition_id().alias(_BUCKET), F.monotonically_increasing_id().alias(_MID))
    )
    sizes = copies.groupBy(_BUCKET, group_col).agg(F.count(F.lit(1)).alias("_rs_n"), F.min(_MID).alias("_rs_first"))
    earlier = Window.partitionBy(group_col).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_rs_n").over(earlier), F.lit(0)) - F.col("_rs_first")
    # One row per range and group, as above.
    starts = materialize(sizes.select(_BUCKET, group_col, start.alias("_rs_start")))
    return copies.join(F.broadcast(starts), [_BUCKET, group_col]).select(
        group_col, *columns, (F.col("_rs_start") + F.col(_MID)).alias(idx_col)
    )


def with_earlier_counts(df: DataFrame, order_by: Sequence[str | Column], conditions: dict[str, Column]) -> DataFrame:
    """For each condition, add the number of earlier rows in ``order_by`` order that meet it.

    Rows are sorted once, in ranges that are counted apart.  ``order_by`` must be a
    total order.  The result keeps the ranges and their order.
    """
    n = _buckets(df, None)
    marked = df.select("*", *[condition.cast("int").alias(f"_rs_{name}") for name, condition in conditions.items()])
    ordered = marked.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ordered = materialize(ordered.withColumn(_BUCKET, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()))
    sums = ordered.groupBy(_BUCKET).agg(*[F.sum(f"_rs_{name}").alias(name) for name in conditions])
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, as above.
    starts = sums.select(_BUCKET, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_rs_start_{name}") for name in conditions])
    in_range = Window.partitionBy(_BUCKET).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    counted = ordered.repartitionByRange(n, _BUCKET).select(
        *df.columns, _BUCKET, *[F.coalesce(F.sum(f"_rs_{name}").over(in_range), F.lit(0)).alias(f"_rs_{name}") for name in conditions]
    )
    return counted.join(F.broadcast(starts), _BUCKET).select(
        *df.columns, *[(F.col(f"_rs_start_{name}") + F.col(f"_rs_{name}")).alias(name) for name in conditions]
    )


def rank_in_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group with their 1-based rank.

    ``row_number() <= n`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most ``n`` rows per map
    partition instead of all of its rows.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(
        F.col(rank_col) <= F.lit(n)
    )


def top_n(df: DataFrame, order_by: Sequence[str | Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with ranks 1..n.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject`` (a bounded heap
    per partition); the rank window then runs over at most ``n`` rows.
    """
    limited = df.orderBy(*order_by).limit(n)
    return limited.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(rank_col),
        *[F.col(c) for c in df.columns],
    )
