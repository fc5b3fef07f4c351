"""How well the recommender predicts ratings that it was not trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranksmith.operators import ratings as ops
from ranksmith.operators import recommend as rec
from ranksmith.plans.ratings import parsed_ratings
from ranksmith.session import scratch_path


def _predicted(base: DataFrame, test: DataFrame, path: str, seed: int, **settings) -> DataFrame:
    """Train on ``base``, write the ``test`` ratings with predictions to ``path``, and summarise them in one row.

    Ratings of a user or item that ``base`` doesn't have get no prediction and
    don't count as scored.
    """
    if base.isEmpty():
        found = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        found = rec.predict(rec.train_als(base, seed=seed, **settings), test)
    found.write.parquet(path)
    squared = F.pow(F.col("rating") - F.col("prediction"), 2)
    return base.sparkSession.read.schema(found.schema).parquet(path).agg(
        F.count("*").alias("test_count"), F.count("prediction").alias("scored_count"), F.sqrt(F.avg(squared)).alias("rmse")
    )


def _all_rows(rows: Sequence[DataFrame]) -> DataFrame:
    found = rows[0]
    for more in rows[1:]:
        found = found.unionByName(more)
    return found


def cross_validation(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0, output: str | None = None) -> DataFrame:
    """Train on all folds but one and predict that one, for each of ``k`` folds in input order.

    One row per fold with the sizes, the root mean squared error, and the mean of
    the folds' errors.  The held-out ratings and their predictions are written to
    ``<output>/fold=<n>``.
    """
    target = output or scratch_path(spark, "cross-validation")
    folds_path = scratch_path(spark, "folds")
    ops.kfold(parsed_ratings(spark, tables_dir).rows, k).write.partitionBy("fold").parquet(folds_path)
    folds = spark.read.schema("line_id bigint, user_id int, item_id int, rating double, rated_at timestamp, fold int").parquet(folds_path)
    rows = []
    for fold in range(1, k + 1):
        base, test = folds.where(F.col("fold") != fold).drop("fold"), folds.where(F.col("fold") == fold).drop("fold")
        found = _predicted(base, test, f"{target}/fold={fold}", seed)
        rows.append(found.select(F.lit(fold).alias("fold"), F.lit(base.count()).cast("bigint").alias("base_count"), "*"))
    # One row per fold: the mean needs no distribution.
    return _all_rows(rows).withColumn("mean_rmse", F.avg("rmse").over(Window.partitionBy()))


def model_selection(
    spark: SparkSession,
    tables_dir: str,
    ranks: Sequence[int] = (1, 5, 10),
    regs: Sequence[float] = (0.01, 0.1),
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Try every rank with every regularisation on each user's first ten ratings, and train the best on all ratings.

    One row per pair with its error; ``chosen`` marks the lowest one, ties to the
    lower rank and then to the stronger regularisation.  ``output`` gets the
    unparsable lines (``ratings/outcome=rejected``), the predictions of each pair
    (``predictions/rank=<r>/reg=<l>``) and the chosen model (``model``), which
    other jobs take as ``saved_model``.
    """
    target = output or scratch_path(spark, "model-selection")
    ratings = parsed_ratings(spark, tables_dir).write_split(f"{target}/ratings").rows
    split_path = scratch_path(spark, "holdout")
    ops.per_user_holdout(ratings, 1, 10).write.partitionBy("split").parquet(split_path)
    marked = spark.read.schema("line_id bigint, user_id int, item_id int, rating double, rated_at timestamp, split string").parquet(split_path)
    base, test = [marked.where(F.col("split") == name).drop("split") for name in ("base", "test")]
    tried = []
    for rank in ranks:
        for reg in regs:
            found = _predicted(base, test, f"{target}/predictions/rank={rank}/reg={reg}", seed, rank=rank, reg_param=reg).first()
            tried.append((rank, float(reg), *found))
    best = min(tried, key=lambda one: (one[-1] is None, one[-1] or 0.0, one[0], -one[1]))
    if not ratings.isEmpty():
        rec.save_model(rec.train_als(ratings, rank=best[0], reg_param=best[1], seed=seed), f"{target}/model")
    return spark.createDataFrame(
        [(*one, one is best) for one in tried],
        "rank int, reg double, test_count bigint, scored_count bigint, rmse double, chosen boolean",
    )
