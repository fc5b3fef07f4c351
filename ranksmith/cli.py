"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit ranksmith/cli.py dealer_leaderboards /data/tables /data/out/board --param n=20

Parameters are passed as ``name=value`` and converted to int or float when
they look like numbers, unless the job declares the parameter as text.  The session comes from ``spark-submit`` (master,
executors, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable

if __name__ == "__main__":  # run as a file, with the package beside it
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import DataFrame, SparkSession

from ranksmith.plans import dealers, evaluation, ingest, lines, points, ratings, recommender, records, sheets, text

JOBS: dict[str, Callable[..., DataFrame]] = {
    "read_positions": dealers.read_positions,
    "dealer_leaderboards": dealers.leaderboards,
    "dealer_advice": dealers.dealer_advice,
    "dealer_advice_mailing": dealers.advice_mailing,
    "dealer_rank_changes": dealers.rank_changes,
    "ingest_raw_files": ingest.ingest_raw_files,
    "top_dealers": dealers.top_dealers,
    "user_positions_by_type": dealers.user_positions_by_type,
    "volume_quantiles_by_type": dealers.volume_quantiles,
    "retype_column": sheets.retype_volume,
    "read_ratings": ratings.read_ratings,
    "unrated_pairs": ratings.unrated,
    "per_user_holdout": ratings.holdout,
    "kfold_split_files": ratings.kfold_files,
    "holdout_split_files": ratings.holdout_files,
    "als_score_unrated": recommender.score_unrated_saved,
    "recommend_items_all_users": recommender.top_items_all_users,
    "nightly_recommendations": recommender.nightly_recommendations,
    "similar_items": recommender.similar_items,
    "recommender_cross_validation": evaluation.cross_validation,
    "recommender_model_selection": evaluation.model_selection,
    "recommender_offline_run": recommender.offline_run,
    "corpus_vocabulary": text.corpus_vocabulary,
    "document_term_matrix": text.document_term_matrix,
    "topic_model_run": text.topic_model_run,
    "word2vec_train": text.word2vec_vectors,
    "read_labeled_points": points.labeled_points,
    "ingest_person_records": records.ingest,
    "split_fields": lines.line_pieces,
}


def _value(text: str, kind: str):
    """``text`` as a number if it looks like one, unless the parameter is declared as text."""
    if kind.startswith("str"):
        return text
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (
        SparkSession.builder.appName(f"ranksmith-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    job = JOBS[args.job]
    kinds = {name: str(one.annotation) for name, one in inspect.signature(job).parameters.items()}
    result = job(spark, args.tables_dir, **{k: _value(v, kinds.get(k, "")) for k, v in params.items()})
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
