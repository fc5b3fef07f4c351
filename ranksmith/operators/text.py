"""Text mining on a table of documents: tokens, term counts, vocabulary and
count vectors.

Everything is a column expression, an explode or a grouped count, so the
work spreads over documents and terms.  The vocabulary is numbered with the
distributed ``with_row_index`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranksmith.functions.text import split_literal, tokenize
from ranksmith.operators.ordering import rank_in_group, with_row_index


def tokenize_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, tokens``: lower-cased Latin and Han tokens in reading order."""
    return docs.select(id_col, tokenize(F.col(text_col)).alias("tokens"))


def term_frequencies(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, term, tf``: raw count of each term in each document."""
    return (
        tokens.select(id_col, F.explode("tokens").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def distinct_terms(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, terms``: the document's distinct tokens in code-point order."""
    return tokens.select(id_col, F.array_sort(F.array_distinct("tokens")).alias("terms"))


def vocabulary(tokens: DataFrame, min_count: int = 1, max_size: int | None = None) -> tuple[DataFrame, int]:
    """``term, idx, total`` for every term, and the vocabulary size.

    ``idx`` orders terms by total descending, then by term (code-point
    order).  Terms below ``min_count`` are dropped, then only the first
    ``max_size`` positions are kept.  Counting is a partial aggregate, so
    frequent terms are summed per map task before the shuffle.
    """
    totals = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    return _numbered(totals, min_count, max_size)


def vocabulary_of_counts(tf: DataFrame, min_count: int = 1, max_size: int | None = None) -> tuple[DataFrame, int]:
    """The same from ``term_frequencies``, so that texts are tokenised only once."""
    return _numbered(tf.groupBy("term").agg(F.sum("tf").cast("bigint").alias("total")), min_count, max_size)


def _numbered(totals: DataFrame, min_count: int, max_size: int | None) -> tuple[DataFrame, int]:
    totals = totals.where(F.col("total") >= F.lit(min_count))
    indexed, n = with_row_index(totals, [F.col("total").desc(), F.col("term").asc()], "idx")
    vocab = indexed.select("term", F.col("idx").cast("int").alias("idx"), "total")
    if max_size is not None:
        vocab = vocab.where(F.col("idx") < F.lit(max_size))
        n = min(n, max_size)
    return vocab, n


def count_vectors(tf: DataFrame, vocab: DataFrame, vocab_size: int, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Sparse count vectors ``doc_id, size, indices, values`` over ``vocab``.

    ``docs`` lists the documents to emit (each once); those without known
    terms get empty arrays.  Unknown terms are ignored.  A vocabulary read from a
    table is broadcast if it is small enough in bytes.
    """
    entries = (
        tf.join(vocab.select("term", "idx"), "term")
        .groupBy(id_col)
        .agg(F.array_sort(F.collect_list(F.struct("idx", "tf"))).alias("_e"))
    )
    return docs.select(id_col).join(entries, id_col, "left").select(
        id_col,
        F.lit(vocab_size).cast("int").alias("size"),
        F.coalesce(F.transform("_e", lambda e: e["idx"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("_e", lambda e: e["tf"]), F.array().cast("array<double>")).alias("values"),
    )


def keywords(tf: DataFrame, num: int = 10, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, rank, term, score``: the ``num`` terms that tell most about each document.

    The score is a term's count times the logarithm of the share of documents
    without it: ``tf * ln((n + 1) / (df + 1))``, rounded to 6 decimals so that ties
    are ties; they go to the first term in code-point order.  Documents without
    terms don't count.
    """
    n = tf.select(id_col).distinct().count()
    spread = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.log(F.lit(n + 1.0) / (F.col("df") + 1)), 6)
    scored = tf.join(spread, "term").select(id_col, "term", score.alias("score"))
    ranked = rank_in_group(scored, [id_col], [F.desc("score"), F.asc("term")], num)
    return ranked.select(id_col, F.col("rank").cast("int").alias("rank"), "term", "score")


def split_fields(lines: DataFrame, value_col: str = "value", sep: str = " ", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per piece of each line split at the literal ``sep``: ``pos, piece``.

    Trailing empty pieces are dropped, leading and inner ones kept; an empty
    line gives one empty piece and a line of separators gives none.
    """
    return lines.select(
        *keep,
        F.posexplode(split_literal(F.col(value_col), sep)).alias("pos", "piece"),
    ).withColumn("pos", F.col("pos").cast("int"))


def piece_count(col, sep: str = " "):
    """Number of pieces of ``col`` split at ``sep`` (same rule as ``split_fields``)."""
    return F.size(split_literal(col, sep))


def total_word_count(docs: DataFrame, text_col: str = "text", sep: str = " ") -> DataFrame:
    """Total pieces over all lines of all non-null texts; 0 for no input.

    A text is cut into lines at ``\\n`` (every piece is a line), each line is
    split at ``sep``, and the piece counts are summed.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), "\n", -1)).alias("line")
    )
    return lines.agg(F.coalesce(F.sum(piece_count(F.col("line"), sep)), F.lit(0)).cast("bigint").alias("total"))


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``terms`` (HyperLogLog++ estimate of distinct tokens) and exact ``tokens``."""
    return tokens.select(F.explode("tokens").alias("t")).agg(
        F.approx_count_distinct("t", rsd).cast("bigint").alias("terms"),
        F.count(F.lit(1)).cast("bigint").alias("tokens"),
    )


def top_terms(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms whose count is at least ``share`` of all tokens, with their counts.

    Counts are exact (a partial aggregate per map task, then a shuffle of
    one row per term and task), which is within any error bound a sketch
    would allow.  The total is a one-row aggregate joined by broadcast.
    """
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("est")
    )
    total = counts.agg(F.sum("est").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("est") >= F.lit(share) * F.col("_t")
    ).select("term", F.col("est").cast("bigint").alias("est"))
