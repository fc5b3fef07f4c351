"""Text jobs over ``text_docs``: tokens, term counts, vocabulary, vectors,
topic models and word vectors.  ``corpus = 'main'`` rows are the training
corpus; ``corpus = 'unseen'`` rows are vectorised and scored against it."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.operators import models
from ranksmith.operators import text as ops
from ranksmith.session import load_table, saved, scratch_path

MAIN = "main"
UNSEEN = "unseen"
DEFAULT_SYNONYM_WORD = "mi"

# DuckDB: tokens (Han runs cut into overlapping pairs, other letter/digit runs whole).
TOKENS_SQL = r"""
WITH runs AS (
  SELECT doc_id,
         regexp_extract_all(lower(coalesce(text, '')), '\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS r
  FROM text_docs
)
SELECT doc_id,
       flatten(list_transform(r, lambda t:
         CASE WHEN regexp_full_match(t, '\p{Han}{2,}')
              THEN list_transform(range(1, length(t)), lambda i: substring(t, i, 2))
              ELSE [t] END)) AS tokens
FROM runs
"""

# DuckDB: raw term counts per document.
TERM_FREQUENCIES_SQL = f"""
SELECT doc_id, term, CAST(count(*) AS DOUBLE) AS tf
FROM (SELECT doc_id, unnest(tokens) AS term FROM ({TOKENS_SQL}))
GROUP BY doc_id, term
"""

# DuckDB: vocabulary of the training corpus, ordered by total then term.
VOCABULARY_SQL = f"""
WITH t AS (SELECT tokens FROM ({TOKENS_SQL}) JOIN text_docs USING (doc_id) WHERE corpus = 'main'),
c AS (SELECT term, count(*) AS total FROM (SELECT unnest(tokens) AS term FROM t) GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term COLLATE "C") - 1 AS INTEGER) AS idx, total FROM c
"""

# DuckDB: the distinct tokens of each document in code-point order.
DISTINCT_TERMS_SQL = f"""
SELECT doc_id, list_sort(list_distinct(list_transform(tokens, lambda t: t COLLATE "C"))) AS terms FROM ({TOKENS_SQL})
"""

def _count_vectors_sql(corpus: str) -> str:
    return f"""
WITH v AS ({VOCABULARY_SQL}),
d AS (SELECT doc_id FROM text_docs WHERE corpus = '{corpus}'),
tf AS (
  SELECT doc_id, term, CAST(count(*) AS DOUBLE) AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM ({TOKENS_SQL}) JOIN d USING (doc_id))
  GROUP BY doc_id, term
),
e AS (SELECT doc_id, list(idx ORDER BY idx) AS indices, list(tf ORDER BY idx) AS "values" FROM tf JOIN v USING (term) GROUP BY doc_id)
SELECT d.doc_id, CAST((SELECT count(*) FROM v) AS INTEGER) AS size,
       coalesce(e.indices, CAST([] AS INTEGER[])) AS indices, coalesce(e."values", CAST([] AS DOUBLE[])) AS "values"
FROM d LEFT JOIN e USING (doc_id)
"""


# DuckDB: count vectors of the training documents over the vocabulary.
DOCUMENT_TERM_MATRIX_SQL = _count_vectors_sql("main")

# DuckDB: count vectors of the unseen documents over the training vocabulary.
VECTORIZE_UNSEEN_SQL = _count_vectors_sql("unseen")

# DuckDB: total space-separated pieces over all lines of all texts.
TOTAL_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM text_docs WHERE text IS NOT NULL),
p AS (SELECT line, string_split(line, ' ') AS s FROM lines)
SELECT CAST(coalesce(sum(CASE WHEN line = '' THEN 1 ELSE
         len(s) - coalesce(nullif(list_position(list_transform(list_reverse(s), lambda x: x <> ''), true), 0) - 1, len(s)) END), 0) AS BIGINT) AS total
FROM p
"""


# DuckDB: the ten most telling terms of each document.
DOCUMENT_KEYWORDS_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (
  SELECT doc_id, term, round(tf * ln(((SELECT count(DISTINCT doc_id) FROM tf) + 1.0) / (df + 1)), 6) AS score
  FROM tf JOIN df USING (term)
), r AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term COLLATE "C") AS rank, term, score FROM s)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, score FROM r WHERE rank <= 10
"""


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``text_docs`` table."""
    return load_table(spark, tables_dir, "text_docs")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, tokens`` for every document."""
    return ops.tokenize_documents(docs(spark, tables_dir))


def corpus_tokens(spark: SparkSession, tables_dir: str, corpus: str = MAIN) -> DataFrame:
    """``doc_id, tokens`` of one corpus."""
    return ops.tokenize_documents(docs(spark, tables_dir).where(F.col("corpus") == F.lit(corpus)))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count of each term in each document."""
    return ops.term_frequencies(tokens(spark, tables_dir))


def distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted distinct terms of each document."""
    return ops.distinct_terms(tokens(spark, tables_dir))


def corpus_vocabulary(
    spark: SparkSession, tables_dir: str, min_count: int = 1, max_size: int | None = None, output: str | None = None
) -> DataFrame:
    """Vocabulary of the training corpus, also saved as Parquet to ``output``."""
    vocab, _ = ops.vocabulary(corpus_tokens(spark, tables_dir), min_count, max_size)
    target = output or scratch_path(spark, "vocabulary")
    vocab.write.parquet(target)
    return spark.read.parquet(target)


def document_term_matrix(
    spark: SparkSession, tables_dir: str, min_count: int = 1, max_size: int | None = None, vocab_output: str | None = None
) -> DataFrame:
    """Sparse count vectors of the training documents over their vocabulary."""
    toks = corpus_tokens(spark, tables_dir)
    counts = saved(ops.term_frequencies(toks), "term-counts")
    vocab, n = ops.vocabulary_of_counts(counts, min_count, max_size)
    return ops.count_vectors(counts, saved(vocab, "vocabulary", vocab_output), n, toks)


def vectorize_unseen(spark: SparkSession, tables_dir: str, min_count: int = 1, max_size: int | None = None) -> DataFrame:
    """Count vectors of the unseen documents over the training vocabulary."""
    vocab, n = ops.vocabulary(corpus_tokens(spark, tables_dir), min_count, max_size)
    unseen = corpus_tokens(spark, tables_dir, UNSEEN)
    return ops.count_vectors(ops.term_frequencies(unseen), saved(vocab, "vocabulary"), n, unseen)


def document_keywords(spark: SparkSession, tables_dir: str, num: int = 10) -> DataFrame:
    """The ``num`` most telling terms of every document, of the training corpus or not."""
    return ops.keywords(saved(term_frequencies(spark, tables_dir), "term-counts"), num)


def total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total space-separated pieces over every line of every text."""
    return ops.total_word_count(docs(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms and exact token count of the training corpus."""
    return ops.approx_vocabulary_size(corpus_tokens(spark, tables_dir))


def frequent_terms(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Terms holding at least ``share`` of all training tokens."""
    return ops.top_terms(corpus_tokens(spark, tables_dir), share)


# ---------------------------------------------------------------- topics


def unseen_vectors(spark: SparkSession, tables_dir: str, vocab: DataFrame, size: int) -> DataFrame:
    toks = corpus_tokens(spark, tables_dir, UNSEEN)
    return models.sparse_features(ops.count_vectors(ops.term_frequencies(toks), vocab, size, toks))


def train_topics(
    spark: SparkSession, tables_dir: str, folder: str | None, min_count: int = 1, max_size: int | None = None, **lda_settings
) -> tuple[str, DataFrame]:
    """Fit EM LDA, save it with its vocabulary, and return the folder and the training vectors."""
    target = folder or scratch_path(spark, "lda-model")
    toks = corpus_tokens(spark, tables_dir)
    counts = saved(ops.term_frequencies(toks), "term-counts")
    vocab, size = ops.vocabulary_of_counts(counts, min_count, max_size)
    vocab = saved(vocab, "vocabulary")
    # Training documents with at least one vocabulary term.
    vectors = ops.count_vectors(counts, vocab, size, toks).where(F.size("indices") > 0)
    corpus = models.sparse_features(vectors)
    models.save_lda(models.fit_lda(corpus, **lda_settings), vocab, target)
    return target, corpus


def _infer(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    model, vocab = models.load_lda(spark, folder)
    return models.topic_mixtures(model, unseen_vectors(spark, tables_dir, vocab, model.vocabSize()))


def lda_train(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Topic mixtures of the training documents under a 3-topic EM LDA, which is saved with its vocabulary."""
    target, corpus = train_topics(spark, tables_dir, folder)
    return models.topic_mixtures(models.load_lda(spark, target)[0], corpus)


def lda_topics(spark: SparkSession, tables_dir: str, saved_model: str | None = None) -> DataFrame:
    """Normalised weight of every term in every topic of ``saved_model``, or of a model trained for this."""
    return models.saved_topic_weights(spark, saved_model or train_topics(spark, tables_dir, None)[0])


def lda_save_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Topic weights of a model after saving it with its vocabulary."""
    return models.saved_topic_weights(spark, train_topics(spark, tables_dir, folder)[0])


def lda_infer(spark: SparkSession, tables_dir: str, saved_model: str | None = None) -> DataFrame:
    """Topic mixtures of the unseen documents under ``saved_model``, or under a model trained for this."""
    return _infer(spark, tables_dir, saved_model or train_topics(spark, tables_dir, None)[0])


def topic_model_run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The whole topic job; returns topic weights and unseen-document mixtures."""
    target, _ = train_topics(spark, tables_dir, folder)
    mixtures = saved(_infer(spark, tables_dir, target), "unseen-mixtures", f"{target}/unseen-mixtures")
    topic_rows = models.saved_topic_weights(spark, target).select(
        F.lit("topic").alias("kind"),
        F.lit(None).cast("bigint").alias("doc_id"),
        "topic",
        "term",
        "weight",
    )
    doc_rows = mixtures.select(F.lit("doc").alias("kind"), "doc_id", F.posexplode("topics").alias("topic", "weight"))
    return topic_rows.unionByName(doc_rows.withColumn("term", F.lit(None).cast("string")))


# ---------------------------------------------------------------- word vectors


def word2vec_vectors(spark: SparkSession, tables_dir: str, seed: int = 0, folder: str | None = None) -> DataFrame:
    """50-dimensional vectors of words seen at least 5 times; the model is saved."""
    model = models.fit_word2vec(corpus_tokens(spark, tables_dir), seed=seed)
    model.write().save(folder or scratch_path(spark, "word2vec"))
    return models.word_vectors(model)


def word2vec_synonyms(
    spark: SparkSession, tables_dir: str, word: str = DEFAULT_SYNONYM_WORD, num: int = 3, seed: int = 0, saved_model: str | None = None
) -> DataFrame:
    """Nearest words to ``word`` in ``saved_model``, or in a model trained and saved for this."""
    folder = saved_model or scratch_path(spark, "word2vec")
    if not saved_model:
        models.fit_word2vec(corpus_tokens(spark, tables_dir), seed=seed).write().save(folder)
    return models.synonyms(models.word_vectors(Word2VecModel.load(folder)), word, num)
