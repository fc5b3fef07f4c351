"""Toxicity scores by a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the
scores of the earlier categories.  For training these come from models that
did not see the document, so a later model learns how far to trust them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm.common import row_slices, utf8
from ranksmith.llm.words import HashTable, word_hashes
from ranksmith.session import load_table

CATEGORIES = ("low_quality", "toxic")
#: About so many labelled documents are used for training, chosen by a hash of their id.
TRAINING_ROWS = 10_000
FOLDS = 2
#: Words that fewer training documents have, or more than this share of them, are not looked at.
WORD_DOCUMENTS = 5
WORD_SHARE = 0.2
#: Weight of the penalty on the sum of absolute weights, which leaves few words in a model.
PENALTY = 1e-3
STEPS = 150
THRESHOLD = 0.5


@dataclass
class WordSets:
    """Which known words (columns) each text (row) has, each word once."""

    row: np.ndarray
    column: np.ndarray
    n_rows: int

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n_rows)

    def only(self, chosen: np.ndarray) -> WordSets:
        """The rows where ``chosen`` is true."""
        own = chosen[self.row]
        return WordSets((np.cumsum(chosen) - 1)[self.row[own]], self.column[own], int(chosen.sum()))


@dataclass
class Linear:
    """A logistic model over word sets and the scores of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float

    def score(self, sets: WordSets, earlier: np.ndarray) -> np.ndarray:
        """Log-odds, kept within bounds."""
        return np.clip(sets.sums(self.words) + earlier @ self.earlier + self.intercept, -8, 8)


def fit_linear(sets: WordSets, earlier: np.ndarray, label: np.ndarray, n_words: int) -> Linear:
    """Logistic regression with a penalty on absolute word weights, by accelerated proximal gradient steps."""
    n, n_earlier = earlier.shape
    # Rare words are scaled up to the spread of common ones, so that all are learned at one pace.
    share = np.clip(np.bincount(sets.column, minlength=n_words) / n, 1 / n, 1 - 1 / n)
    scale = 1 / np.sqrt(share * (1 - share))
    penalty = np.concatenate([np.full(n_words, PENALTY), np.zeros(n_earlier + 1)])
    dense = np.column_stack([earlier, np.ones(n)])

    def forward(w: np.ndarray) -> np.ndarray:
        return sets.sums(w[:n_words] * scale) + dense @ w[n_words:]

    def backward(error: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(sets.column, error[sets.row], n_words) * scale, error @ dense]) / n

    probe = np.ones(n_words + n_earlier + 1)
    for _ in range(12):
        probe = backward(forward(probe / np.linalg.norm(probe)))
    step = 3.5 / np.linalg.norm(probe)
    w = ahead = np.zeros(len(penalty))
    pace = 1.0
    for _ in range(STEPS):
        new = ahead - step * backward(1 / (1 + np.exp(-forward(ahead))) - label)
        new = np.sign(new) * np.maximum(0, np.abs(new) - step * penalty)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - w)
        w, pace = new, next_pace
    return Linear(w[:n_words] * scale, w[n_words:-1], float(w[-1]))


class Chain:
    """One linear model for each category, in order."""

    def __init__(self, vocabulary: np.ndarray, sets: WordSets, labels: np.ndarray):
        self.vocabulary = HashTable(vocabulary)
        self.models: list[Linear] = []
        earlier = np.empty((sets.n_rows, 0))
        fold = np.arange(sets.n_rows) % FOLDS
        for label in labels.T:
            self.models.append(fit_linear(sets, earlier, label, len(vocabulary)))
            if len(self.models) < labels.shape[1]:
                held_out = np.empty(sets.n_rows)
                for k in range(FOLDS):
                    rest, own = fold != k, fold == k
                    model = fit_linear(sets.only(rest), earlier[rest], label[rest], len(vocabulary))
                    held_out[own] = model.score(sets.only(own), earlier[own])
                earlier = np.column_stack([earlier, held_out])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row for each text, one column for each category."""
        offsets, data = utf8(texts)
        found = [np.empty((0, len(self.models)))]
        for first, last in row_slices(np.diff(offsets)):
            bounds = offsets[first : last + 1]
            words, counts = word_hashes(bounds, data[bounds[0] : bounds[-1]])
            place, column = self.vocabulary.rows(words)
            row = np.repeat(np.arange(last - first), counts)[place]
            n_words = len(self.vocabulary.keys)
            row, column = np.divmod(np.unique(row * n_words + column), n_words)
            sets, scores = WordSets(row, column, last - first), np.empty((last - first, 0))
            for model in self.models:
                scores = np.column_stack([scores, model.score(sets, scores)])
            found.append(1 / (1 + np.exp(-scores)))
        return np.concatenate(found)


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Words (distinct hashes) and labels of about ``rows`` labelled documents: low_quality and toxic as 0 or 1."""
    labelled = labels.where("quality is not null and toxic is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The chosen labels are bounded by ``rows``, whatever the size of the corpus.
    known = F.broadcast(chosen.select("doc_id", (1 - F.col("quality")).cast("int").alias("low_quality"), F.col("toxic").cast("int")))

    @F.arrow_udf("array<bigint>")
    def word_set(texts: pa.Array) -> pa.Array:
        words, counts = word_hashes(*utf8(texts))
        sets = [np.unique(own).view(np.int64) for own in np.split(words, np.cumsum(counts)[:-1])]
        return pa.array(sets, pa.list_(pa.int64()))

    return docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", word_set("text").alias("words"), *CATEGORIES)


def _fitted(rows: pa.Table) -> Chain | None:
    """The chain for the sample's documents; None if they are all toxic or all not."""
    rows = rows.sort_by("doc_id").combine_chunks()
    labels = np.column_stack([rows[name].to_numpy() for name in CATEGORIES]).astype(float)
    if len(np.unique(labels[:, -1])) < 2:
        return None
    sizes = rows["words"].combine_chunks().value_lengths().to_numpy()
    words = rows["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    vocabulary, column, documents = np.unique(words, return_inverse=True, return_counts=True)
    used = (documents >= WORD_DOCUMENTS) & (documents <= max(WORD_DOCUMENTS, WORD_SHARE * len(rows)))
    own = used[column]
    sets = WordSets(np.repeat(np.arange(len(rows)), sizes)[own], (np.cumsum(used) - 1)[column[own]], len(rows))
    return Chain(vocabulary[used], sets, labels)


def fit_chain(sample: DataFrame) -> Chain | None:
    """Fit the chain in one task, which the bounded ``sample`` fits, and fetch the model."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        chain = _fitted(pa.Table.from_batches(held)) if held else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(chain)], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else None


def toxicity_scores(chain: Chain | None) -> Callable[[str], Column]:
    """A column function of a text: its probability for each category, or nulls without a chain."""
    if chain is None:
        return lambda _: F.struct(*[F.lit(None).cast("double").alias(name) for name in CATEGORIES])
    shared = SparkSession.active().sparkContext.broadcast(chain)

    @F.arrow_udf(", ".join(f"{name} double" for name in CATEGORIES))
    def score(texts: pa.Array) -> pa.Array:
        columns = [pa.array(column) for column in shared.value.probabilities(texts).T]
        return pa.StructArray.from_arrays(columns, list(CATEGORIES))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each document (a struct of all its columns) with p_low_quality, p_toxic and toxic.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a null are not
    used.  Null and empty texts are scored as texts without words; rows may
    repeat.  If no document is labelled, or all have the same label, there is
    nothing to learn: the probabilities are null and no document is toxic.  A text
    is held whole in one task, with a hash of each of its words.
    """
    score = toxicity_scores(fit_chain(training_sample(docs, labels)))
    scored = docs.select(F.struct("*").alias("document"), score("text").alias("scores"))
    return scored.select(
        "document",
        *[F.col(f"scores.{name}").alias(f"p_{name}") for name in CATEGORIES],
        F.coalesce(F.col("scores.toxic") >= threshold, F.lit(False)).alias("toxic"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity verdict for every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, load_table(spark, tables_dir, "labels"))
    return scored.select("document.doc_id", "p_low_quality", "p_toxic", "toxic")
