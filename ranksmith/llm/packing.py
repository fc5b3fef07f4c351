"""Packing documents into training sequences of a fixed length.

The histogram of piece lengths is small whatever the corpus, so the packing
is planned on it alone: enumerate the patterns of up to three lengths that
fill a sequence exactly, fit how often each is used to the histogram by
non-negative least squares, round down, and give the pieces left over the
tightest open sequence (longest first).  The plan then places every piece by
its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm.common import written
from ranksmith.llm.tokens import encoded_slices, vocabulary_path
from ranksmith.operators.ordering import with_row_index
from ranksmith.session import load_table

SEQUENCE_TOKENS = 1024
END_ID = 2

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Encode each whole text, end it with ``end_id``, and cut what exceeds ``size``; the first piece takes the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, encoded in encoded_slices(batch.column(1), tokenizer, end_id):
                rows = []
                for row, ids in enumerate(encoded, first):
                    bounds = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    rows += [
                        (doc_ids[row], piece, low, high - low, zlib.crc32(ids[low:high]))
                        for piece, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False))
                    ]
                columns = zip(*rows, strict=True)
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, _PIECE_SCHEMA)


def full_patterns(size: int) -> np.ndarray:
    """All sets of one to three lengths that add up to ``size``, ascending, filled up with 0 in front."""
    low = np.arange(size // 3 + 1)[:, None]
    middle = np.arange(size // 2 + 1)[None, :]
    low, middle = np.nonzero((low <= middle) & (size - low - middle >= middle) & ((low > 0) | (middle >= 0)))
    return np.stack([low, middle, size - low - middle], axis=1)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often each pattern is used so that the lengths add up to ``counts``.

    Accelerated projected gradient steps; the matrix stays implicit, as each
    pattern touches at most three lengths.
    """
    used = patterns > 0

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(counts))

    def gradient(x: np.ndarray) -> np.ndarray:
        return ((lengths(x) - counts)[patterns] * used).sum(axis=1)

    # No eigenvalue of the implicit matrix exceeds its largest row sum.
    bound = (lengths(np.ones(len(patterns)))[patterns] * used).sum(axis=1).max()
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - gradient(ahead) / bound)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, for ``counts`` pieces by length (index 0 unused)."""
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan: Counter[tuple[int, ...]] = Counter()
    patterns = full_patterns(size)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if len(patterns):
        repeats = np.floor(fitted_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
            pattern = Counter(length for length in patterns[k].tolist() if length)
            fits = min(int(repeats[k]), *(int(left[length]) // times for length, times in pattern.items()))
            if fits > 0:
                plan[tuple(sorted(pattern.elements(), reverse=True))] += fits
                for length, times in pattern.items():
                    left[length] -= fits * times
    # Best fit for the rest: sequences with the same content are handled together.
    open_by_room: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    for length in range(size, 0, -1):
        while left[length]:
            room = next((r for r in range(length, size) if open_by_room[r]), None)
            if room is None:
                content, there = (), int(left[length])
                room = size
            else:
                content, there = open_by_room[room].popitem()
            times = min(room // length, int(left[length]))
            moved = min(there, int(left[length]) // times)
            if content and there > moved:
                open_by_room[room][content] += there - moved
            open_by_room[room - times * length][content + (length,) * times] += moved
            left[length] -= moved * times
    for contents in open_by_room.values():
        plan.update(contents)
    return sorted(plan.items(), reverse=True)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every piece of every document a sequence and a place in it.

    Only documents of more than ``size`` tokens are cut.  A null or empty text
    is its end id alone.  Rows with equal or null ids are documents of their
    own; other columns are ignored; no rows give no rows.  A text is encoded
    whole, so the longest one must fit a task.  Returns doc_id,
    piece, start (in the document's ids), length, ids_crc32, sequence_id and
    offset; the pieces of a sequence stand without gaps from 0.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(token_pieces(plain, tokenizer, size, end_id), "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    slots = []
    taken = np.zeros(size + 1, np.int64)
    first_sequence = 0
    for pattern, repeats in packing_plan(counts):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], first_sequence, offset))
            taken[length] += repeats
            offset += length
        first_sequence += repeats
    slots.sort()
    lengths, starts, sequences, offsets = np.array(slots, np.int64).reshape(-1, 4).T
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]  # pieces of lesser length
    slot_starts = before[lengths] + starts

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = frame.pop("number").to_numpy()
            slot = np.searchsorted(slot_starts, number, "right") - 1
            yield frame.assign(sequence_id=sequences[slot] + number - slot_starts[slot], offset=offsets[slot])

    numbered, _ = with_row_index(pieces, ["length", "doc_id", "piece"], "number")
    return numbered.mapInPandas(place, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(load_table(spark, tables_dir, "documents"), tokenizer or vocabulary_path())
