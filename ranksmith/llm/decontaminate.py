"""Finding benchmark passages in training documents by winnowing.

Every window of thirteen words is represented by the smallest hash among its
five-word grams.  Equal windows have equal smallest grams, so a window of a
document can only occur in a benchmark item that has the same representative:
no shared span of thirteen words is missed.  Windows whose representative is
known are then compared as a whole, and the words of those that occur count
as hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ranksmith.llm.common import row_slices, utf8, written
from ranksmith.llm.rolling import Windows
from ranksmith.llm.words import HashTable, word_hashes
from ranksmith.session import load_table

WINDOW = 13
GRAM = 5
#: Bytes of benchmark text that are held in each task at a time.
BLOCK_BYTES = 64 << 20

_HITS = "n_words bigint, n_hit bigint, covered binary, items array<string>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _inside_rows(counts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Whether the window of ``length`` words at each of ``n`` places stays in its row."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(n) + length <= ends[:n]


class BenchmarkIndex:
    """Windows of a block of benchmark items: by length, hashes and the items that have them."""

    def __init__(self, items: list[tuple[str, str]]):
        words, counts = word_hashes(*utf8(pa.array([text for _, text in items], pa.string())))
        self.names = np.array([name for name, _ in items], object)
        grams = Windows(words)
        row = np.repeat(np.arange(len(items)), counts)
        size = np.minimum(counts, WINDOW)[row]
        place = np.flatnonzero(np.arange(len(words)) + size <= np.cumsum(counts)[row])
        self.by_length: dict[int, tuple[HashTable, np.ndarray, np.ndarray]] = {}
        for length in np.unique(size[place]).tolist():
            own = place[size[place] == length]
            pairs = np.unique(np.rec.fromarrays([grams.at(own, length), row[own]], names="key,item"))
            keys, first = np.unique(pairs["key"], return_index=True)
            self.by_length[length] = HashTable(keys), np.append(first, len(pairs)), pairs["item"]
        # A full window's representative is the smallest of its grams.
        full = place[size[place] == WINDOW]
        smallest = _sliding_min(grams.every(GRAM), WINDOW - GRAM + 1)
        self.representatives = HashTable(np.unique(smallest[full])) if len(full) else None

    def search(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[set[str]]]]:
        """For runs of rows: words by row, whether each word is hit, and the items found by row."""
        offsets, data = utf8(texts)
        for first, last in row_slices(np.diff(offsets)):
            bounds = offsets[first : last + 1]
            words, counts = word_hashes(bounds, data[bounds[0] : bounds[-1]])
            row = np.repeat(np.arange(last - first), counts)
            grams = Windows(words)
            edges = np.zeros(len(words) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(last - first)]
            for length, (table, first_item, item) in self.by_length.items():
                if len(words) < length:
                    continue
                if length == WINDOW:
                    smallest = _sliding_min(grams.every(GRAM), WINDOW - GRAM + 1)
                    near, _ = self.representatives.rows(smallest)
                    at, key = table.rows(grams.at(near, length))
                    at = near[at]
                else:
                    at, key = table.rows(grams.every(length))
                own = _inside_rows(counts, length, len(words))[at]
                at, key = at[own], key[own]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                for r, k in np.unique(np.stack([row[at], key], axis=1), axis=0).tolist():
                    items[r].update(self.names[item[first_item[k] : first_item[k + 1]]])
            yield counts, np.cumsum(edges[:-1]) > 0, items


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size (one item at least)."""
    held: list[tuple[str, str]] = []
    size = 0
    for name, text in benchmark.toLocalIterator():
        if held and size + len(text) > block_bytes:
            yield held
            held, size = [], 0
        held.append((name, text))
        size += len(text)
    yield held


def _search(index: Broadcast[BenchmarkIndex]) -> Callable[..., Column]:
    """A column function that adds what is found in ``index`` to earlier finds."""

    @F.arrow_udf(_HITS)
    def search(texts: pa.Array, covered: pa.Array, known: pa.Array) -> pa.Array:
        before, names = covered.to_pylist(), known.to_pylist()
        n_words, n_hit, bits, items = [], [], [], []
        row = 0
        for counts, hit, by_row in index.value.search(texts):
            ends = np.cumsum(counts)
            for count, end, own in zip(counts.tolist(), ends.tolist(), by_row, strict=True):
                words = hit[end - count : end]
                if before[row]:
                    words = words | np.unpackbits(np.frombuffer(before[row], np.uint8), count=count).astype(bool)
                n_words.append(count)
                n_hit.append(int(np.count_nonzero(words)))
                bits.append(np.packbits(words).tobytes() if n_hit[-1] else None)
                items.append(sorted(own.union(names[row] or ())))
                row += 1
        columns = pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(bits, pa.binary())
        return pa.StructArray.from_arrays(
            [*columns, pa.array(items, pa.list_(pa.string()))], ["n_words", "n_hit", "covered", "items"]
        )

    return search


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    result: str = "hits",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct of n_words, n_hit (words inside benchmark passages), covered and items to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case.  A passage is thirteen words of an item in a row, or all
    words of a shorter item.  Null and empty texts have no words; items without
    words or without an id are ignored; rows may repeat and all columns of
    ``docs`` pass through, except one that is named like ``result``.  A text is held
    whole in one task, with a hash of each of its words.

    The benchmark is a stated set of queries: it is searched in blocks of
    ``block_bytes``, each in one pass over the documents without a shuffle.
    ``covered`` has a bit for each word, through which the passes add up.
    """
    items = benchmark.select(F.col(item_id_col).cast("string"), F.col(item_text_col).alias("text")).dropna()
    found = docs.withColumn(result, F.lit(None).cast(StructType.fromDDL(_HITS)))
    for number, block in enumerate(_blocks(items, block_bytes)):
        if number:
            found = written(found, "benchmark-hits")
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(block))

        found = found.withColumn(result, _search(index)(text_col, f"{result}.covered", f"{result}.items"))
    return found


def is_contaminated(hits: str = "hits"):
    """True where benchmark passages cover a twentieth of the words or more."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, load_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
