"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint's bits are majority votes of the hashes of a text's shingles.
Fingerprints that differ in few bits are found by walking a binary trie
against itself: pairs of nodes descend together, add up the bits in which
they differ, and are dropped when that exceeds the allowed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm.common import row_slices, utf8, written
from ranksmith.llm.components import connected_components
from ranksmith.session import load_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Node pairs that are expanded at a time.
_FRONT = 1 << 18


def _shingle_hashes(text: bytes, size: int) -> list[bytes]:
    """The xxHash64 of each run of ``size`` words, or of the whole text if it has fewer."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    size = min(size, len(words))
    shingles = zip(*[words[k : len(words) - size + k + 1] for k in range(size)], strict=True)
    return list(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit fingerprint of each text (as a signed integer)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(1))
            found = np.zeros(batch.num_rows, np.uint64)
            for first, last in row_slices(np.diff(offsets)):
                hashes = [_shingle_hashes(data[offsets[r] : offsets[r + 1]].tobytes(), shingle_words) for r in range(first, last)]
                counts = np.array([len(one) for one in hashes])
                every = np.frombuffer(b"".join(chain.from_iterable(hashes)), np.uint8).reshape(-1, 8)
                texts = np.split(np.unpackbits(every, axis=1), np.cumsum(counts)[:-1])
                votes = np.array([bits.sum(axis=0, dtype=np.int64) for bits in texts])
                won = 2 * votes > counts[:, None]
                found[first:last] = np.packbits(won, axis=1).view(">u8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.mapInArrow(vote, "doc_id bigint, fingerprint bigint")


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a`` and ``b``, pair by pair; a set's label is its smallest place."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels != (shorter := labels[labels])).any():
            labels = shorter


def trie_components(values: np.ndarray, max_bits: int, same_top: int = 0) -> np.ndarray:
    """For each of the sorted, distinct ``values``: the first place in its chain of links.

    Values are linked if they differ in at most ``max_bits`` bits and agree in
    the ``same_top`` highest.  A trie node is a range of places.  Links of one
    bit come first, then of two and so on; node pairs that are already in one
    component are not entered again, so a dense group of near copies costs far
    less than all of its pairs.
    """
    labels = np.arange(len(values))
    tops = values >> np.uint64(64 - same_top) if same_top else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.append(True, tops[1:] != tops[:-1]))
    stops = np.append(starts[1:], len(values))
    wide = stops - starts > 1
    for allowed in range(1, max_bits + 1):
        changes = np.flatnonzero(np.append(labels[1:] != labels[:-1], True))
        same_until = changes[np.searchsorted(changes, np.arange(len(values)))] + 1
        first, last = starts[wide], stops[wide]
        stack = [(same_top, np.stack([first, last, first, last, np.zeros_like(first)], axis=1))]
        while stack:
            depth, pairs = stack.pop()
            if len(pairs) > _FRONT:
                stack.append((depth, pairs[_FRONT:]))
                pairs = pairs[:_FRONT]
            a, a_end, b, b_end, differ = pairs.T
            one = (a_end - a == 1) & (b_end - b == 1)
            if one.any():
                near = np.bitwise_count(values[a[one]] ^ values[b[one]]) <= allowed
                labels = _join_labels(labels, a[one][near], b[one][near])
            joined = (labels[a] == labels[b]) & (same_until[a] >= a_end) & (same_until[b] >= b_end)
            a, a_end, b, b_end, differ = pairs[~one & ~joined].T
            if not len(a):
                continue
            bit = np.uint64(1 << (63 - depth))
            above = ~(bit | (bit - np.uint64(1)))
            a_cut = np.clip(np.searchsorted(values, (values[a] & above) | bit), a, a_end)
            b_cut = np.clip(np.searchsorted(values, (values[b] & above) | bit), b, b_end)
            children = np.concatenate(
                [
                    np.stack([a, a_cut, b, b_cut, differ], axis=1),
                    np.stack([a_cut, a_end, b_cut, b_end, differ], axis=1),
                    np.stack([a, a_cut, b_cut, b_end, differ + 1], axis=1),
                    np.stack([a_cut, a_end, b, b_cut, differ + 1], axis=1)[a != b],
                ]
            )
            a, a_end, b, b_end, differ = children.T
            single = (a == b) & (a_end - a == 1)
            stack.append((depth + 1, children[(a < a_end) & (b < b_end) & (differ <= allowed) & ~single]))
    return labels


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` bits, few for each: columns a and b.

    If two fingerprints differ in at most ``max_bits`` bits, one of ``max_bits`` + 1
    blocks of bits is the same in both.  Each fingerprint goes to one trie for
    each block, rotated so that the block comes first; tries are dealt out by it.
    """
    bounds = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    n_tries = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = []
    for start, stop in zip(bounds, bounds[1:], strict=False):
        turned = F.expr(f"(fingerprint << {start}) | shiftrightunsigned(fingerprint, {64 - start})") if start else F.col("fingerprint")
        top = F.shiftrightunsigned(turned, 64 - (stop - start))
        turns.append(F.struct(F.lit(start).alias("start"), F.lit(stop - start).alias("width"), turned.alias("turned"), top.alias("top")))

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        start, width = int(frame["start"].iloc[0]), int(frame["width"].iloc[0])
        values = np.sort(frame["turned"].to_numpy().view(np.uint64))
        labels = trie_components(values, max_bits, width)
        linked = np.flatnonzero(labels != np.arange(len(values)))
        back = (values >> np.uint64(start)) | (values << np.uint64(64 - start)) if start else values
        back = back.view(np.int64)
        return pd.DataFrame({"a": back[linked], "b": back[labels[linked]]})

    return (
        prints.select("fingerprint").distinct().select(F.explode(F.array(*turns)).alias("t")).select("t.*")
        .groupBy("start", F.pmod(F.xxhash64("top"), F.lit(n_tries)).alias("trie"))
        .applyInPandas(links, "a bigint, b bigint")
    )


def near_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document: doc_id, fingerprint, component (a fingerprint that names the group) and component_id."""
    plain = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    prints = written(fingerprints(plain, shingle_words), "fingerprints")
    groups = connected_components(near_links(prints, max_bits))
    grouped = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", "fingerprint", "component", "component_id")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document: doc_id, fingerprint (hexadecimal) and component_id.

    Words are separated by ASCII white space and compared without ASCII case; a
    text of fewer words than a shingle is one shingle.  Null and empty texts have
    fingerprint 0, which is linked like any other.  component_id is the smallest
    id that a document reaches over links; it is null if all ids there are.
    Repeated rows stay; other columns are ignored.  A text is held whole in one task,
    with the hashes of all its shingles.
    """
    return near_groups(docs, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of four-word shingles are within four bits."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))
