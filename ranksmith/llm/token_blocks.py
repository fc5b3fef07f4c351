"""Token-id files in patched frame-of-reference blocks.

A file image is a run of documents cut into blocks of 256 ids.  Each block
stores its smallest id once and the differences from it in as few bits as a
chosen share of them needs; the differences that need more keep their low
bits in place and their high bits in an exception list.  The start of every
block's bits is indexed, so a reader can decode any range of blocks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranksmith.llm.common import written
from ranksmith.llm.tokens import encoded_slices, vocabulary_path
from ranksmith.session import load_table

BLOCK = 256
#: Share of a block's differences that must fit the packed width.
FITTING_SHARE = 0.9

_FILE_SCHEMA = "part int, image int, ids_before bigint, doc_ids array<bigint>, doc_tokens array<bigint>, payload binary"


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` unsigned 32-bit values as rows of packed bytes, ``width`` bits each."""
    every = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(*values.shape, 4), axis=-1, bitorder="little")
    return np.packbits(every[..., :width].reshape(len(values), -1), axis=-1, bitorder="little")


def _values(packed: np.ndarray, width: int) -> np.ndarray:
    every = np.zeros((len(packed), BLOCK, 32), np.uint8)
    every[..., :width] = np.unpackbits(packed, axis=-1, bitorder="little").reshape(len(packed), BLOCK, width)
    return np.packbits(every, axis=-1, bitorder="little").view("<u4")[..., 0]


def encode_blocks(ids: np.ndarray) -> bytes:
    """The file image of unsigned 32-bit ``ids`` (at least none)."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.zeros(n_blocks * BLOCK, np.uint32)
    blocks[: len(ids)] = ids
    blocks[len(ids) :] = ids[-1] if len(ids) else 0
    blocks = blocks.reshape(n_blocks, BLOCK)
    base = blocks.min(axis=1, initial=2**32 - 1)
    above = blocks - base[:, None]
    needed = np.frexp(above.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(needed, axis=1)[:, int(np.ceil(FITTING_SHARE * BLOCK)) - 1] if n_blocks else needed[:, :0].ravel()
    row, place = np.nonzero(needed > width[:, None])
    high = above[row, place] >> width[row].astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * BLOCK // 8)])
    body = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        body[starts[of][:, None] + np.arange(w * BLOCK // 8)] = _bits(above[of], w)
    parts = (
        (np.array([len(ids), len(row)]), "<u8"), (base, "<u4"), (width, "u1"), (starts, "<u8"),
        (np.bincount(row, minlength=n_blocks), "<u2"), (place, "<u2"), (high, "<u4"), (body, "u1"),
    )
    return b"".join(values.astype(kind).tobytes() for values, kind in parts)


def decode_blocks(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (excluded; all by default) of a file image."""
    at = 0

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, count, at)
        at += found.nbytes
        return found

    n_ids, n_high = map(int, take(2, "<u8"))
    n_blocks = -(-n_ids // BLOCK)
    base, width, starts = take(n_blocks, "<u4"), take(n_blocks, "u1"), take(n_blocks + 1, "<u8").astype(np.int64)
    n_exceptions, place, high = take(n_blocks, "<u2"), take(n_high, "<u2"), take(n_high, "<u4")
    body = np.frombuffer(payload, np.uint8, offset=at) if at < len(payload) else np.empty(0, np.uint8)
    last = n_blocks if last is None else min(last, n_blocks)
    blocks = np.zeros((max(0, last - first), BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        if w:
            of = first + np.flatnonzero(width[first:last] == w)
            blocks[of - first] = _values(body[starts[of][:, None] + np.arange(w * BLOCK // 8)], w)
    row = np.repeat(np.arange(n_blocks), n_exceptions)
    own = (row >= first) & (row < last)
    blocks[row[own] - first, place[own]] |= high[own] << width[row[own]].astype(np.uint32)
    return (blocks + base[first:last, None]).ravel()[: max(0, n_ids - first * BLOCK)]


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    image_ids: int = 1 << 18,
) -> DataFrame:
    """Encode whole texts, and write file images of about ``image_ids`` ids in ascending id order.

    Each document ends with ``end_id``.  A null or empty text is that id alone;
    null ids come first; rows with equal ids stand side by side in any order.
    Other columns are ignored.  A document is never split over images, so the longest
    one must fit a task.  Returns the written table: part (the place of
    its range of ids), image, ids_before (ids of the part before the image),
    doc_ids, doc_tokens and the payload.  Images hold whole documents.
    """

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, image, before = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def full() -> pa.RecordBatch:
            nonlocal image, before, names, held
            ids = np.concatenate(held)
            row = [part], [image], [before], [names], [[len(one) for one in held]], [encode_blocks(ids)]
            image, before, names, held = image + 1, before + len(ids), [], []
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            columns = [pa.array(value, kind) for value, kind in zip(row, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["part", "image", "ids_before", "doc_ids", "doc_tokens", "payload"])

        size = 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, encoded in encoded_slices(batch.column(1), tokenizer, end_id):
                for row, ids in enumerate(encoded, first):
                    names.append(doc_ids[row])
                    held.append(ids)
                    size += len(ids)
                    if size >= image_ids:
                        yield full()
                        size = 0
        if held:
            yield full()

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return written(ordered.mapInArrow(images, _FILE_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of ``write_token_files``, decoded from its image.

    Returns doc_id, start (ids of all documents before it) and ids (binary,
    little-endian unsigned 32-bit integers).
    """
    parts = files.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of ids, so no more rows than the write had tasks.
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, sizes, payload = (column[row].as_py() for column in batch.columns)
                ids = decode_blocks(payload)
                ends = np.cumsum(sizes)
                texts = [ids[end - size : end].astype("<u4").tobytes() for size, end in zip(sizes, ends, strict=True)]
                columns = pa.array(names, pa.int64()), pa.array(start + ends - sizes, pa.int64()), pa.array(texts, pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "start", "ids"])

    located = files.join(F.broadcast(offsets), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "doc_tokens", "payload"
    )
    return located.mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def document_checksums(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report place, size and CRC-32 as read back."""
    files = write_token_files(load_table(spark, tables_dir, "documents"), tokenizer or vocabulary_path())
    return read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
