"""Removing byte strings that occur twice, with a difference cover of the suffixes.

Sorting every suffix of a corpus is out of reach, and only the first 400 bytes
of each matter.  So this works as difference-cover suffix sorting does, but goes
on only where suffixes are still tied:

1. Suffixes at chosen places modulo 307 are sorted by their first 94 bytes.  Any
   two places have a common distance of less than 307 to two chosen ones, so a
   string of 400 bytes that occurs twice always shows as two tied neighbours.
2. Tied suffixes get new names, for longer strings, and are sorted again.  If all
   that a copy through them can reach is tied as well, they are done.
3. The other suffixes near those that are still undecided, at chosen places or
   not, are merged into one order by their first 400 bytes, and neighbours with
   equal ones are copies.

Names are fingerprints, and the order is that of names and not of the alphabet:
it puts equal strings next to each other just the same.  Fingerprints of longer
strings follow from running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.llm.common import ScratchTables, row_slices, utf8
from ranksmith.llm.rolling import Windows, byte_values, mixed
from ranksmith.session import load_table

COPY_BYTES = 400

#: A difference cover modulo PERIOD: every remainder is the difference of two of these.
PERIOD = 307
COVER = (0, 1, 3, 44, 56, 61, 67, 75, 82, 91, 95, 124, 160, 178, 200, 210, 237, 262)

#: The copies through one suffix are told apart in runs of so many starts.
RUN = 77
#: Single strings are compared in so many rounds.
TURNS = 2

_NAMES = "name bigint, second_name bigint, seen tinyint, doc_id bigint, place bigint, anchor bigint"


def _named(names: np.ndarray, second: np.ndarray, docs: np.ndarray, place: np.ndarray, anchor: np.ndarray) -> pa.RecordBatch:
    """Rows that ask for equal names elsewhere.

    Names that repeat within the batch are known to repeat.  Only one row of each
    keeps its name (``seen`` is 1), so that a string which many documents share sends
    few rows to the task that has its name; the others get a name of their own (2).
    """
    order = np.lexsort((second, names))
    same = (names[order][1:] == names[order][:-1]) & (second[order][1:] == second[order][:-1])
    seen = np.zeros(len(names), np.int8)
    seen[order[:-1][same]] = 1
    seen[order[1:][same]] = 2
    own = mixed(docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64))
    columns = np.where(seen == 2, own, names).view(np.int64), second.view(np.int64), seen, docs, place, anchor.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], [part.split()[0] for part in _NAMES.split(", ")])


def _compared(rows: DataFrame, copies_only: bool = True, keys: tuple[str, ...] = ("name", "second_name")) -> DataFrame:
    """Sort the strings of the whole corpus by name and compare each with its neighbours.

    Gives doc_id and place of those with a copy; or, without ``copies_only``, of all, with
    ``anchor``, ``repeats`` (a neighbour has the same name) and ``speaks`` (first of its name).
    Names are spread evenly, so equal slices of their values are the ranges of the sort,
    and no sample has to find them.
    A single key sorts faster, and is enough where a false tie is found out later.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_of_names = F.expr(f"cast(shiftright(shiftrightunsigned(name, 32) * {ranges}L, 32) as int)")

    def judged(batch: pa.RecordBatch, as_previous: np.ndarray, as_next: np.ndarray) -> pa.RecordBatch:
        seen = batch.column("seen").to_numpy()
        repeats, speaks = (seen > 0) | as_previous | as_next, (seen < 2) & ~as_previous
        if copies_only:
            return batch.select(["doc_id", "place"]).filter(pa.array(repeats))
        columns = [batch.column(name) for name in ("doc_id", "place", "anchor")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(repeats), pa.array(speaks)], ["doc_id", "place", "anchor", "repeats", "speaks"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_as_previous = None, np.zeros(1, bool)  # a batch's last row waits for the first of the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.concat_batches([last, batch]) if last else batch
            names = [batch.column(key).to_numpy() for key in keys]
            as_next = np.logical_and.reduce([name[1:] == name[:-1] for name in names])
            as_previous = np.concatenate([last_as_previous, as_next])
            yield judged(batch.slice(0, len(as_next)), as_previous[:-1], as_next)
            last, last_as_previous = batch.slice(len(as_next)), as_previous[-1:]
        if last:
            yield judged(last, last_as_previous, np.zeros(1, bool))

    needed = [*keys, "seen", "doc_id", "place", *([] if copies_only else ["anchor"])]
    ordered = rows.select(needed).repartitionById(ranges, slice_of_names).sortWithinPartitions(*keys)
    return ordered.mapInArrow(neighbours, "doc_id bigint, place bigint" + ("" if copies_only else ", anchor bigint, repeats boolean, speaks boolean"))


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """The places of the rows, gathered for each document."""
    return rows.groupBy("doc_id").agg(F.collect_set("place").alias(name))


def cover_suffixes(docs: DataFrame, copy_bytes: int) -> DataFrame:
    """Suffixes at the places of the difference cover, named by their first bytes."""
    name_bytes = copy_bytes - PERIOD + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(1)
        cover = np.array(COVER)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offsets, data = utf8(batch.column(1))
            sizes = np.diff(offsets)
            longest = int(sizes.max(initial=0))
            places = (np.arange(0, longest + PERIOD, PERIOD)[:, None] + cover).ravel()
            counts = np.where(sizes >= copy_bytes, np.searchsorted(places, sizes - name_bytes, "right"), 0)
            starts = [places[:count] for count in counts.tolist()]
            names = [np.empty(0, np.uint64)]
            for first, last in row_slices(sizes):
                windows = Windows(values[data[offsets[first] : offsets[last]]])
                here = np.concatenate([starts[row] + (offsets[row] - offsets[first]) for row in range(first, last)])
                names.append(windows.at(here, name_bytes))
            start = np.concatenate([np.empty(0, np.int64), *starts])
            name = np.concatenate(names)
            yield _named(name, np.zeros_like(name), np.repeat(ids, counts), start, np.zeros_like(name))

    return docs.mapInArrow(sample, _NAMES)


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _marked(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(stops, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _places(column: pa.Array, row: int) -> np.ndarray:
    """A row's array of places, in order; null has none."""
    return np.sort(column[row].values.to_numpy()) if column[row].is_valid else np.empty(0, np.int64)


def _strings(suspects: DataFrame, copy_bytes: int, kind: str, turn: int = 0, turns: int = 1) -> DataFrame:
    """Strings of each text that its ``places`` point at, by name.

    "around": all bytes that a copy through a suspect suffix can reach.
    "run": the copies through a suffix start in one of four runs of places; all
    bytes that the copies of a run reach.
    "single": every string of ``copy_bytes`` that starts in a run.

    For the first two, the name also tells where in the bytes the copies start, as
    texts may end before them, and ``anchor`` names the bytes that all copies share.
    Only names that are ``turn`` modulo ``turns`` are given.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_values, second_values = byte_values(1), byte_values(2)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offsets, data = utf8(batch.column(1))
            parts: list[tuple[np.ndarray, ...]] = []
            held = 0
            for row in range(batch.num_rows):
                text, place = data[offsets[row] : offsets[row + 1]], _places(batch.column(2), row)
                first, second = Windows(first_values[text]), Windows(second_values[text])
                last = len(text) - copy_bytes  # where the last string starts
                anchor, inside = np.uint64(0), np.uint64(0)
                if kind == "single":
                    start = place = np.flatnonzero(_marked(last + 1, place, place + RUN))
                    stop = start + copy_bytes
                else:
                    width, begin = PERIOD, place - PERIOD + 1
                    if kind == "run":
                        width, begin = RUN, np.unique(begin[:, None] + RUN * np.arange(-(-PERIOD // RUN)))
                        place = begin = begin[(begin + RUN > 0) & (begin <= last)]
                    start, stop = np.maximum(begin, 0), np.minimum(begin + width - 1 + copy_bytes, len(text))
                    anchor, inside = first.at(begin + width - 1, copy_bytes - width + 1), mixed((begin + width - start).astype(np.uint64))
                names = first.at(start, stop - start) ^ inside
                columns = names, second.at(start, stop - start) ^ inside, np.full(len(place), ids[row]), place, np.broadcast_to(anchor, place.shape)
                if turns > 1:
                    now = names % np.uint64(turns) == turn
                    columns = tuple(column[now] for column in columns)
                parts.append(columns)
                held += len(columns[0])
                if held > 1 << 20:
                    yield _named(*map(np.concatenate, zip(*parts, strict=True)))
                    parts, held = [], 0
            if held:
                yield _named(*map(np.concatenate, zip(*parts, strict=True)))

    return suspects.select("doc_id", "text", "places").where("places is not null").mapInArrow(strings, _NAMES)


def _undecided(strings: DataFrame) -> DataFrame:
    """Strings without an equal one, and one of each equal ones that shares its ``anchor`` with them."""
    alone = strings.where("not repeats")
    return alone.unionByName(strings.where("repeats and speaks").join(alone.select("anchor").distinct(), "anchor", "left_semi"))


def _with_tied_anchor(strings: DataFrame) -> DataFrame:
    """The strings whose ``anchor`` another one has too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, place, anchor = (column.to_numpy() for column in batch.columns)
            yield _named(anchor.view(np.uint64), np.zeros(len(anchor), np.uint64), docs, place, anchor)

    return _compared(strings.select("doc_id", "place", "anchor").mapInArrow(anchors, _NAMES), keys=("name",))


def _cut(suspects: DataFrame, copy_bytes: int) -> DataFrame:
    """What is left of each suspect document without its copied bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(1))
            rows = []
            for row in range(batch.num_rows):
                text = data[offsets[row] : offsets[row + 1]]
                around, runs, single = (_places(batch.column(k), row) for k in (2, 3, 4))
                starts = np.concatenate([around - PERIOD + 1, runs, single])
                copied = _marked(len(text), starts, np.concatenate([around, runs + RUN - 1, single]) + copy_bytes)
                kept = text[~copied].tobytes()
                rows.append((len(text), len(text) - len(kept), len(_ranges(copied)[0]), kept, hashlib.sha256(kept).hexdigest()))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return suspects.select("doc_id", "text", "found", "runs", "singles").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    )


def remove_copies(docs: DataFrame, copy_bytes: int = COPY_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that a string of ``copy_bytes`` (over 307) covers which starts anywhere else too.

    Texts are compared as UTF-8 bytes as they come in; all occurrences go, in the
    same document as well, and none crosses documents.  A null text is empty.
    Repeated rows are copies of each other.  Different texts must have different
    ids; a row without an id is compared with nothing and stays whole.  Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (binary) and
    kept_sha256; other columns are ignored.  A text is held whole, with several
    8-byte numbers for each of its bytes, so the longest one must fit a task that way.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = _compared(cover_suffixes(plain.where("doc_id is not null"), copy_bytes), keys=("name",))
    tables = ScratchTables(docs.sparkSession)
    places = tables.write(_by_document(named, "places"), "copied-places")
    # Each text moves once, to meet its suspect places.
    suspects = tables.write(plain.join(places, "doc_id", "left"), "texts-with-places")
    tables.drop("copied-places")
    clear = suspects.where("places is null").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"),
        F.encode("text", "UTF-8").alias("kept"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
    suspects = suspects.where("places is not null")
    around = tables.write(_compared(_strings(suspects, copy_bytes, "around"), copies_only=False), "copied-surroundings")
    # What repeats with all its surroundings is done.  Elsewhere shorter runs of starts decide, and then single
    # strings; of equal ones, one is enough to compare with, and only where something is undecided.
    found = _by_document(around.where("repeats"), "found").join(_by_document(_undecided(around), "places"), "doc_id", "full")
    suspects = tables.write(suspects.drop("places").join(found, "doc_id", "left"), "texts-with-surroundings")
    tables.drop("copied-surroundings")
    runs = tables.write(_compared(_strings(suspects, copy_bytes, "run"), copies_only=False), "copied-runs")
    found = _by_document(runs.where("repeats"), "runs").join(_by_document(_with_tied_anchor(_undecided(runs)), "places"), "doc_id", "full")
    suspects = tables.write(suspects.drop("places").join(found, "doc_id", "left"), "texts-with-runs")
    tables.drop("copied-runs")
    tables.drop("texts-with-surroundings")
    # Single strings are the most rows by far; taking them in turns bounds what is on disk at a time.
    turns = [
        tables.write(
            _by_document(_compared(_strings(suspects, copy_bytes, "single", turn, TURNS)), "part"), f"copied-strings-{turn}"
        )
        for turn in range(TURNS)
    ]
    single = reduce(DataFrame.unionByName, turns).groupBy("doc_id").agg(F.flatten(F.collect_list("part")).alias("singles"))
    return clear.unionByName(_cut(suspects.join(single, "doc_id", "left"), copy_bytes))


def documents_without_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur twice."""
    return remove_copies(load_table(spark, tables_dir, "documents")).drop("kept")
