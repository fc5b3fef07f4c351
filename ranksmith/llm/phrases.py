"""Mining phrases whose words occur together far more often than apart.

Each shard of texts gets an index that finds all of its phrases with their
numbers of occurrences; sums over the shards decide.  A phrase can only be
frequent if its parts are, so lengths are searched one after the other, and a
filter of fixed size tells each shard which parts are worth extending.  The
filter may let rare parts pass, which costs time, but never holds back a
frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranksmith.llm.common import row_slices, utf8, written
from ranksmith.llm.rolling import Windows, byte_values, mixed
from ranksmith.llm.word_index import WordIndex
from ranksmith.session import load_table

#: Bytes of text that share one index, which takes a worker about 25 times as much memory.
SHARD_BYTES = 4 << 20
#: Size of the filter between lengths, as a power of two; more bits let fewer rare phrases through.
FILTER_BITS = 26
#: Scores are in millionths, doubled so that two words that never occur apart reach the full million.
SCORE_UNIT = 2_000_000

#: Tasks that rank the phrases of one language before the last one ranks the best of each.
SHARES = 64

_SPACE, _BREAK = 1, 2
_NO_LANGUAGE = "und"


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte is (part of a word, space or the end of a passage), and its lower-case form."""
    kinds = np.zeros(256, np.uint8)
    kinds[[0x20, 0x09]] = _SPACE
    kinds[list(b".,;:!?\n\v\f\r")] = _BREAK
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    return kinds, lower


_KINDS, _LOWER = _byte_tables()


class _Words:
    """The words of some rows: keys that also tell the language, places, and which ones start a passage."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, seeds: np.ndarray):
        offsets = offsets - offsets[0]
        self.data = _LOWER[data]
        kinds = _KINDS[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kinds == 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.sizes = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1 - self.starts
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        hashes = Windows(byte_values(2)[self.data]).at(self.starts, self.sizes)
        self.keys = mixed(hashes + seeds[self.row])
        self.first = np.zeros(len(self.starts) + 1, bool)
        self.first[np.searchsorted(self.starts, np.append(np.flatnonzero(kinds == _BREAK), offsets[:-1]))] = True
        self.first = self.first[:-1]

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The texts of the words at the given places."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[which] - ends + sizes, sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(self.data[taken].copy())).cast(pa.string())


def _slices(batch: pa.RecordBatch, limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: languages, a seed for each, and offsets and bytes of the texts."""
    offsets, data = utf8(batch.column("text"))
    coded = batch.column("lang").dictionary_encode()
    names, spelled = utf8(coded.dictionary)
    seeds = Windows(byte_values(3)[spelled]).at(names[:-1], np.diff(names))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    for first, last in row_slices(np.diff(offsets), limit):
        part = offsets[first : last + 1]
        yield coded.slice(first, last - first), seeds[codes[first:last]], part, data[part[0] : part[-1]]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word of a slice, and of all words of each language as a row without a word."""
    for batch in batches:
        for langs, seeds, offsets, data in _slices(batch, 2 << 20):
            words = _Words(offsets, data, seeds)
            keys, place, counts = np.unique(words.keys, return_index=True, return_counts=True)
            totals = np.bincount(langs.indices.to_numpy(zero_copy_only=False)[words.row], minlength=len(langs.dictionary))
            own = langs.dictionary.cast(pa.string())
            yield pa.record_batch(
                [
                    pa.concat_arrays([own.take(langs.indices.take(pa.array(words.row[place]))), own]),
                    pa.concat_arrays([words.spelled(place), pa.nulls(len(own), pa.string())]),
                    np.concatenate([keys.view(np.int64), np.zeros(len(own), np.int64)]),
                    np.concatenate([counts, totals]),
                ],
                ["lang", "word", "key", "n"],
            )


def _cells(keys: list[np.ndarray]) -> np.ndarray:
    """Places of phrases in the filter; ``keys`` has the first words, the second words and so on."""
    hashes = keys[0]
    for more in keys[1:]:
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + more)
    return hashes >> np.uint64(64 - FILTER_BITS)


def _frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """Bits that are set for every phrase of the table; at most 2**FILTER_BITS of them reach the driver."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells([column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns])
            yield pa.record_batch([(cells >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (cells & np.uint64(63))).view(np.int64)], ["cell", "bits"])

    words = phrases.select(*[F.col("words")[n].alias(f"w{n}") for n in range(length)])
    found = words.mapInArrow(bits, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _promising(keys: np.ndarray, first: np.ndarray, length: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that may belong to a frequent phrase of ``length``, and which of them start a passage."""
    n = len(keys)
    places = max(0, n - length + 2)
    cells = _cells([keys[k : k + places] for k in range(length - 1)])
    parts = (known[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) > 0
    for k in range(1, length - 1):
        parts &= ~first[k : k + places]
    whole = parts[:-1] & parts[1:] & ~first[length - 1 : length - 1 + max(0, places - 1)]
    linked = np.zeros(n + 1, bool)  # whether a phrase spans a word and the one before it
    for k in range(1, length):
        linked[k : k + len(whole)] |= whole
    kept = linked[:-1] | linked[1:]
    return keys[kept], ~linked[:-1][kept]


def _phrase_counter(length: int, known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``length`` in each shard whose parts are in the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(utf8(batch.column("text"))[0])
            for first, last in row_slices(sizes, SHARD_BYTES):
                found = []
                for _, seeds, offsets, data in _slices(batch.slice(first, last - first), 1 << 19):
                    words = _Words(offsets, data, seeds)
                    found.append(_promising(words.keys, words.first, length, known.value))
                keys, starts = (np.concatenate(part) for part in zip(*found))
                del found
                if not len(keys):
                    continue
                vocabulary, ids = np.unique(keys, return_inverse=True)
                text = np.zeros(len(ids) + int(starts.sum()) + 1, np.int64)
                text[np.arange(len(ids)) + np.cumsum(starts)] = ids + 1
                index = WordIndex(text, length)
                phrases = index.extend_left(index.words())
                for more in range(length - 2):
                    # Phrases grow at both ends in turn.
                    phrases = index.extend_left(phrases) if more % 2 else index.extend_right(phrases)
                spelled = vocabulary[index.spelled(phrases, length) - 1].view(np.int64)
                yield pa.record_batch([*spelled.T.copy(), phrases.counts], [*_names(length), "n"])

    return count


def _names(length: int) -> list[str]:
    return [f"w{n}" for n in range(length)]


def frequent_phrases(docs: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words, with a row without a word for all words of a language, and frequent phrases of 2 words and more.

    Words: lang, word, words (an array of its key) and n.  Phrases: words (keys) and n.
    """
    texts = docs.select(F.coalesce("lang", F.lit(_NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, key bigint, n bigint")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.array(F.min("key")).alias("words"))
    words = written(counted.where(F.col("word").isNull() | (F.col("n") >= min_count)), "frequent-words")
    found, last = [], words.where("word is not null")
    for length in range(2, longest + 1):
        known = docs.sparkSession.sparkContext.broadcast(_frequent_filter(last, length - 1))
        counts = texts.select("lang", "text").mapInArrow(
            _phrase_counter(length, known), ", ".join(f"{name} bigint" for name in [*_names(length), "n"])
        )
        summed = counts.groupBy(*_names(length)).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        last = written(summed.select(F.array(*_names(length)).alias("words"), "n"), f"phrases-of-{length}")
        found.append(last)
        known.destroy()
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return words, phrases


def _cuts(words: Column) -> Column:
    """First and rest of the phrase for every place to cut it."""
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: F.struct(k.alias("k"), F.slice(words, F.lit(1), k).alias("head"), F.slice(words, k + 1, F.size(words) - k).alias("tail")),
    )


def mine_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has the columns text and lang; others don't matter.  Texts are cut at
    punctuation marks and line ends into passages, and these at spaces and tabs
    into words, without regard to the case of A to Z.  A phrase has 2 to
    ``longest`` words and ``min_count`` occurrences (``a``) or more.  Its score
    compares these with the occurrences of its two parts (``l`` and ``r``), where
    it is cut in the way that scores lowest; ``n`` counts all words of the
    language.  Phrases that occur mostly (``covered_percent``) inside one longer
    frequent phrase are left out.  Of each language the ``top`` best are returned,
    ties by count and then by text.

    A null text has no words, and a null language is ``und``.  Repeated rows count
    each time.  An empty table gives an empty result.  A very long text is indexed
    as a whole, which takes about 100 bytes of a worker's memory for each of its
    words.  Words are told apart by 64-bit hashes once they are known to be
    frequent.
    """
    words, phrases = frequent_phrases(docs, longest, min_count)
    inner = phrases.where(F.size("words") > 2).select(
        F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n"
    )
    longer = inner.groupBy("words").agg(F.max("n").alias("longer"))
    open_ended = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered_percent)
    kept = phrases.join(longer, "words", "left").where(open_ended).select("words", F.col("n").alias("a"))

    cuts = _cuts(F.col("words"))
    parts = F.array_distinct(
        F.concat(F.transform("words", lambda word: F.array(word)), F.transform(cuts, lambda cut: cut["head"]), F.transform(cuts, lambda cut: cut["tail"]))
    )
    counts = words.where("word is not null").unionByName(phrases, allowMissingColumns=True)
    counts = counts.select(F.col("words").alias("part"), F.struct("lang", "word", "n").alias("is"))
    looked_up = kept.select("words", "a", F.explode(parts).alias("part")).join(counts, "part")
    known = looked_up.groupBy("words", "a").agg(F.map_from_entries(F.collect_list(F.struct("part", "is"))).alias("known"))

    def scored(cut: Column) -> Column:
        left, right = F.col("known")[cut["head"]]["n"], F.col("known")[cut["tail"]]["n"]
        whole = F.col("a").cast("decimal(20,0)") * F.lit(SCORE_UNIT).cast("decimal(7,0)")
        score = F.call_function("div", whole, (left + right).cast("decimal(20,0)"))
        return F.struct(score.cast("bigint").alias("score"), cut["k"].alias("k"), left.alias("l"), right.alias("r"))

    one = F.transform("words", lambda word: F.col("known")[F.array(word)])
    phrased = known.select(
        one[0]["lang"].alias("lang"),
        F.array_join(F.transform(one, lambda word: word["word"]), " ").alias("phrase"),
        "a",
        F.array_min(F.transform(cuts, scored)).alias("cut"),
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of a language are among the best of its shares, which are ranked apart.
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(SHARES))).orderBy(*order)
    short = phrased.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return mine_phrases(load_table(spark, tables_dir, "documents"))
