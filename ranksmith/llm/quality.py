"""Quality rules for documents: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranksmith.session import load_table

#: Words are runs of other characters than these (ASCII white space).
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from he in is it not of on or that the this to was with
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
au avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al como con del el en es la las lo los no para por que se su un una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A measure that must lie between two bounds; a missing bound allows everything."""

    measure: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        value = F.col(self.measure)
        bounds = [value >= self.low] * (self.low is not None) + [value <= self.high] * (self.high is not None)
        return reduce(and_, bounds, F.lit(True))


#: Bounds that ordinary prose of the four languages keeps well inside.
RULES = (
    Rule("n_words", low=10),
    Rule("mean_word_chars", low=2, high=14),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.04),
    Rule("duplicate_line_share", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words inside windows of five words that the text has twice or more."""

    def at_places(places: Column) -> Column:
        # Each window adds the words up to the next one, or all of its own.
        added = F.transform(
            places,
            lambda place, k: F.when(k + 1 < F.size(places), F.least(F.lit(WINDOW), F.get(places, k + 1) - place)).otherwise(WINDOW),
        )
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda one, k: F.coalesce(F.get(ordered, k)["hash"] == one["hash"], F.lit(False))
        twice = F.filter(ordered, lambda one, k: same(one, k - 1) | same(one, k + 1))
        return _let(F.sort_array(F.transform(twice, lambda one: one["place"])), at_places)

    def of_hashes(hashes: Column) -> Column:
        with_place = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(F.sort_array(with_place), repeated)).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(WINDOW)])
    )
    return F.when(F.size(words) > WINDOW, _let(windows, of_hashes)).otherwise(0).cast("bigint")


def with_measures(docs: DataFrame, text_col: str = "text", stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Add the counts that rules refer to; columns of the same names are replaced.

    A null or empty text has no words: its counts are 0 and its shares null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line_has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(*stop_words))).alias("n_stop_words"),
        )

    lines = F.filter(F.split(text, "\n"), line_has_word)
    repeats = lambda own: F.struct(
        F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines")
    )
    counted = docs.withColumns(
        {
            "_of_words": _let(F.array_remove(F.split(text, GAP), ""), counts),
            "_of_lines": _let(lines, repeats),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"),
        }
    )
    per_word = lambda name: F.try_divide(F.col(name), F.col("_of_words.n_words"))
    return counted.withColumns(
        {
            "n_words": F.col("_of_words.n_words"),
            "word_chars": F.col("_of_words.word_chars"),
            "n_dup_lines": F.col("_of_lines.n_dup_lines"),
            "n_repeat_words": F.col("_of_words.n_repeat_words"),
            "mean_word_chars": per_word("_of_words.word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "stop_word_share": per_word("_of_words.n_stop_words"),
            "duplicate_line_share": F.try_divide(F.col("_of_lines.n_dup_lines"), F.col("_of_lines.n_lines")),
        }
    ).drop("_of_words", "_of_lines")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Add the measures, base_failed and kept to each document.

    base_failed: fewer than ten words, or over a fifth of them in repeated
    windows of five words.  kept: not base_failed, and every rule holds; a rule
    whose measure is null fails.  Rows may repeat; other columns pass through.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    passed = reduce(and_, [rule.holds() for rule in rules], F.lit(True))
    return with_measures(docs, text_col).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & F.coalesce(passed, F.lit(False))}
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return judge(load_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
