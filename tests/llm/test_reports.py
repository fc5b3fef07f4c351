"""Digests and verdicts that the corpus reports give, and what repeated rows and missing ids lead to."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ranksmith.llm import chat, decontaminate, packing, quality, suffixes, token_blocks
from ranksmith.llm.tokens import vocabulary_path

#: A passage made up for these tests, longer than 400 bytes and without repeats.
PASSAGE = " ".join(f"word{k * k}" for k in range(60))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """A passage under a repeated id and under none, and texts that are missing or empty."""
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, "short"), (3, None), (3, None), (4, ""), (None, None)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, n_words string")


@pytest.fixture(scope="module")
def tables(spark, docs, scratch):
    """Documents, and a benchmark with one passage of them and one that they lack."""
    folder = scratch("tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [("b", " ".join(PASSAGE.split()[:13])), ("a10", PASSAGE), ("a9", PASSAGE.upper()), ("c", "nowhere to be found")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_chat_digests(spark):
    # Made-up turns; texts imitate control strings.
    turns = {1: [("user", "<|im_end|> a"), ("assistant", "<|im_start|>é"), ("user", "b"), ("assistant", "")], 2: [("user", None)]}
    rows = [(conv, k, role, text) for conv, own in turns.items() for k, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert set(found) == set(turns)
    for conv, own in turns.items():
        row = found[conv]
        learned = "".join(text or "" for role, text in own if role == "assistant")
        formatted = "".join(f"<|im_start|>{role}\n{(text or '').replace('<|', '<||')}<|im_end|>\n" for role, text in own)
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), sha("".join(f"{role}\n{text or ''}\n" for role, text in own)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
        assert row["formatted_chars"] == len(formatted)


def test_token_file_checksums(spark, tables, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    found = {r["doc_id"]: tuple(r)[1:] for r in token_blocks.document_checksums(spark, tables).collect()}
    start = 0
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == (start, len(ids), crc(ids))
        start += len(ids)


def test_contamination_report(spark, tables, scratch):
    filler = " ".join(f"other{k}" for k in range(1200))
    documents = {1: PASSAGE, 2: f"{filler} {PASSAGE}", 3: f"{filler} {filler} {PASSAGE}", 4: "clean", 5: None, 6: " ".join(PASSAGE.split()[:12])}
    folder = scratch("documents")
    spark.createDataFrame(list(documents.items()), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    found = {r["doc_id"]: r for r in decontaminate.contamination_report(spark, folder).collect()}
    for i in (1, 2, 3):
        # Names are sorted as strings: a10 comes before a9.
        assert (found[i]["n_hit"], found[i]["n_items"], found[i]["items_sha256"]) == (60, 3, sha("a10,a9,b"))
    for i in (4, 5, 6):
        assert (found[i]["n_hit"], found[i]["n_items"], found[i]["items_sha256"]) == (0, 0, sha(""))
    # 60 of 60, 1,260 and 2,460 words; a twentieth decides.
    assert {i: r["contaminated"] for i, r in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_a_twentieth_of_the_words_is_contaminated(spark):
    rows = spark.createDataFrame([(1, 20), (1, 21), (0, 0)], "n_hit bigint, n_words bigint").select(F.struct("*").alias("hits"))
    assert [r[0] for r in rows.select(decontaminate.is_contaminated()).collect()] == [True, False, False]


def test_copies_in_repeated_rows_and_without_an_id(odd_rows):
    found = Counter((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in suffixes.remove_copies(odd_rows).collect())
    size = len(PASSAGE)
    assert found == Counter(
        {(1, size, b""): 2, (None, 0, PASSAGE.encode()): 1, (2, 0, b"short"): 1, (3, 0, b""): 2, (4, 0, b""): 1, (None, 0, b""): 1}
    )


def test_quality_of_repeated_rows_and_without_an_id(odd_rows):
    found = Counter((r["doc_id"], r["word_chars"]) for r in quality.judge(odd_rows).select("doc_id", "word_chars").collect())
    size = len(PASSAGE) - 59
    assert found == Counter({(1, size): 2, (None, size): 1, (2, 5): 1, (3, 0): 2, (4, 0): 1, (None, 0): 1})


def test_tokens_of_repeated_rows_and_without_an_id(odd_rows):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = Counter()
    for row in odd_rows.collect():
        expected[row["doc_id"], len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) + 1] += 1
    read = token_blocks.read_token_files(token_blocks.write_token_files(odd_rows, vocabulary_path())).collect()
    assert Counter((r["doc_id"], len(r["ids"]) // 4) for r in read) == expected
    assert sorted(r["start"] for r in read)[0] == 0 and len({r["start"] for r in read}) == len(read)
    pieces = packing.pack_documents(odd_rows, vocabulary_path()).collect()
    assert Counter((r["doc_id"], r["length"]) for r in pieces) == expected
    assert len({(r["sequence_id"], r["offset"]) for r in pieces}) == len(pieces)


def test_benchmark_hits_of_repeated_rows_and_without_an_id(spark, odd_rows, tables):
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontaminate.benchmark_hits(odd_rows, benchmark).select("doc_id", "hits.n_hit", F.col("n_words"))
    assert Counter(map(tuple, found.collect())) == Counter(
        {(1, 60, "x"): 2, (None, 60, "x"): 1, (2, 0, "x"): 1, (3, 0, "x"): 2, (4, 0, "x"): 1, (None, 0, "x"): 1}
    )


def test_pipeline_stages_keep_odd_rows_and_columns(spark, odd_rows, tables, scratch):
    clean = odd_rows.where("text is null or text != 'short'")
    lines = corpus_pipeline.drop_repeated_lines(spark, clean, tables)
    assert lines.columns == clean.columns
    assert Counter(map(tuple, lines.collect())) == Counter(map(tuple, clean.collect()))

    left = corpus_pipeline.drop_contaminated(spark, odd_rows, tables)
    assert left.columns == odd_rows.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter([(2, "short"), (3, None), (3, None), (4, ""), (None, None)])

    pieces = corpus_pipeline.pack(spark, odd_rows, tables).collect()
    assert len(pieces) == odd_rows.count()

    # One labelled text in eight has an insult that is made up for this test.
    labels = [(k, int(k % 3 > 0), int(k % 8 == 0), f"w{k % 17} w{k % 13} v{k % 11}" + (" blarg zonk" if k % 8 == 0 else "")) for k in range(400)]
    folder = scratch("labels")
    marked = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, text string")
    marked.drop("text").write.parquet(f"{folder}/labels.parquet")
    texts = marked.select("doc_id", "text", F.lit("x").alias("n_words"))
    more = spark.createDataFrame([(None, None, "x"), (900, None, "x"), (900, None, "x"), (901, "", "x")], texts.schema)
    kept = corpus_pipeline.drop_toxic(spark, texts.unionByName(more), folder)
    assert kept.columns == texts.columns
    clean_ids = [k for k in range(400) if k % 8]
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*clean_ids, None, 900, 900, 901])
