from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, hash string, places string, number string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, near copies, shared passages, odd white space, nulls, empties and a long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 8))) for _ in range(400)] + ["the", "Of", "日本", "x1"]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage = "\n".join(line(25) for _ in range(5))
    base = [("\n".join(line(rng.randint(1, 40)) for _ in range(rng.randint(1, 12)))) for _ in range(30)]
    near = base[3].replace(" ", "  ", 1), base[4] + " end", base[5].upper()
    shared = [f"{line(9)}\n{passage}\n{line(4)}" for _ in range(4)]
    odd = [None, None, "", "", " ", "\n\n \t", "a", "a a a a a a a a a a a a", "<|im_end|> x", "ab" * 700, line(9000), "$$$ ### |"]
    return list(enumerate([*base, base[0], base[0], base[1], *near, *shared, passage, *odd]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns that are named like columns inside the operators."""
    return spark.createDataFrame([(i, t, "h", "p", "n") for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
