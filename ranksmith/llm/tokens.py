"""Encoding texts with a public tokenizer file, word by word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ranksmith.llm.common import row_slices, utf8

VOCABULARY_FILE = "byte_bpe_50k.json"

#: A pre-tokenizer of the byte-level family never joins a character with the white space after it.
_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = re.compile(r"\s ")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class _Known(dict):
    """Ids by piece; ``passing`` holds the pieces of one call that found no room."""

    passing: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        return self.passing[piece]


class WordEncoder:
    """Encodes whole texts, but runs the tokenizer only on words not seen before.

    Byte-level BPE splits a text before it merges, and always splits between a
    character and the space that follows it.  Encoding the pieces between such
    places and joining their ids therefore equals encoding the text.  The first
    ``keep`` pieces are remembered for good and later ones for one call, so
    memory stays bounded.
    """

    def __init__(self, path: str, keep: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._keep = keep
        self._starts = _Known()
        self._words = _Known()

    def _learn(self, known: _Known, pieces: set[str], before: str) -> None:
        """Make ``known`` answer for all of ``pieces``, encoded with ``before`` in front."""
        new = list(pieces.difference(known))
        found = self._tokenizer.encode_batch_fast([before + piece for piece in new], add_special_tokens=False)
        ids = {piece: array("I", one.ids).tobytes() for piece, one in zip(new, found, strict=True)}
        if len(known) + len(ids) <= self._keep:
            known.update(ids)
        else:
            known.passing = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        starts, words = [], []
        for text in texts:
            if _SPACE_AFTER_SPACE.search(text):
                start, *rest = _CUT.split(text)
                rest = [piece[1:] for piece in rest]
            else:
                start, *rest = text.split(" ")
            starts.append(start)
            words.append(rest)
        self._learn(self._starts, set(starts), "")
        self._learn(self._words, set().union(*words), " ")
        ids = self._words.__getitem__
        return [self._starts[start] + b"".join(map(ids, rest)) for start, rest in zip(starts, words, strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(path)


def encoded_slices(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Ids of whole texts with ``end_id`` after each, in runs of rows: (first row, ids by row)."""
    starts, _ = utf8(texts)
    end = end_id.to_bytes(4, "little")
    for first, last in row_slices(np.diff(starts)):
        found = encoder(path).encode([text or "" for text in texts[first:last].to_pylist()])
        yield first, [np.frombuffer(ids + end, "<u4") for ids in found]
