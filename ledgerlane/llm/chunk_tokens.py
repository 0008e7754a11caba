"""Byte-level BPE where passages that documents share are encoded once.

A rolling hash cuts texts into chunks at places that depend on the nearby bytes
only, so a passage that many documents hold is cut alike in all of them.  A task
encodes every chunk once and looks it up from then on.

A cut may fall inside a word, where neither chunk's tokens are those of the whole
text.  The encoding of a text always starts a new piece where white space follows
a visible character.  From the last such place before a cut to the first one
after it the text is encoded again, over further chunks if they have none, so
tokens on both sides agree exactly with an encoding of the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tokens import SPLIT
from .wordhash import SPACE, slices

# A cut depends on this many bytes (a power of two), and there is one in about CHUNK_BYTES.
WINDOW_BYTES = 32
CHUNK_BYTES = 512
# Of cuts closer than this, as in long runs of one character, only the first counts.
CHUNK_LEAST = 32
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)
# First bytes of two-byte characters, none of which is white space from here on.
TWO_BYTES = (np.arange(256) >= 0xC3) & (np.arange(256) < 0xE0)
# Longer parts, which hold a very long run without white space or of nothing else,
# are left to the library that the definition is for, as it takes runs of any length.
LONG_PART = 1 << 16
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256
# A task forgets all chunks once they and their tokens take this much memory.
KNOWN_BYTES = 1 << 25


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Where the rolling hash of the bytes before a place ends a chunk."""
    if len(data) < WINDOW_BYTES:
        return np.zeros(0, np.int64)
    h, width = BYTES[data], 1
    while width < WINDOW_BYTES:
        h = h[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + h[width:]
        width *= 2
    cuts = np.flatnonzero((h >> np.uint64(40)) % np.uint64(CHUNK_BYTES) == 0) + WINDOW_BYTES
    return cuts[np.diff(cuts, prepend=-CHUNK_LEAST) >= CHUNK_LEAST]


def agreed_places(data: np.ndarray) -> np.ndarray:
    """Places where every encoding starts a new piece: white space after a visible character."""
    after = VISIBLE[data]
    after[1:] |= TWO_BYTES[data[:-1]]
    return np.flatnonzero(SPACE[data[1:]] & after[:-1]) + 1


def parts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Bounds of what is encoded by itself: chunks without their ends, and what lies across cuts.

    ``texts`` are the bounds of the texts in ``data``.
    """
    cuts, places = chunk_cuts(data), agreed_places(data)
    if not len(places):
        return np.unique(texts)
    after = np.searchsorted(places, cuts)
    ends = np.concatenate([places[after[after < len(places)]], places[after[after > 0] - 1]])
    return np.unique(np.concatenate([texts, ends]))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a tokenizer definition."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoding(definition: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer definition, whose ids follow the order of its merges.

    Every merge makes a token of its own, so ranks alone give the definition's
    ids, in a small part of the time that its own library takes.
    """
    read, alphabet = json.loads(definition), byte_alphabet()
    special = {t["content"]: t["id"] for t in read["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("definition", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts part by part and remembers the tokens of every part."""

    def __init__(self, definition: str):
        self.definition = definition
        self.vocabulary = encoding(definition)
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def tokens(self, part: bytes) -> bytes:
        """Ids of one part as 32-bit integers."""
        if len(part) > LONG_PART:
            return np.array(_library(self.definition).encode(part.decode(), add_special_tokens=False).ids, np.int32).tobytes()
        return self.vocabulary.encode_to_numpy(part.decode(), allowed_special="all").tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw = [t.encode() for t in texts.fill_null("").to_pylist()]
        joined = b"".join(raw)
        ends = np.cumsum([0, *map(len, raw)])
        bounds = parts(np.frombuffer(joined, np.uint8), ends)
        found = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            part = joined[a:b]
            ids = self.known.get(part)
            if ids is None:
                if self.size > KNOWN_BYTES:
                    self.known, self.size = {}, 0
                ids = self.known[part] = self.tokens(part)
                self.size += len(part) + len(ids) + 200  # the objects themselves take about 200
            found.append(ids)
        n = np.cumsum([0, *map(len, found)]) // 4
        offsets = n[np.searchsorted(bounds, ends)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids`` instead of ``text``, by the tokenizer definition at ``path``.

    Ids are those of the whole text, special tokens that it spells out included.
    Null and empty texts have no tokens; repeated rows stay.
    """
    definition = Path(path).read_text(encoding="utf-8")
    names = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition)
        for batch in batches:
            for rows in slices(batch, "__text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], encoder.encode(rows.column("__text"))], [*names, ids])
        # Workers outlive their tasks and should not hold memory that the next stage needs.
        pa.default_memory_pool().release_unused()

    kept = [F.col(f"`{c}`") for c in names]
    schema = docs.select(*kept, F.array().cast("array<int>").alias(ids)).schema
    return docs.select(*kept, F.col(f"`{text}`").alias("__text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of every row's tokens added as ``text``, special tokens included."""
    definition = Path(path).read_text(encoding="utf-8")
    names = [c for c in encoded.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                column = rows.column(names.index(ids))
                flat = column.flatten().to_numpy()
                ends = np.cumsum([0, *pc.list_value_length(column).fill_null(0).to_pylist()]).tolist()
                found = [vocabulary.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string())], [*names, text])
        pa.default_memory_pool().release_unused()

    kept = encoded.select(*[F.col(f"`{c}`") for c in names])
    return kept.mapInArrow(run, kept.select("*", F.lit("").alias(text)).schema)
