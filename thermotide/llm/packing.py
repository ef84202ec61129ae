"""Packing documents into token sequences so that neighbours are alike.

A document's token counts, hashed to a fixed number of buckets, are projected
to a few dimensions.  The Hilbert curve through that space gives each document
one number; documents close on the curve are close in the space.  Sorted by
it, their tokens form one long row that is cut into full sequences.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from thermotide.llm.staging import free_name, placed, stage
from thermotide.llm.vocabulary import (
    NUMBERS,
    REMEMBERED_PARTS,
    SMALL_LETTERS,
    SPACES,
    Memo,
    is_latin,
    matches,
)

# Buckets of the hashed token counts, dimensions of the curve's space and bits of each.
BUCKETS = 256
DIMENSIONS = 3
BITS = 16

# How the tokenizer splits lower-case text of the first 256 characters.
_PARTS = re.compile(
    rf"[{SMALL_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^{SMALL_LETTERS}{NUMBERS}{SPACES}]+"
)
# Python takes these for white space, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Token ids of a tokenizer that lower-cases, drops white space and merges within words.

    Parts of words are remembered, so the tokenizer's model only sees new ones.
    Ids are packed as little-endian unsigned 32-bit integers, and special tokens
    in a text are ordinary text.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._parts = Memo(self._part, REMEMBERED_PARTS)

    def _part(self, part: str) -> bytes:
        """Ids of a normalised part; what is not printable ASCII is first written as byte characters."""
        if not (part.isascii() and part.isprintable()):
            part = "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(part))
        return b"".join([self._packed[t.id] for t in self._model.tokenize(part)])

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, matches(_PARTS, text.lower())))

    def _other(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if is_latin(text):
            return self._latin(text)
        if any(c in text for c in _SEPARATORS):
            return self._other(text)
        return b"".join([self._latin(w) if is_latin(w) else self._other(w) for w in text.split()])


@lru_cache(maxsize=2)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS), dtype=np.float32)


def document_points(documents: list[bytes]) -> np.ndarray:
    """Each document's cell on the grid that the curve runs through, from its packed ids."""
    counts = np.zeros((len(documents), BUCKETS), dtype=np.float32)
    for row, ids in zip(counts, documents):
        hashed = (np.frombuffer(ids, dtype="<u4") * np.uint32(2654435761)) >> np.uint32(24)
        row[:] = np.bincount(hashed, minlength=BUCKETS)
    np.sqrt(counts, out=counts)
    places = counts @ _directions() / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    # Projections of unit vectors rarely leave -4 to 4; those that do share the border cells.
    return np.clip((places + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each grid point (rows; coordinates of ``bits`` bits)."""
    axes = points.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def with_tokens(docs: DataFrame, definition: Broadcast, end_id: int, text_col: str = "text") -> DataFrame:
    """docs with ``tokens``: packed ``ids``, an end id after each text, and the ``curve`` key."""

    @pandas_udf("ids binary, curve bigint")
    def of(texts: pd.Series) -> pd.DataFrame:
        encode, end = word_tokenizer(definition.value).encode, np.array([end_id], dtype="<u4").tobytes()
        ids = [encode(t or "") + end for t in texts]
        return pd.DataFrame({"ids": ids, "curve": hilbert_keys(document_points(ids), BITS)})

    return docs.withColumn("tokens", of(text_col))


def pack(
    docs: DataFrame, definition: Broadcast, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece of a document in a sequence of ``length`` tokens.

    Returns the id column, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (the piece's packed ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).  All sequences
    but the last are full.  Null and empty texts hold the end id alone; rows
    with a null or repeated id are packed like others.
    """
    row = "row" if id_col != "row" else "_row"
    tokens = stage(
        with_tokens(docs.select(id_col, text_col), definition, end_id, text_col)
        .select(id_col, F.monotonically_increasing_id().alias(row), "tokens.*")
        .withColumn("doc_tokens", (F.length("ids") / 4).cast("bigint")),
        "packing-tokens",
        compression="snappy",
    )
    order = [F.col("curve"), F.col(id_col), F.col(row)]
    starts = placed(tokens.select(row, id_col, "curve", "doc_tokens"), order, "first", "packing-order", "doc_tokens")
    first, last = F.col("first"), F.col("first") + F.col("doc_tokens") - 1

    def piece(sequence):
        begin = F.greatest(first, sequence * length)
        size = F.least(last + 1, (sequence + 1) * length) - begin
        return F.struct(
            (begin - first).alias("start"),
            size.alias("length"),
            F.substring(F.col("ids"), ((begin - first) * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            F.col("doc_tokens"),
            sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
        )

    sequences = F.sequence(F.floor(first / length), F.floor(last / length))
    return (
        # Hashing the short side spares sorting the ids.
        tokens.join(starts.select(row, "first").hint("shuffle_hash"), row)
        .select(id_col, F.explode(F.transform(sequences, piece)).alias("piece"))
        .select(id_col, "piece.*")
    )
