"""Byte-level BPE: texts to token ids and back, for any file of merge ranks.

The encoder takes the longest token at each place and steps back where merging
would not have left two neighbours side by side.  Whether two tokens may stand
together is worked out once per pair and remembered.  So a text takes time in
proportion to its length, and the ids equal those of merging pair by pair.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from thermotide.llm.vocabulary import LETTERS, NUMBERS, REMEMBERED_PARTS, SPACES, Memo, is_latin, matches

# How texts are split before merging: contractions, letters, digits, the rest, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of the first 256 characters only.
_LATIN_PATTERN = (
    rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^{LETTERS}{NUMBERS}{SPACES}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked tokens.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._split, self._split_latin = regex.compile(SPLIT_PATTERN), re.compile(_LATIN_PATTERN)
        self._side_by_side = Memo(lambda pair: self.merged(pair[0] + pair[1]) == [*pair], REMEMBERED_PARTS)
        self._pieces = Memo(self._pack, REMEMBERED_PARTS)
        # pyahocorasick reads text, so each byte becomes the character of the same number.
        self._finder = ahocorasick.Automaton()
        # A node's branches are searched in the order they were added: frequent ones first.
        for token in sorted(ranks, key=lambda t: (len(t) == 1, ranks[t])):
            if self.merged(token) == [token]:  # others can only stand for a whole piece
                self._finder.add_word(token.decode("latin-1"), token)
        self._finder.make_automaton()

    def merged(self, piece: bytes) -> list[bytes]:
        """A short piece merged pair by pair, lowest rank first: what encoding means."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, len(self._ranks)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def tokens_of(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece of the split text."""
        if piece in self._ranks:
            return [piece]
        starting: list[list[bytes]] = [[] for _ in piece]
        for end, token in self._finder.iter(piece.decode("latin-1")):
            starting[end + 1 - len(token)].append(token)
        taken: list[bytes] = []
        at = 0
        while at < len(piece):
            # A place is reached by one valid encoding only, so tokens tried there are spent.
            options = starting[at]
            while options:
                token = options.pop()
                if not taken or self._side_by_side[taken[-1], token]:
                    taken.append(token)
                    at += len(token)
                    break
            else:
                at -= len(taken.pop())
        return taken

    def _pack(self, piece: str) -> bytes:
        return b"".join([self._ranks[t].to_bytes(4, "little") for t in self.tokens_of(piece.encode())])

    def encode(self, text: str) -> bytes:
        split = self._split_latin if is_latin(text) else self._split
        return b"".join(map(self._pieces.__getitem__, matches(split, text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    """The codec of a file with one base64 token and its rank on each line."""
    lines = (line.split() for line in rank_file.splitlines())
    return ByteBpe({base64.b64decode(line[0]): int(line[1]) for line in lines if line})


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  ``ranks`` is the rank file as shipped by
    ``ship_file``; special tokens in a text are ordinary text.
    """

    @pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        bpe = codec(ranks.value)
        return texts.map(lambda t: bpe.encode(t or ""))

    return of(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that packed ids stand for; null ids give null."""

    @pandas_udf("binary")
    def of(packed: pd.Series) -> pd.Series:
        bpe = codec(ranks.value)
        return packed.map(lambda b: None if b is None else bpe.decode(b))

    return of(ids)
