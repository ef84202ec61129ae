"""Greedy token counts without making the tokens.

Each word is read once, letter by letter, through a trie of the vocabulary.
Where no longer token goes on, a failure link leads to the state after the
tokens that are then complete, and their number was worked out beforehand.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from thermotide.llm.vocabulary import REMEMBERED_PARTS, Memo

# Stands before each word in the vocabulary's tokens.
WORD_START = "▁"


class TokenCounter:
    """Counts the tokens of longest-match-first splitting.

    A character that begins no token counts as one token for each of its UTF-8
    bytes, as with a vocabulary that falls back to bytes.
    """

    def __init__(self, tokens: set[str]):
        self._next: list[dict[str, int]] = [{}]
        names = [""]
        for token in tokens:
            at = 0
            for i, char in enumerate(token):
                if char not in self._next[at]:
                    self._next[at][char] = len(names)
                    names.append(token[: i + 1])
                    self._next.append({})
                at = self._next[at][char]
        # At each state: the state after the tokens read so far, and how many those are.
        self._fail, self._popped = [0] * len(names), [0] * len(names)
        todo = deque([0])
        while todo:
            parent = todo.popleft()
            for char, at in self._next[parent].items():
                if names[at] in tokens:
                    self._popped[at] = 1
                elif parent == 0:
                    self._popped[at] = len(char.encode())
                else:
                    self._fail[at], more = self._step(self._fail[parent], char)
                    self._popped[at] = self._popped[parent] + more
                todo.append(at)
        self._words = Memo(lambda word: self.count_word(WORD_START + word), REMEMBERED_PARTS)

    def _step(self, at: int, char: str) -> tuple[int, int]:
        """The state after one more character, and the tokens completed on the way."""
        done = 0
        while char not in self._next[at]:
            if at == 0:
                return 0, done + len(char.encode())
            done += self._popped[at]
            at = self._fail[at]
        return self._next[at][char], done

    def count_word(self, word: str) -> int:
        at = total = 0
        for char in word:
            at, done = self._step(at, char)
            total += done
        while at:
            total += self._popped[at]
            at = self._fail[at]
        return total

    def count(self, text: str) -> int:
        """Tokens of all words of a text; words are parted by white space."""
        return sum(map(self._words.__getitem__, text.split()))


def model_tokens(model: bytes) -> list[str]:
    """The text tokens of a sentencepiece model, without control and byte tokens."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        pieces.id_to_piece(i)
        for i in range(pieces.get_piece_size())
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
    ]


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    return TokenCounter(set(model_tokens(model)))


def token_count(text: Column, model: Broadcast) -> Column:
    """Number of tokens of whole texts; null and empty texts have none."""

    @pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        count = counter(model.value).count
        return pd.Series([count(t or "") for t in texts], dtype="int64")

    return of(text)
