"""Vocabulary files on the executors, and memory for what repeats in texts."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Values a memo holds at most: parts of words, or whole words with larger values.
REMEMBERED_PARTS = 1_200_000
REMEMBERED_WORDS = 400_000
# Longer strings are rare and not worth remembering.
LONGEST_REMEMBERED = 64
# Longer texts are split lazily, without a list of all their parts.
LONG_TEXT = 1 << 20

# The first 256 characters by kind, as character classes without Unicode tables.
SMALL_LETTERS = r"a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
LETTERS = rf"A-Z\xc0-\xd6\xd8-\xde{SMALL_LETTERS}"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = r"\t-\r \x85\xa0"


class Memo(dict):
    """A dict that works out missing values and keeps a bounded number of them.

    When half full it starts afresh but keeps the old half at hand, so values
    that are still in use move over and the others go with the next change.
    """

    def __init__(self, work_out, capacity: int):
        super().__init__()
        self._work_out = work_out
        self._half = capacity // 2
        self._old: dict = {}

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._work_out(key)
        if len(self) >= self._half:
            self._old = dict(self)
            self.clear()
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


def is_latin(text: str) -> bool:
    """Whether all characters of a text are among the first 256."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def matches(pattern, text: str) -> Iterable[str]:
    """All matches of a compiled pattern without groups, in order."""
    if len(text) < LONG_TEXT:
        return pattern.findall(text)
    return (m.group() for m in pattern.finditer(text))


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few megabytes), for every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
