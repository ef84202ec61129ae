"""Language identification by the probability of a text under each language.

A language gives every piece of a fixed vocabulary a probability.  A word can
be cut into pieces in many ways; its probability is the sum over all of them,
worked out from left to right.  The piece probabilities are learned from
labelled texts by expectation maximisation.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from thermotide.llm.token_counts import WORD_START
from thermotide.llm.vocabulary import REMEMBERED_WORDS

UNKNOWN = "und"
# Labelled texts per language that a model is learned from, at most.
LEARNED_TEXTS = 400
LEARNING_STEPS = 3
# Texts whose words are counted at a time, to bound a worker's memory.
TEXTS_AT_ONCE = 256
# Runs of letters; longer ones are scored in parts.
LONGEST_WORD = 24
_WORDS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)
# Probability of a character that no piece covers, and count added to every piece.
UNSEEN_CHARACTER = 1e-9
SMOOTHING = 0.05


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text; none if it has no letter."""
    words = _WORDS.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def word_pieces(tokens: list[str]) -> list[str]:
    """The vocabulary's tokens of letters only, lower-cased."""
    return sorted({t for t in map(str.lower, tokens) if t.removeprefix(WORD_START).isalpha() or t == WORD_START})


class Lattice:
    """All ways to cut words of one length into pieces, for many words at once."""

    def __init__(self, words: list[str], index: dict[str, int], longest: int):
        self.size = len(words[0]) + 1
        marked = [WORD_START + w for w in words]
        unknown = len(index)
        # spans[end] holds (start, piece numbers of the words) where any word has a piece.
        self.spans: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(self.size + 1)]
        for end in range(1, self.size + 1):
            for start in range(max(0, end - longest), end):
                pieces = np.array([index.get(w[start:end], -1) for w in marked])
                if start == end - 1:
                    pieces[pieces < 0] = unknown
                if (pieces >= 0).any():
                    self.spans[end].append((start, pieces))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of each word's beginnings, by end, word and language."""
        total = np.zeros((self.size + 1, len(self.spans[1][0][1]), chances.shape[1]))
        total[0] = 1
        for end in range(1, self.size + 1):
            for start, pieces in self.spans[end]:
                total[end] += total[start] * chances[pieces]
        return total

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all ways to cut words seen ``counts`` times."""
        before = self.forward(chances)
        after = np.zeros_like(before)
        after[self.size] = counts / before[self.size]
        used = np.zeros_like(chances)
        for end in range(self.size, 0, -1):
            for start, pieces in self.spans[end]:
                onward = chances[pieces] * after[end]
                np.add.at(used, pieces, before[start] * onward)
                after[start] += onward
        return used


@dataclass
class LanguageModel:
    """Piece probabilities (pieces and, last but one, unknown characters; by language)."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    @cached_property
    def _index(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces)}

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    @cached_property
    def _places(self) -> dict[str, int]:
        """Where each remembered word stands in the remembered scores."""
        return {}

    def lattices(self, words: list[str]):
        """The words by length, with their places in ``words``."""
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for part in np.array_split(places, 1 + len(places) // 20_000):
                yield part, Lattice([words[i] for i in part], self._index, self._longest)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for places, lattice in self.lattices(words):
            scores[places] = np.log(lattice.forward(self.chances)[-1])
        return scores

    def _remember(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._places]
        if not self._places or len(self._places) + len(new) > REMEMBERED_WORDS:
            self._places.clear()
            new = list(words)
            self._scores = np.empty((max(REMEMBERED_WORDS, len(new)), len(self.languages)))
        if new:
            first = len(self._places)
            self._scores[first : first + len(new)] = self.word_scores(new)
            self._places.update(zip(new, range(first, first + len(new))))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and how likely it is among those learned."""
        counted = [Counter(words_of(t)) for t in texts]
        if self.languages:
            self._remember({w for words in counted for w in words})
        languages, scores = [], []
        for words in counted:
            if not words or not self.languages:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = np.fromiter(words.values(), dtype=float) @ self._scores[[self._places[w] for w in words]]
            best = int(total.argmax())
            languages.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, scores

    def fits(self, texts: list[str | None]) -> list[float | None]:
        """Log-probability per character of each text in its likeliest language.

        A word's start counts as a character, so that short words are judged
        like long ones.  None for a text without a letter.  If no language was
        learned, nothing speaks against a text and all others get zero.
        """
        counted = [Counter(words_of(t)) for t in texts]
        if not self.languages:
            return [0.0 if words else None for words in counted]
        self._remember({w for words in counted for w in words})
        found: list[float | None] = []
        for words in counted:
            if not words:
                found.append(None)
                continue
            total = np.fromiter(words.values(), dtype=float) @ self._scores[[self._places[w] for w in words]]
            found.append(float(total.max()) / sum((len(w) + 1) * n for w, n in words.items()))
        return found


def fit(languages: list[str], pieces: list[str], words: list[str], counts: np.ndarray) -> LanguageModel:
    """Learn from how often each word occurs in each language (``counts``: words by languages)."""
    chances = np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1))
    # The last row belongs to spans that are no piece.
    chances[-2:] = [[UNSEEN_CHARACTER], [0.0]]
    model = LanguageModel(languages, pieces, chances)
    lattices = list(model.lattices(words)) if words else []
    for _ in range(LEARNING_STEPS):
        used = np.full_like(chances, SMOOTHING)
        for places, lattice in lattices:
            used += lattice.expected(model.chances, counts[places])
        used[-2:] = 0
        model.chances = used / used.sum(axis=0)
        model.chances[-2] = UNSEEN_CHARACTER
    return model


def lowest_hashes(ids: DataFrame, number: int) -> DataFrame:
    """(lang, id) of the ``number`` rows of each language with the lowest hashes of their ids.

    Twice as many are expected to have a hash in the lowest share of all; only
    these are put in order, so no task sees more with a longer table.
    """
    counts = ids.groupBy("lang").agg(F.count("*").alias("rows"))
    hashed = F.xxhash64("id")
    # One row for each language; the model, which goes everywhere too, has thousands of numbers for each.
    low = ids.join(F.broadcast(counts), "lang").where((hashed / F.lit(2.0**64) + 0.5) * F.col("rows") <= 2 * number)
    by_hash = Window.partitionBy("lang").orderBy(hashed, "id")
    return low.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= number).select("lang", "id")


def learn_languages(
    labelled: DataFrame, tokens: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model to at most LEARNED_TEXTS texts of each language.

    They are those with the lowest hash of their id.  Rows without a language
    or text are left out; without any labelled row the model knows no language.
    """
    labelled = labelled.dropna(subset=[lang_col, text_col])
    ids = labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    chosen = lowest_hashes(ids, LEARNED_TEXTS).select(F.col("id").alias(id_col)).distinct()

    @pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    # LEARNED_TEXTS ids for each language: small enough to send everywhere.
    found = (
        labelled.select(id_col, text_col, lang_col)
        .join(F.broadcast(chosen), id_col)
        .select(F.col(lang_col).alias("lang"), F.explode(words(text_col)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .toPandas()
    )
    table = found.pivot(index="word", columns="lang", values="count").fillna(0).sort_index()
    return fit(list(table.columns), word_pieces(tokens), list(table.index), table.to_numpy(dtype=float))


def predicted(text: Column, model: Broadcast) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        languages, scores = [], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            found = model.value.predict(texts.iloc[first : first + TEXTS_AT_ONCE].to_list())
            languages += found[0]
            scores += found[1]
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return of(text)


def language_fit(text: Column, model: Broadcast) -> Column:
    """How well each whole text fits its likeliest language: log-probability per character.

    Null for null texts and texts without a letter; zero for all others if the
    model knows no language.
    """

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        found: list[float | None] = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            found += model.value.fits(texts.iloc[first : first + TEXTS_AT_ONCE].to_list())
        return pd.Series(found, dtype="Float64")

    return of(text)
