"""Quality rules for texts: judged once, kept as bits, and applied by any policy.

The ledger holds a text's measurements and one bit for each rule that it fails.
A policy is a set of rules, so a mask of bits: trying a new policy, or asking
what each of its rules is good for, needs the ledger only and no text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
# A run of words counts as repeated from this length on.
WINDOW_WORDS = 8
# Each rule's place is its bit; append new rules, so that stored ledgers stay valid.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "word_length", "symbols"),
    "strict": tuple(RULES),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing value once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _paired(hashes: Column, distance: int) -> Column:
    """The hash of each entry together with the one ``distance`` further on."""
    left = F.slice(hashes, 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(left, F.slice(hashes, distance + 1, F.size(left)), lambda a, b: F.xxhash64(a, b))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every run of WINDOW_WORDS words, from those of runs half as long."""

    def grown(hashes: Column, length: int) -> Column:
        if length == WINDOW_WORDS:
            return hashes
        return _with(_paired(hashes, length), lambda longer: grown(longer, 2 * length))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: grown(hashes, 1))


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def repeated(placed: Column) -> Column:
        def same(window: Column, at: Column) -> Column:
            return F.coalesce(F.get(placed, at)["hash"] == window["hash"], F.lit(False))

        return F.filter(placed, lambda w, i: same(w, i - 1) | same(w, i + 1))

    def words(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
        # The last window has no follower and counts in full.
        return F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(WINDOW_WORDS)))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = F.sort_array(F.transform(_with(placed, repeated), lambda w: w["at"]))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _with(starts, words)).otherwise(0)


def _word_measures(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _with(_window_hashes(words), _covered).cast("bigint").alias("n_repeat_words"),
    )


def _line_measures(lines: Column) -> Column:
    return F.struct(
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measurements, ``failed``) for every row of docs.

    ``n_words`` and ``word_chars`` count the words (runs without ASCII white
    space) and their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier
    one, and ``n_repeat_words`` the words within runs of eight that occur twice
    or more.  ``failed`` has bit i set where the i-th of RULES fails.

    A null text has no words.  Rows with equal or null ids are judged one by
    one, columns beside the two named are not read, and an empty table gives an
    empty ledger.  A text is measured whole, in time that grows in proportion
    to its length but for one sort of its windows.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = F.struct(
        _with(words, _word_measures).alias("w"),
        _with(lines, _line_measures).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    )
    # A generator keeps the measurements from being computed again for each rule.
    measured = docs.select(F.col(id_col), F.inline(F.array(measures))).select(id_col, "w.*", "l.*", "n_symbols")
    failed = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(failed[1:], failed[0]).cast("bigint"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_effects(ledger: DataFrame) -> DataFrame:
    """(policy, rule, rejected, rejected_alone) for each rule of each policy.

    ``rejected`` counts the texts that fail the rule, ``rejected_alone`` those
    that the policy would keep without it.  The ledger is first reduced to one
    row for each pattern of bits; their number depends on the rules alone.
    """
    bits = [
        F.struct(F.lit(policy).alias("policy"), F.lit(policy_mask(policy)).alias("mask"), F.lit(rule).alias("rule"),
                 F.lit(1 << list(RULES).index(rule)).alias("bit"))
        for policy, rules in POLICIES.items()
        for rule in rules
    ]
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("texts")).select("failed", "texts", F.inline(F.array(*bits)))
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("texts")).otherwise(0))

    return patterns.groupBy("policy", "rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("rejected"), total(alone).alias("rejected_alone")
    )
