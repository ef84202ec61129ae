"""Quality rules against a plain count, on small built texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermotide.llm import jobs, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    rand = random.Random(4)
    run = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n\t ", "a", "  é\x0b𝔘", run, f"{run} {run}", f"{run}\r\n{run}\n{run}", "x " * 40, " a\na\n a\n\na", "# $$ <b>" * 9]
    texts += ["".join(rand.choices(["a ", "b ", "c\n", "dd\t", "* "], k=rand.randrange(400))) for _ in range(40)]
    return [*texts, " ".join(str(i % 30_000) for i in range(40_000))]


def test_measures_match_a_plain_count(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i, t, 5, 6) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, failed int, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in jobs.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, (words, chars, symbols, lines, repeated) = got[i], plain_measures(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            words, chars, symbols, lines, repeated), text
        assert row["base_failed"] == (words < 20 or 100 * repeated > 30 * words)
        assert row["kept"] == (row["failed"] & quality_rules.policy_mask("standard") == 0)


def test_effects_count_what_each_rule_rejects(spark):
    docs = spark.createDataFrame([(None, t) for t in made_up_texts()], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    failed = [r["failed"] for r in ledger.select("failed").collect()]
    effects = quality_rules.rule_effects(ledger).collect()
    assert len(effects) == sum(map(len, quality_rules.POLICIES.values()))
    for row in effects:
        bit, mask = 1 << list(quality_rules.RULES).index(row["rule"]), quality_rules.policy_mask(row["policy"])
        assert row["rejected"] == sum(f & bit != 0 for f in failed)
        assert row["rejected_alone"] == sum(f & mask == bit for f in failed)
    assert quality_rules.rule_ledger(docs.limit(0)).isEmpty()
