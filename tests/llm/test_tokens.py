"""Token ids, token counts and packing against the tokenizer libraries and brute force."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermotide.llm import byte_bpe, packing, token_counts
from thermotide.llm.vocabulary import ship_file, tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n  x", "a\x1cb \x00", "Straße ÉTÉ don't DON'T 12½", "漢字 😀 e\u0301", "<|endoftext|> x", "#" * 5000, "ab" * 4000]


def made_up_texts(count: int) -> list[str]:
    """Random mixtures of letters, marks and white space, made up for these tests."""
    rand = random.Random(3)
    return ["".join(rand.choice("aabbeeinnorstt   \n\tEL'#.,12éß漢😀") for _ in range(rand.randrange(80))) for _ in range(count)]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + made_up_texts(400)
    shipped = ship_file(spark, path)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(3)
    rows = rows.withColumn("ids", byte_bpe.encode(F.col("text"), shipped))
    for row in rows.withColumn("back", byte_bpe.decode(F.col("ids"), shipped)).collect():
        assert unpacked(row["ids"]) == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_token_counter_equals_greedy_matching():
    tokens = {"▁", "▁a", "ab", "abcd", "b", "c", "cde", "d", "▁abx", "bcdef", "e"}
    counter = token_counts.TokenCounter(tokens)
    rand = random.Random(5)
    for _ in range(3000):
        word = "▁" + "".join(rand.choice("abcdefxé") for _ in range(rand.randrange(12)))
        at = count = 0
        while at < len(word):
            best = max((len(t) for t in tokens if word.startswith(t, at)), default=0)
            count += 1 if best else len(word[at].encode())
            at += best or 1
        assert counter.count_word(word) == count, word


def test_token_count_of_odd_texts(spark):
    model = ship_file(spark, tokenizer_file("piece_bpe_32k.model"))
    rows = spark.createDataFrame([(None,), ("",), ("the the",)], "text string")
    assert [r[0] for r in rows.select(token_counts.token_count(F.col("text"), model)).collect()] == [0, 0, 2]


def test_hilbert_curve_visits_every_cell_in_steps_of_one():
    points = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    path = points[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length", [16, 4096])
def test_packing_holds_every_id_once_in_full_sequences(spark, length):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ODD_TEXTS + made_up_texts(200)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, curve string")
    pieces = packing.pack(docs.repartition(4), ship_file(spark, path), 2, length).collect()
    ids: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert len(ids.setdefault(p["doc_id"], [])) == p["start"] and len(p["ids"]) == 4 * p["length"]
        ids[p["doc_id"]] += unpacked(p["ids"])
    for i, text in enumerate(texts):
        assert ids[i] == [*library.encode(text or "", add_special_tokens=False).ids, 2], text
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(filled[s] == length for s in range(len(filled) - 1)) and filled[len(filled) - 1] <= length


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, ship_file(spark, tokenizer_file("word_bpe_49k.json")), 2).count() == 0
