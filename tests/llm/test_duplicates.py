"""Exact and near duplicates of texts and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from thermotide.llm import exact_copies, simhash, vector_links
from thermotide.llm.components import connected_components


def lowest_reachable(nodes: list, linked) -> dict:
    """Smallest node that each one reaches, by plain search."""
    lowest = {}
    for start in sorted(nodes):
        todo = [] if start in lowest else [start]
        while todo:
            node = todo.pop()
            if node not in lowest:
                lowest[node] = start
                todo += [other for other in nodes if other not in lowest and linked(node, other)]
    return lowest


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect()
    assert dict(found) == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200, 202: 200}
    assert len(found) == 31 + 40 + 3
    assert connected_components(spark.createDataFrame([], "a long, b long"), "test").count() == 0


def test_exact_copies_match_grouping_by_text(spark):
    rand = random.Random(1)
    long = "abc " * 2000
    texts = [long + "x", long + "y", long + "x", long, None, "", " ", "\n\t", "a  b", "a b", "a\nb", "a b ", "a" * 128, "a" * 128, "a" * 127]
    texts += ["".join(rand.choice("ab ") for _ in range(rand.randrange(5))) for _ in range(200)]
    rows = [(i, t, i, True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, kept boolean").repartition(5)
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    marked = exact_copies.mark_copies(docs)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in marked.collect()} == want
    assert all(r["row"] == r["doc_id"] for r in marked.collect())


def test_repeated_and_null_ids_leave_one_copy(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c")]
    marked = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["keep_id"]) for r in marked if r["kept"]) == [("a", 1), ("b", None), ("c", None)]
    assert exact_copies.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", " \n", "One", "a b c d", "A b\tC d É É É É É", "x y z " * 50 + "\x1c w"]:
        assert simhash.fingerprint(text, 4) == plain(text)
    assert simhash.fingerprint(None, 4) == 0


def test_fingerprints_within_the_limit_share_a_key():
    rand = np.random.default_rng(2)
    left = rand.integers(0, 1 << 63, 3000, dtype=np.uint64) << np.uint64(1)
    flips = [sum(1 << int(b) for b in rand.choice(64, simhash.MAX_BITS, replace=False)) for _ in left]
    right = left ^ np.array(flips, dtype=np.uint64)
    pairs = zip(simhash.fingerprint_keys(left), simhash.fingerprint_keys(right))
    assert all(len(np.intersect1d(a, b)) for a, b in pairs)


def test_the_sign_bit_counts_as_one_differing_bit():
    rows = np.array([[5, 5 ^ (-1 << 63) ^ 0b1110, 1 << 40 | 0xFFFF], [7, -1, -1 << 63 | 7]])
    assert simhash.lowest_linked(rows, 4).tolist() == [[rows[0, 1]] * 2 + [rows[0, 2]], [rows[1, 2], -1, rows[1, 2]]]


@pytest.mark.parametrize("tile_rows", [4, 512])
def test_near_copies_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rand = random.Random(4)
    bits = [1 << b for b in range(63)] + [-1 << 63]
    prints = [0, 0, -1]
    for _ in range(12):
        prints.append(rand.getrandbits(64) - (1 << 63))
        for _ in range(12):
            prints.append(prints[-1] ^ sum(rand.sample(bits, rand.randrange(7))))
    ids = rand.sample(range(1000), len(prints))
    of = dict(zip(ids, prints))
    want = lowest_reachable(ids, lambda a, b: ((of[a] ^ of[b]) & (1 << 64) - 1).bit_count() <= 4)
    docs = spark.createDataFrame(list(zip(ids, prints)), "doc_id long, fingerprint long").repartition(3)
    found = simhash.near_copies(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert {r["doc_id"] for r in found if r["kept"]} == set(want.values())


@pytest.mark.parametrize("tile_rows", [16, 1024])
def test_near_vectors_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_links, "TILE_ROWS", tile_rows)
    rand = np.random.default_rng(6)
    centres = rand.standard_normal((12, 24))
    vectors = [(centres[i % 12] + rand.standard_normal(24) * 0.22).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 3).tolist()]
    rows = [(i, v, i % 12 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, vectors[0], None), (951, [1.0, 2.0], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:153]}
    label = {i: k for i, _, k in rows[:153]}
    near = lambda a, b: label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    want = {i: (sum(near(i, j) for j in unit if j != i), low) for i, low in lowest_reachable(list(unit), near).items()}
    want |= {i: (0, i) for i, _, _ in rows[153:]}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = vector_links.near_vectors(table).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("stored", [False, True])
def test_one_row_of_each_group_stays_as_it_is(spark, tmp_path, stored):
    words = " ".join(f"w{i}" for i in range(300))
    texts = [words, words, f"{words} end", None, "", "other words entirely here", words]
    rows = [(i if i < 6 else 0, t, "old", i, -i, None) for i, t in enumerate(texts)]
    names = "doc_id long, text string, kept string, fingerprint long, component_id long, keep_id long"
    docs = spark.createDataFrame(rows, names)
    if stored:
        docs.repartition(3).write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    exact = exact_copies.without_copies(docs)
    near = simhash.without_near_copies(docs)
    assert exact.columns == near.columns == docs.columns
    exact, near = ([tuple(r) for r in found.collect()] for found in (exact, near))
    assert set(exact + near) <= set(rows)
    assert sorted(r[0] for r in exact) == [0, 2, 3, 5]
    assert sorted(r[0] for r in near) == [0, 3, 5]
    assert exact_copies.without_copies(docs.limit(0)).isEmpty() and simhash.without_near_copies(docs.limit(0)).isEmpty()


def test_tables_as_large_as_the_corpus_are_not_broadcast(spark, tmp_path):
    rows = [(i, f"made up for this test {i % 7} " * 5) for i in range(50)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    links = simhash.fingerprint_links(simhash.with_fingerprint(docs).select("fingerprint").distinct())
    for job in (links, simhash.without_near_copies(docs), exact_copies.without_copies(docs)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
