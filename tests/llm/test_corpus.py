"""URL rules, languages, shards, archives and the pipeline on small built rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from thermotide.llm import jobs, language_id, shards, url_rules, warc

# Invented words of three invented languages.
SYLLABLES = {"aa": ["tho", "ing", "wer"], "bb": ["über", "sch", "keit"], "cc": ["ción", "los", "ñar"]}


def made_up_text(rand: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rand.choices(SYLLABLES[lang], k=rand.randrange(1, 4))) for _ in range(words))


def test_longest_fitting_rule_wins(spark):
    rules = [("net/", "block"), ("a.net/en/", "allow"), ("a.net/e", "block"), ("b+c.org/x.y/", "allow"), ("b+c.org/x.y/", "allow"), (None, "block")]
    urls = ["http://x.A.net/en/1?q", "https://a.net/es", "http://ba.net/en/1", "http://a.net", "a.net/en/", None, "",
            "ftp://b+c.org/x.y/z#t", "http://bbc.org/x.y/", "x://http://net/", "http://net/\n/x", "http://.net/"] * 2

    def plain(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        cut = rest.find("/") if "/" in rest else len(rest)
        host, path = rest[:cut].lower(), rest[cut:]
        fit = [(-len(r), r, v) for r, v in rules if r and ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        return (host, path, *(min(fit)[1:] if fit else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged} == {i: plain(u) for i, u in enumerate(urls)}
    assert len(judged) == len(urls)


def test_languages_of_held_out_texts(spark):
    rand = random.Random(8)
    rows = [(i, made_up_text(rand, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = jobs.learned_model(spark, docs)
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 .,²", None), (-3, "漢" * 900, None)], docs.schema)
    found = docs.union(odd).select("*", language_id.predicted(F.col("text"), model).alias("p")).select("*", "p.*").collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.9 for r in found if r["lang"])
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] in (-1, -2)} == {-1: "und", -2: "und"}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_word_probability_sums_all_ways_to_cut():
    model = language_id.fit(["x"], ["a", "ab", "b", "▁", "▁a"], ["ab", "b"], language_id.np.array([[3.0], [1.0]]))
    p = dict(zip(model.pieces, model.chances[:, 0]))
    want = p["▁"] * p["a"] * p["b"] + p["▁"] * p["ab"] + p["▁a"] * p["b"]
    assert abs(language_id.np.exp(model.word_scores(["ab"])[0, 0]) - want) < 1e-12


def test_shards_are_equal_and_match_the_mixture(spark):
    sources = ["big"] * 500 + ["mid"] * 300 + ["low"] * 150 + [None] * 53
    rows = [(i if i % 50 else None, s, i) for i, s in enumerate(sources)]
    placed = shards.stratified_shards(spark.createDataFrame(rows, "doc_id long, source string, slot int").repartition(4), 10).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    for source, total in Counter(sources).items():
        share = Counter(r["shard"] for r in placed if r["source"] == source)
        assert all(abs(share[s] - total / 10) <= 2 for s in range(10))
    assert shards.stratified_shards(spark.createDataFrame([], "doc_id long, source string"), 10).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n\n", "x" * 200_000, "<p>a</p>"]
    pages = [(i, f"http://h/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, None, "lone")]
    records = warc.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    warc.write_archives(records, f"{tmp_path}/streams")
    index = warc.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/members")
    found = {r["record_id"].removeprefix(warc.ID_PREFIX): r for r in warc.read_records(index).collect()}
    assert len(found) == index.count() == len(pages)
    for i, _, text in pages:
        payload, record = (text or "").encode(), found["" if i is None else str(i)]
        latest = max((j for j, h in enumerate(html) if (h or "") == (text or "")), default=None)
        assert record["record_type"] == ("response" if i == latest else "revisit")
        assert record["refers_to"] == (None if i == latest else f"{warc.ID_PREFIX}{latest}")
        assert record["payload"] == (payload if i == latest else None)
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    for path in tmp_path.glob("members/*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_archives_named_alike_up_to_a_dot_are_all_kept(spark, tmp_path):
    # So many small files that tasks read several each.
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"page {i}") for i in range(40)], "page_id long, url string, html string")
    (tmp_path / "streams").mkdir()
    for i, row in enumerate(warc.warc_records(pages).collect()):
        (tmp_path / f"streams/crawl.{i:02}.warc.gz").write_bytes(gzip.compress(f"{row['record']}\r\n\r\n".encode()))
    index = warc.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/members")
    assert sorted(r["payload"].decode() for r in warc.read_records(index).collect()) == sorted(f"page {i}" for i in range(40))


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rand = random.Random(9)
    texts = [made_up_text(rand, lang, 60) for lang in SYLLABLES for _ in range(40)]
    odd = [texts[0], texts[1].replace(" ", "\n"), None, "", "123 ..."]
    rows = [(i, t, "aabbcc"[2 * (i // 40) :][:2] if i < 120 else None, "s", 0) for i, t in enumerate(texts + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(120))


def test_language_stage_keeps_texts_that_fit_several_languages_or_have_none_to_fit(spark):
    rand = random.Random(10)
    # Invented texts: the three languages have some words in common.
    rows = [(i, f"taxi hotel {made_up_text(rand, lang, 12)}", lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    rows += [(100, "taxi", None), (101, "hotel taxi", None), (102, "ᚠᚢᚦᚨᚱᚲ ᚠᚢᚦ", None), (103, "12 .", None), (104, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(60), 100, 101}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()} == {*range(60), 100, 101, 102}


def test_texts_to_learn_from_have_the_lowest_hashes(spark):
    ids = spark.range(30_000).selectExpr("if(id % 100 < 99, 'en', if(id % 1000 < 900, 'de', 'fr')) as lang", "id")
    hashes = defaultdict(list)
    for lang, number, hashed in ids.selectExpr("lang", "id", "xxhash64(id)").collect():
        hashes[lang].append((hashed, number))
    expected = {(lang, number) for lang, rows in hashes.items() for _, number in sorted(rows)[:200]}
    assert {tuple(r) for r in language_id.lowest_hashes(ids, 200).collect()} == expected
