"""The jobs' digests and checksums over whole tables with nulls and repeats, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash

from thermotide.llm import byte_bpe, jobs, token_counts
from thermotide.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root.rstrip('/')}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc)
    want = {
        (doc, min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest())
        for text, docs in groups.items()
        for doc in docs
    }
    got = [tuple(r) for r in jobs.exact_duplicates(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_document_shards(spark, folder, texts):
    rows = jobs.document_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (doc, len(text.encode()) + 16, zlib.crc32(text.encode())) for doc, text in texts.items()
    }
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[shard]) for shard in range(jobs.SHARDS)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)


def test_similar_documents(spark, folder, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {doc: fingerprint(text) for doc, text in texts.items()}
    docs, component = sorted(prints), {}
    for start in docs:
        reached = [] if start in component else [start]
        for doc in reached:
            component[doc] = start
            new = [d for d in docs if d not in component and (prints[d] ^ prints[doc]).bit_count() <= 4]
            component.update(dict.fromkeys(new, start))
            reached += new
    got = [tuple(r) for r in jobs.similar_documents(spark, folder).collect()]
    assert set(got) == {(d, f"{prints[d]:016x}", component[d]) for d in docs} and len(got) == len(docs)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for page in sorted(pages):
        last[pages[page]] = page
    want = {
        (page, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
         *(("response", None) if last[html] == page else ("revisit", last[html])))
        for page, html in pages.items()
    }
    got = [tuple(r) for r in jobs.archived_pages(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def _packed_ids(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_encoded_documents(spark, folder, texts):
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for doc, text in texts.items():
        ids = library.encode_ordinary(text)
        digests = (hashlib.sha256(part).hexdigest() for part in (_packed_ids(ids), text.encode()))
        want.add((doc, len(ids), *digests))
    got = [tuple(r) for r in jobs.encoded_documents(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_document_token_counts(spark, folder, texts):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        tokens = set(token_counts.model_tokens(file.read()))
    longest = max(map(len, tokens))

    def greedy(word):
        at = count = 0
        while at < len(word):
            best = next((n for n in range(longest, 0, -1) if word[at : at + n] in tokens and at + n <= len(word)), 0)
            count += 1 if best else len(word[at].encode())
            at += best or 1
        return count

    counts = {word: greedy("\u2581" + word) for text in texts.values() for word in text.split()}
    want = {(doc, sum(counts[word] for word in text.split())) for doc, text in texts.items()}
    got = [tuple(r) for r in jobs.document_token_counts(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_packed_sequences(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids, end = [*library.encode(text, add_special_tokens=False).ids, jobs.END_ID], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(_packed_ids(ids[r.start : end]))
        assert end == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= jobs.SEQUENCE_LENGTH


def test_url_verdicts(spark, folder):
    want = []
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        _, found, rest = (page.url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = []
        for rule, verdict in jobs.URL_RULES:
            name, slash, start = rule.partition("/")
            if f".{host}".endswith(f".{name}") and path.startswith(slash + start):
                fitting.append((len(rule), rule, verdict))
        want.append((page.page_id, host, path, *(max(fitting)[1:] if fitting else (None, "allow"))))
    assert Counter(tuple(r) for r in jobs.url_verdicts(spark, folder).collect()) == Counter(want)
    assert len({row[3] for row in want}) > 2


def test_languages_are_told_for_held_out_documents_too(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        assert got[doc].held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert (got[doc].lang_pred == "und") == (not any(c.isalpha() for c in text)) and 0 <= got[doc].score <= 1


def test_linked_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    units = {}
    for r in rows:
        vector = np.array(r.embedding or [0], dtype=np.float64)
        if r.label is not None and np.isfinite(vector).all() and vector.any():
            units[r.vec_id] = r.label, vector / np.linalg.norm(vector)
    links = {
        a: {b for b, (label_b, y) in units.items() if a != b and label == label_b and len(x) == len(y) and x @ y >= 0.93}
        for a, (label, x) in units.items()
    }
    lowest = {r.vec_id: r.vec_id for r in rows}
    while (lower := {a: min([low, *(lowest[b] for b in links.get(a, ()))]) for a, low in lowest.items()}) != lowest:
        lowest = lower
    want = {(a, len(links.get(a, ())), low, a == low) for a, low in lowest.items()}
    got = [tuple(r) for r in jobs.linked_embeddings(spark, folder).collect()]
    assert set(got) == want and len(got) == len(rows)
