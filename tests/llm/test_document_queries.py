"""Whole queries over stored tables against plain Python versions of what they return."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from lendwise.llm import neardup, packing, quality, substrings, toxicity, warc


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_measures_of_documents(spark, folder, documents):
    want = Counter()
    for doc_id, text in documents:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 2 * len(again) > len(words)
        want[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, quality.document_quality(spark, folder).select(*columns).collect())) == want


def test_digests_of_what_stays(spark, folder, documents):
    texts = [words_of(text) for _, text in documents]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, _), w in zip(documents, texts):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert Counter(map(tuple, substrings.repeated_passages(spark, folder).select(*columns).collect())) == want


def test_packed_pieces(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows, sequences = packing.packed_documents(spark, folder).collect(), defaultdict(list)
    ids = defaultdict(list)
    for doc_id, text in documents:
        ids[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces = [np.array(x[r.start : r.start + r.length], "<u4") for x in ids[r.doc_id] if len(x) == r.doc_tokens]
        assert r.ids_crc32 in {zlib.crc32(p.tobytes()) for p in pieces}
    assert sum(r.length for r in rows) == sum(len(x) for found in ids.values() for x in found)
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096


def test_near_duplicate_groups(spark, folder, documents):
    sets = defaultdict(list)
    for doc_id, text in documents:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        sets[doc_id].append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    sets.pop(None, None)
    first = {i: i for i in sets}
    close = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    links = [(i, k) for i in sets for k in sets if i < k and any(close(a, b) for a in sets[i] for b in sets[k])]
    for _ in range(len(links)):
        before = dict(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            break
    rows = [r for r in neardup.near_duplicate_documents(spark, folder).collect() if r.doc_id is not None]
    assert {r.doc_id: r.component_id for r in rows} == first
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    first = {}
    for page_id, body in pages:
        first[body] = min(page_id, first.get(body, page_id))
    want = set()
    for page_id, body in pages:
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        origin = None if first[body] == page_id else first[body]
        want.add((page_id, len(body), digest, "response" if origin is None else "revisit", origin))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    rows = warc.archived_pages(spark, folder).select(*columns).collect()
    assert len(rows) == len(pages)
    if len({page_id for page_id, _ in pages}) == len(pages):
        assert set(map(tuple, rows)) == want


def test_toxicity_columns(spark, folder, documents):
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(doc_id for doc_id, _ in documents)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_pipeline_packs_only_good_documents(spark, folder):
    good = {r.doc_id for r in quality.document_quality(spark, folder).where("kept").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.doc_id in good and r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert bool(good) == bool(rows) and max(sizes.values(), default=0) <= 4096
