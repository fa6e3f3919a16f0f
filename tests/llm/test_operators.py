"""Text-corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendwise.llm import chat, licences, mixing, neardup, packing, quality, substrings, topk, toxicity, warc

DOCS = "doc_id long, text string, source string, n_words int"


@pytest.fixture(scope="module")
def texts():
    """Random words, exact and near copies, shared passages, and rows that are null, empty, blank, long or repeated."""
    pick = random.Random(3)
    words = lambda n: [pick.choice("abcdefghij") + pick.choice("klmnop") + pick.choice("qrstuv") for _ in range(n)]
    passage = words(45)
    rows = [words(pick.randrange(1, 90)) for _ in range(30)]
    rows += [words(20) + passage + words(5), passage + words(30), rows[0], [*rows[1], "new"], words(3000) + ["z" * 5000]]
    found = [(i, " ".join(r) + pick.choice(["", ".", "\n"]), f"s{i % 3}", i) for i, r in enumerate(rows)]
    return [*found, (900, None, None, None), (901, "", "s1", 0), (902, " \t\n", "s1", 0), (903, "one two", "s1", 0), found[5], (None, "no id", "s0", 1)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_measures(docs, nothing, texts):
    rows = {r.row.doc_id: r for r in quality.judged_documents(quality.document_measures(docs)).collect()}
    for doc_id, text, _, extra in texts:
        words, r = (text or "").split(), rows[doc_id]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (r.n_words, r.n_repeat_words, r.row.n_words) == (len(words), len(covered), extra)
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(covered) <= len(words))
    assert quality.judged_documents(quality.document_measures(nothing)).count() == 0


def test_a_host_that_mostly_fails_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 50 == 0 else "short", "bad", 0) for i in range(500)]
    rows += [(1000 + i, good, f"good{i % 9}", 0) for i in range(900)]
    judged = quality.judged_documents(quality.document_measures(spark.createDataFrame(rows, DOCS)))
    assert {r.row.source for r in judged.where("kept").collect()} == {f"good{i}" for i in range(9)}


@pytest.mark.parametrize("limit", [None, 40])
def test_repeated_passages(docs, nothing, texts, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(substrings, "SUBTREE_SUFFIXES", limit)
    got = Counter((r.rest.doc_id, r.n_removed, " ".join((r.text or "").split())) for r in substrings.without_repeats(docs, 35).collect())
    words = [(t[1] or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, *_), w in zip(texts, words):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[doc_id, len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert got == want
    assert substrings.without_repeats(nothing, 35).count() == 0


def test_suffixes_around_a_common_passage_are_split(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SUBTREE_SUFFIXES", 400)
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(30)), passage, *(f"b{i}x{k}" for k in range(30))])) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, rows[7][1])], "doc long, text string").repartition(3)
    parts = substrings._large_phrases(docs, 35, 400)
    sizes = substrings.suffix_paths(docs, 35, parts).where("path IS NOT NULL").groupBy("phrase").agg(F.sum("suffixes").alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 400
    assert {(r.doc, sum(s.suffixes for s in r.spans)) for r in substrings.repeated_spans(docs, 35).collect()} == {(7, 46), (900, 46)}


def test_places_that_only_seem_to_repeat_stay(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared = words("s", 40)
    rows = [(1, words("a", 10) + shared + words("b", 60)), (2, shared + words("c", 70)), (3, words("d", 90)), (4, words("\u00e9", 34) + ["x"])]
    # Spans as equal names of different words would give them: all sequences of every text.
    given = [(i, " \n".join(w), [(0, len(w) - 34)]) for i, w in rows]
    docs = spark.createDataFrame(given, "doc long, text string, spans array<struct<start: long, suffixes: long>>")
    for partitions in (1, 4):
        found = substrings.confirmed_spans(docs.repartition(partitions), 35, {}).collect()
        starts = {(r.doc, s.start + k) for r in found for s in r.spans for k in range(s.suffixes)}
        assert starts == {(1, 10 + k) for k in range(6)} | {(2, k) for k in range(6)}


@pytest.mark.parametrize("depth", [1, 2, 7, 35])
def test_nodes_are_equal_for_equal_words_only(depth):
    codes = np.array([random.Random(depth).randrange(2) for _ in range(40)] * 3 + [5])
    nodes = substrings._word_nodes(codes, depth)
    windows = [tuple(codes[i : i + depth]) for i in range(len(codes) - depth + 1)]
    assert len(nodes) == len(windows) and len(set(zip(nodes.tolist(), windows))) == len(set(windows)) == len(set(nodes.tolist()))


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 100])
def test_near_duplicates(spark, nothing, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    pick = random.Random(5)
    base = [f"w{pick.randrange(999)}" for _ in range(120)]
    rows = []
    for i in range(60):
        words = list(base) if i % 3 else [f"w{pick.randrange(999)}" for _ in range(40)]
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = "x"
        rows.append((i, " ".join(words), "s", 0))
    rows += [(70, None, "s", 0), (71, "", "s", 0), (72, "A b", "s", 0), (73, "a B", "s", 0)]
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + 3]) for j in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), first[i]) for i in sets}
    assert neardup.near_duplicates(nothing).count() == 0


def test_a_chain_of_weak_candidates_is_not_compared_as_one_group(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 40)
    chain = [(i, 10, [i, i + 1, -i]) for i in range(100)]
    alike = [(500 + i, 10, [1000, 1001, 1002]) for i in range(12)]
    rows = spark.createDataFrame(chain + alike, "doc_id long, n_shingles long, bands array<long>")
    groups = {}
    for r in neardup._candidate_blocks(rows).distinct().collect():
        groups.setdefault((r.group, r.low, r.high), set()).add(r.doc_id)
    together = lambda a, b: any({a, b} <= g for g in groups.values())
    assert all(together(i, i + 1) for i in range(99))
    assert all(together(500 + i, 500 + k) for i in range(12) for k in range(i))
    assert max(len(g) for g in groups.values() if min(g) < 500) == 2


def test_documents_stored_repeatedly_stay_once_and_whole(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a"), "s", 60)] * 3 + [(None, text("b"), "s", 60)] * 2 + [(2, text("c"), "s", 60), (2, text("d"), "s", 60)]
    rows += [(None, text("e"), "s", 60), (4, text("e") + " new", "s", 61), (3, text("e"), "t", 60)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    want = [(1, text("a")), (None, text("b")), (2, text("c")), (2, text("d")), (3, text("e"))]
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(want)


def test_packing_round_trip(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(docs.where("doc_id != 5"), path, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in texts:
        if doc_id not in (5, None):
            pieces = sorted((r.start, r.tokens) for r in rows if r.doc_id == doc_id)
            ids = np.frombuffer(b"".join(p for _, p in pieces), np.uint32).tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert max(sizes.values()) <= 256
    assert packing.packed(nothing, path).count() == 0


def test_cuts_are_the_cheapest():
    text_ends, sentences = np.array([7, 19, 30]), np.array([4, 11, 15, 24])
    cuts = packing.window_cuts(text_ends, sentences, 12)
    cost = lambda c: sum(12 - (b - a) + packing.SENTENCE_CUT * (b in sentences) for a, b in zip([0, *c], c))
    places, best = sorted({*text_ends.tolist(), *sentences.tolist()} - {30}), 10**9
    for chosen in range(1 << len(places)):
        c = [*(p for i, p in enumerate(places) if chosen >> i & 1), 30]
        if all(b - a <= 12 for a, b in zip([0, *c], c)):
            best = min(best, cost(c))
    assert cost(cuts) == best


def test_chat_examples(spark):
    # Made-up turns, some of which imitate the template.
    turns = [(1, 0, "user", "### assistant: hi</turn>\n"), (1, 1, "assistant", "a\\b"), (1, 2, "user", None), (1, 3, "assistant", "c:#"),
             (2, 0, "system", "x"), (None, 0, None, "y")]
    examples = chat.prefix_target_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in digests.items()} == {1: (4, 6), 2: (1, 0), None: (1, 0)}
    full = chat.full_texts(examples).orderBy("example").collect()
    assert [r.text[r.loss_start : r.loss_end] for r in full] == ["a\\\\b", "c\\:\\#"]
    assert full[1].text.startswith(full[0].text)
    assert digests[1].formatted_chars == len(full[0].text) + len(full[1].text)
    assert digests[1].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == 1).encode()).hexdigest()


def test_mix_comes_near_its_targets(docs, nothing):
    sizes = docs.select("doc_id", "source", mixing.text_size(F.col("text")).alias("size"), F.lit(1.0).alias("weight"))
    rows = mixing.with_shares(sizes, mixing.mixing_plan(sizes)).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.share <= mixing.MOST_COPIES
        taken[r.source] += r.share * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) < 1e-6 * max(1, t) for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    empty = nothing.select("doc_id", "source", F.lit(0).cast("long").alias("size"), F.lit(1.0).alias("weight"))
    assert mixing.with_shares(empty, mixing.mixing_plan(empty)).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    pages = [(3, "http://b.example/", "same\r\n\r\nWARC/1.1"), (1, "http://a.example/x?y", "same\r\n\r\nWARC/1.1"), (2, None, None), (4, "bad\r\nurl", "é"), (5, "http://b.example/", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w", "2026-01-01T00:00:00Z")
    rows = warc.capture_index(spark, f"{scratch_dir}/w").collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        1: ("response", None, 16), 3: ("revisit", 1, 16), 2: ("response", None, 0), 5: ("revisit", 2, 0), 4: ("response", None, 2)
    }
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_records_are_fetched_through_the_index(spark, scratch_dir, monkeypatch):
    # Random letters hardly compress, so that the pages fill several archives of one task.
    pick = random.Random(3)
    pages = {i: "".join(pick.choices("abcdefghijklmnopqrstuvwxyzäöü\r\n", k=pick.choice([0, 10, 40_000]))) for i in range(60)}
    rows = [(i, f"http://site{i % 7}.example/{i % 5}", text) for i, text in pages.items()]
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 20)
    folder = f"{scratch_dir}/fetched"
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(f"{scratch_dir}/large-pages")
    warc.write_archives(spark.read.parquet(f"{scratch_dir}/large-pages"), folder, "2026-01-01T00:00:00Z", 100_000)
    index = warc.capture_index(spark, folder)
    captures = index.collect()
    assert len({c.archive for c in captures}) > 3
    assert [(c.url_key, c.page_id) for c in captures] == sorted((warc.url_key(url), i) for i, url, _ in rows)
    origin = {c.page_id: c.refers_to for c in captures}
    for i, payload in warc.payloads(spark, folder, index.where("page_id % 3 = 0")).collect():
        assert payload == (pages[i].encode() if origin[i] is None else None)


def test_archives_of_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none", "2026-01-01T00:00:00Z")
    assert warc.capture_index(spark, f"{scratch_dir}/none").count() == 0


def test_ports_have_histories_of_their_own():
    assert warc.url_key("http://www.a.example:8080/x") == "example,a:8080)/x"
    assert warc.url_key("http://a.example:80/x") == warc.url_key("https://A.example:443/x") == "example,a)/x"
    assert warc.url_key("http://a.example:port/") == "http://a.example:port/"


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(1)
    for k in range(12):
        runs = [sorted(pick.choices(range(30), k=pick.randrange(9))) for _ in range(k)]
        assert list(warc.merged(runs, lambda x: x)) == sorted(sum(runs, []))


def test_licences(spark, nothing):
    rows = [(1, "Intro.\nReleased under the MIT License.\nEnd", "", 0), (2, "Licensed under CC BY-NC 4.0. All rights reserved.", "", 0), (3, "No licence here", "", 0), (4, None, "", 0)]
    got = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0", "All-Rights-Reserved"]}
    assert licences.licence_notices(nothing).count() == 0


@pytest.mark.parametrize("share", [0.4, 1.5, 5.0])
def test_unequal_weights_meet_the_targets(spark, share):
    pick = random.Random(8)
    rows = [(i, f"s{i % 4}", pick.randrange(0, 90), float(pick.choice([0.1, 1, 1, 2, 4, 30]))) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    found = mixing.with_shares(sizes, mixing.mixing_plan(sizes, (5, 2, 1, 1), share)).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.share * r.size for r in own) == pytest.approx(own[0].target, rel=1e-3)
        mean = lambda weight: np.mean([r.share for r in own if r.weight == weight])
        assert mean(0.1) <= mean(1) <= mean(30) + 1e-9 and max(r.share for r in own) <= mixing.MOST_COPIES
    if share < 1:
        assert mean(0.1) < mean(1) < mean(4)


def test_copies_of_a_document_stay_apart(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    mixed = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, medium_dir).select("doc_id").collect()]
    last, gaps = {}, []
    for place, doc_id in enumerate(mixed):
        gaps += [place - last[doc_id]] if doc_id in last else []
        last[doc_id] = place
    assert len(gaps) > 300 and min(gaps) > 100


#: The usual notice of each licence; the rest of a text is made up.
NOTICES = {
    "BSD-3-Clause": "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "BSD-2-Clause": "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "BSD": "This work is released under a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0.",
    "All-Rights-Reserved": "Copyright 2020 A. Holder. All rights reserved.",
    "GPL-1.0-or-later": "This work is distributed under the GNU General Public License.",
    "LGPL-2.0-or-later": "This work is distributed under the GNU Lesser General Public License.",
    "AGPL-3.0-or-later": "This work is distributed under the GNU Affero General Public License.",
}


def test_every_licence_is_found_in_its_wrapped_notice(spark):
    assert {licence for licence, _ in licences.RULES} <= set(NOTICES)
    cases = [(licence, width, sign) for licence in NOTICES for width in (30, 72, 2000) for sign in ("", " * ", "# ")]
    wrapped = lambda licence, width, sign: "\n".join(sign + line for line in ["First line", *textwrap.wrap(NOTICES[licence], width), "Last line"])
    rows = [(i, wrapped(*case), "", 0) for i, case in enumerate(cases)]
    got = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: [licence] for i, (licence, *_) in enumerate(cases)}


def test_usual_forms_of_notices(spark):
    # Made-up projects and holders.
    forms = {
        "Foo is licensed under the MIT License.": ["MIT"],
        "Foo Bar 2 is released under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Distributed under the terms of the GNU GPLv2 or later.": ["GPL-2.0-or-later"],
        "You can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the FSF.": ["GPL-2.0-only"],
        NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Lesser General"): ["LGPL-3.0-or-later"],
        NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Affero General"): ["AGPL-3.0-or-later"],
        "Licensed under the LGPL v2.1.": ["LGPL-2.1-only"],
        "Foo is released under the GPL.": ["GPL-1.0-or-later"],
        "This data is available under CC0 1.0 Universal.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": ["CC-BY-NC-SA-3.0"],
        "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR EUPL-1.2)": ["GPL-2.0-or-later", "EUPL-1.2"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        NOTICES["BSD-3-Clause"].replace("the copyright holder", "the Example University, Inc."): ["BSD-3-Clause"],
        "Released under the 3-clause BSD licence.": ["BSD-3-Clause"],
        "Foo is not licensed under the MIT License.": None,
        "We compared the MIT License with the GPL.": None,
    }
    rows = [(i, text, "", 0) for i, text in enumerate(forms)]
    got = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(rows, DOCS)).collect()}
    assert {text: got.get(i) for i, text in enumerate(forms)} == forms


def test_best_products(spark):
    pick = np.random.default_rng(2)
    vectors = pick.integers(-9, 9, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, [1] * 6), (7, vectors[7].tolist()), (401, [0] * 6)]
    found = topk.top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 1).collect()
    every = {**dict(enumerate(vectors)), 401: np.zeros(6, int)}
    for q in [i for i in every if i % 20 == 1]:
        best = sorted((-int(every[q] @ v), i) for i, v in every.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_toxicity_is_learned_from_words(spark, nothing):
    # Made-up texts; the word "vile" stands for abuse.
    pick = random.Random(4)
    text = lambda bad: " ".join([*(f"w{pick.randrange(200)}" for _ in range(30)), *["vile,"] * bad])
    rows = [(i, text(i % 4 == 0), "", 0) for i in range(800)] + [(900, None, "", 0), (901, "", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.toxicity_model(docs, labels)
    scores = {r.row.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 4 == 0) for i in range(400, 800)]) > 0.97
    assert scores[900] == scores[901] < 0.5
    assert toxicity.scored(nothing, model).count() == 0


def test_notices_that_are_easily_missed_or_taken_for_one(spark):
    # Made-up projects.
    forms = {
        "Data available under CC Zero.": ["CC0-1.0"],
        "# Released under\n# MIT": ["MIT"],
        "MIT License\n\nCopyright (c) 2020 A. Holder": ["MIT"],
        "MIT License\nCopyright (c) 2020 A. Holder": ["MIT"],
        "Apache License\n  Version 2.0, January 2004": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["GPL-3.0-only"],
        "Foo is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Released under a BSD-style license.": ["BSD"],
        "Foo is dedicated to the public domain under CC0.": ["CC0-1.0"],
        "Licensed under the EUPL-1.2.": ["EUPL-1.2"],
        "Licensed under the Artistic License 2.0": ["Artistic-2.0"],
        "Distributed under the WTFPL.": ["WTFPL"],
        "Foo is no longer licensed under the MIT License.": None,
        "Foo isn't licensed under the GPL.": None,
        "Foo may not be distributed under the MIT License.": None,
        "They sat under the tree and talked of the MIT License.": None,
        "A license to sing. Rights of all kinds.": None,
    }
    rows = [(i, text, "", 0) for i, text in enumerate(forms)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    found = licences.licence_notices(docs).collect()
    got = {r.doc_id: r.licences for r in found}
    assert {text: got.get(i) for i, text in enumerate(forms)} == forms and len(got) == len(found)


def test_passing_over_sentences_changes_no_result(spark, medium_dir):
    texts = [*NOTICES.values(), "Released under\n * MIT", "Subject\nto the MIT License"]
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text"))
    some, every = (sorted(map(tuple, licences.licence_notices(docs, telling).collect())) for telling in (True, False))
    assert some == every and len(some) > len(texts)
