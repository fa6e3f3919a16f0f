"""Spelling variants, centroid clusters and the language model against plain loops on small rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.llm import centroids, language_model, spelling


# ---------------------------------------------------------------------------
# Spelling variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(words: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v.encode()), default=None) for w in words}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 7))): pick.choice([1, 1, 2, 5, 25, 25, 700]) for _ in range(250)}
    words |= {"aaaaaa": 3, "aaaaaaa": 15, "aaaaaaaa": 75, "x": 1, "z" * 300: 1, "z" * 301: 9, "": 4}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    rows = [tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(words) and set(rows) == expected_variants(words, 5)


def test_variants_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts_cover_whole_texts(spark):
    texts = [None, "", "Été ÉTÉ été, a1b", "A-a " * 5000, "A-a " * 5000, "123"]
    rows = spelling.word_counts(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")).collect()
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in rows} == runs and len(rows) == len(runs)


# ---------------------------------------------------------------------------
# Centroids


@pytest.mark.parametrize("largest", [3, 300, 2**40])
def test_nearest_equals_all_distances(largest):
    pick = np.random.default_rng(largest)
    vectors, around = (pick.integers(-largest, largest, (n, 8), endpoint=True) for n in (500, 30))
    around[7] = around[3]
    cluster, distance = centroids.nearest(*centroids._whole_numbers(vectors, around))
    apart = ((vectors.astype(object)[:, None] - around.astype(object)[None]) ** 2).sum(axis=2)
    assert (distance == apart.min(axis=1)).all()
    assert cluster.tolist() == [row.index(min(row)) for row in apart.tolist()]


def expected_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int):
    moved = [v for _, v in sorted(rows)[:k]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    assign = lambda v: min(range(len(moved)), key=lambda c: (distance(v, moved[c]), c))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in rows:
            members[assign(v)].append(v)
        moved = [[sum(x) // len(x) for x in zip(*members[c])] if members[c] else moved[c] for c in range(len(moved))]
    return sorted((i, assign(v), distance(v, moved[assign(v)])) for i, v in rows), moved


def test_clusters_equal_a_plain_loop(spark):
    pick = random.Random(9)
    rows = [(i, [pick.randrange(-40, 40) + 90 * (i % 4) for _ in range(5)]) for i in range(300)]
    rows += [rows[0], (1000, rows[0][1]), (1001, [10**6] * 5)]
    table = spark.createDataFrame([*rows, (2000, None)], "vec_id long, vector array<long>").withColumn("cluster", F.lit("x"))
    found = centroids.clusters(table.repartition(4), F.col("vec_id"), k=6, rounds=3)
    assigned, moved = expected_clusters(rows, 6, 3)
    assert sorted(tuple(r) for r in found.vectors.select("vec_id", "cluster", "distance").collect()) == assigned
    summary = {r.cluster: r for r in found.centroids.collect()}
    assert [summary[c].centroid for c in range(6)] == moved
    assert sum(r.inertia for r in summary.values()) == sum(d for _, _, d in assigned)
    assert sum(r.size for r in summary.values()) == len(rows)


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [5, 5]), (3, None)], "vec_id long, vector array<long>")
    assert {tuple(r) for r in centroids.clusters(table, F.col("vec_id")).vectors.collect()} == {(1, 0, 0), (2, 1, 0)}
    assert centroids.clusters(table.where("vec_id = 3"), F.col("vec_id")).vectors.count() == 0


# ---------------------------------------------------------------------------
# Language model


def expected_scores(texts: list[str | None], learned: list[bool], order: int, strength: float):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [["<end>", *re.findall("[^\x20\x09-\x0D]+", lower(t)), "<end>"] for t in texts]
    counts, followed = Counter(), Counter()
    for sequence, learn in zip(tokens, learned):
        for i in range(1, len(sequence) if learn else 0):
            for size in range(1, min(order, i + 1) + 1):
                gram = tuple(sequence[i - size + 1 : i + 1])
                counts[gram] += 1
                followed[gram[:-1]] += 1
    types = sum(len(g) == 1 for g in counts)
    total = followed[()]

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + types + 1)
        return (counts[gram] + strength * probability(gram[1:])) / (followed[gram[:-1]] + strength)

    for s in tokens:
        grams = [tuple(s[max(0, i - order + 1) : i + 1]) for i in range(1, len(s))]
        known = sum(counts[g[-1:]] > 0 for g in grams)
        logs = [math.log10(probability(g)) for g in grams]
        yield len(grams), known, total, sum(math.log10(probability(g[-1:])) for g in grams), sum(logs)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_probabilities_by_definition(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    pick = random.Random(order)
    texts = [" ".join(pick.choice(["the", "The", "of", "cat", "dog", f"w{pick.randrange(99)}"]) for _ in range(pick.randrange(60))) for _ in range(80)]
    texts += [None, "", " \n", texts[0], texts[0], "new unknown words", "of the cat " * 3000, "x" * 9000]
    learned = [i % 4 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "s", l) for i, (t, l) in enumerate(zip(texts, learned))], "doc_id long, text string, score string, l boolean")
    found = {r.row.doc_id: r for r in language_model.text_scores(docs, F.col("l"), order, 7.0).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(expected_scores(texts, learned, order, 7.0)):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[:3]
        assert (r.base_score, r.score) == pytest.approx(expected[3:], rel=1e-9)


def test_scores_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert language_model.text_scores(docs.limit(0), F.lit(True)).count() == 0
    assert {r.score for r in language_model.text_scores(docs, F.lit(None).cast("boolean")).collect()} == {0.0}


def test_held_out_documents_are_likelier_in_context(spark, medium_dir):
    rows = language_model.document_scores(spark, medium_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]
