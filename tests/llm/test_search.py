"""Exact copies, source divergence and hard negatives, each compared with plain brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavefold.llm import exact_dedup, hard_negatives, source_divergence

ODD_TEXTS = [None, "", " \n\t ", "a b", "ab", "a b", "A b", "é漢 字", "é漢字", "word " * 50_000, "word" * 50_000]


@pytest.mark.parametrize("large", [100_000, 2])
def test_exact_duplicates_match_grouping_by_bare_text(spark, monkeypatch, large):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUP", large)
    monkeypatch.setattr(exact_dedup, "HELD", 3)
    rng = random.Random(1)
    rows = [(i, rng.choice(ODD_TEXTS), "x", 1) for i in range(120)] + [(500 + i, f"only {i}", "x", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, copies int").repartition(5)

    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {(i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert len(found) == len(rows)
    assert set(found) == expected


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(exact_dedup.exact_duplicates(docs).select("id", "keep_id", "group_size").collect(), key=str)
    assert sorted(map(tuple, found), key=str) == sorted([(3, 3, 3), (3, 3, 3), (None, 3, 3), (None, None, 1)], key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def divergences(rows, min_docs):
    """The same report by counting everything in Python."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def share(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = share(counts[lang, source])
            parts = {"pair": [], "term": []}
            for other in sources - {source}:
                q = share(counts[lang, other])
                parts["pair"].append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode(), other))
            parts["term"] = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in parts.items():
                for rank, (value, _, item) in enumerate(sorted(found), 1):
                    if part == "pair" or rank <= 10:
                        out.add((lang, source, part, item, -value, rank))
    return out


@pytest.mark.parametrize("held", [4_000_000, 50])
def test_source_divergence_matches_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD", held)
    rng = random.Random(2)
    words = ["Ab", "ab", "c", "dé", "Élan", "漢字", "x1y", "zz", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["web", "news", "books", None]), " ".join(rng.choices(words, k=rng.randint(0, 30))))
        for _ in range(200)
    ] + [("fr", "web", None), ("fr", "new", "un mot"), ("it", "alone", "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, item string, rank int").repartition(6)
    found = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == divergences(rows, 10)


def test_source_divergence_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.source_divergence(docs).count() == 0


def test_shares_of_large_counts_are_exact():
    counts, total, terms = np.array([10**14, 3, 0]), np.int64(3 * 10**14), 7
    expected = [1 + 10**9 * (int(c) + 2) // (int(total) + 2 * terms) for c in counts]
    assert source_divergence.shares(counts, total, terms).tolist() == expected


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hard_negatives.hilbert_index(cells, 3)
    assert sorted(index.tolist()) == list(range(512))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def mined(rows):
    """Hard negatives by scoring every anchor with every row."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, l in scored if l != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("spread", [3, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "MIN_BLOCK", 30)
    monkeypatch.setattr(hard_negatives, "CELLS", 200)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (6, 5))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.integers(-spread, spread, 5)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[10][2]) for i in range(25)] + [(400, 9, [1, 2, 3, 4, 5]), (401, 0, [0] * 5)]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == mined(rows)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, 0, [0.5, -0.001]), (2, None, [1.0]), (3, 0, None), (4, 0, [None, 1.0]), (5, 0, [float("nan")]), (6, 0, [float("-inf")]), (7, 1, [0.5]), (8, 1, [])]
    table = spark.createDataFrame(rows, "v long, l int, e array<float>")
    usable = hard_negatives.whole_numbers(table, F.col("v"), F.col("l"), F.col("e"))
    assert sorted(map(tuple, usable.collect())) == [(1, 0, [128, -1]), (7, 1, [128]), (8, 1, [])]
    # The empty vector scores 0 with everything, so row 1 lies in the window that row 7 sets.
    assert [tuple(r) for r in hard_negatives.hard_negatives(usable, F.col("id") > 0).collect()] == [(8, 7, 1, 1, 0, 0)]
    assert hard_negatives.hard_negatives(usable.limit(0), F.col("id") > 0).count() == 0
