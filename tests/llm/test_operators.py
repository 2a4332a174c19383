"""Corpus operators on small made-up rows, compared with plain brute force."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest

from wavefold.llm import decontaminate, minhash, suffix_dedup
from wavefold.llm.decontaminate import find_benchmark_text, remove_benchmark_text
from wavefold.llm.language_id import identify_languages
from wavefold.llm.license_scan import scan_licenses
from wavefold.llm.minhash import drop_near_duplicates, near_duplicates
from wavefold.llm.mixing import mix_documents
from wavefold.llm.quality_model import score_quality
from wavefold.llm.quality_rules import features, learn_rules, passes_rules, text_statistics
from wavefold.llm.suffix_dedup import remove_repeats
from wavefold.llm.text import word_hashes
from wavefold.llm.toxicity import learn_toxicity, toxicity_scores
from wavefold.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, toxic int, id long, body string, seed int"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


#: Made up for the tests: nulls, empty and wordless texts, one very long text, repeated rows, a repeated id.
ODD = [
    (1, None, "en", 0), (2, "", None, None), (3, " \n\t ", "en", 1), (4, "...", "de", 0), (5, sentence(5, 30_000), "en", 0),
    (6, sentence(6, 80), "en", 1), (6, sentence(6, 80), "en", 1), (7, sentence(7, 80), "de", 0), (7, sentence(8, 80), "de", 0),
    (None, sentence(6, 80), None, None), (9, "ein Wort", "de", None), (10, "é漢字 " * 40, "fr", 0),
]


def frame(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), 1, "x", 2) for r in rows], SCHEMA)


def learned_rules(docs):
    stats = text_statistics(docs)
    rows = stats.selectExpr("*", "n_words < 5 as bad", "pmod(doc_id, 3) as fold").select("bad", "fold", *(c.alias(n) for n, c in features().items()))
    return stats.withColumn("kept", passes_rules(learn_rules(rows)))


OPERATORS = {
    "contamination": lambda d: find_benchmark_text(d, d, item_id="doc_id"),
    "benchmark removal": lambda d: remove_benchmark_text(d, d.filter("doc_id < 3"), item_id="doc_id"),
    "toxicity": lambda d: toxicity_scores(d, d, d),
    "language": lambda d: identify_languages(d, d),
    "licenses": lambda d: scan_licenses(d),
    "urls": lambda d: filter_urls(d, "doc_id", "text"),
    "rules": learned_rules,
    "mixing": lambda d: mix_documents(d, d),
    "quality": lambda d: score_quality(d),
    "near copies": lambda d: near_duplicates(d),
    "repeats": lambda d: remove_repeats(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_result_each(spark, name):
    assert OPERATORS[name](frame(spark, ODD)).count() == len(ODD)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](frame(spark, [])).count() == 0


def test_contamination_matches_a_scan_for_every_window(spark):
    items = [(1, sentence(1, 30)), (2, sentence(2, 12)), (3, sentence(3, 4)), (4, sentence(1, 30)[20:] + " zz"), (5, None)]
    parts = [sentence(1, 30).split()[5:20], sentence(3, 4).split(), sentence(2, 12).split()[:9], sentence(2, 12).upper().split()]
    docs = [(i, sentence(50 + i, 9) + " " + " ".join(p) + "; " + sentence(60 + i, 5)) for i, p in enumerate([*parts, sum(parts, [])])]
    found = {r["doc_id"]: r for r in find_benchmark_text(frame(spark, docs), frame(spark, items), item_id="doc_id").collect()}
    for doc_id, text in docs:
        words = re.findall("[0-9a-z]+", text.lower())
        hit, names = set(), set()
        for item, body in items:
            own = (body or "").split()
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words)):
                if size and tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(str(item))
        assert (found[doc_id]["n_hit"], found[doc_id]["items"]) == (len(hit), sorted(names))


def test_removed_benchmark_text_is_gone_and_clean_text_untouched(spark):
    item = sentence(1, 30)
    docs = frame(spark, [(1, f"{sentence(9, 60)}, {item.upper()}! {sentence(10, 60)}"), (2, sentence(11, 50)), (3, item)])
    left = {r["doc_id"]: r["text"] for r in remove_benchmark_text(docs, frame(spark, [(1, item)]), item_id="doc_id").collect()}
    assert left == {1: f"{sentence(9, 60)}, ! {sentence(10, 60)}", 2: sentence(11, 50)}


def test_benchmark_removal_is_the_same_for_items_in_several_packs(spark, monkeypatch):
    one, two = sentence(1, 30), sentence(2, 30)
    a, b, rest = one.split(), two.split(), sentence(9, 80)
    around = [" ".join([*x[:9], *y, *x[9:18]]) for x, y in ((a, b), (b, a))]
    texts = [f"{one} {two} {sentence(8, 40)}", f"{rest} {around[0]}", f"{rest} {around[1]}", rest, None]
    docs, items = frame(spark, list(enumerate(texts))), frame(spark, [(1, one), (2, two)])
    for size in (decontaminate.PACK_BYTES, 60):
        monkeypatch.setattr(decontaminate, "PACK_BYTES", size)
        left = {r["doc_id"]: r["text"] and r["text"].strip() for r in remove_benchmark_text(docs, items, item_id="doc_id").collect()}
        assert left == {1: rest, 2: rest, 3: rest, 4: None}


def test_items_without_an_id_are_searched(spark):
    item = sentence(1, 30)
    docs, items = frame(spark, [(1, f"{sentence(9, 60)} {item}")]), frame(spark, [(None, item), (None, sentence(2, 30))])
    found = find_benchmark_text(docs, items, item_id="doc_id").first()
    assert (found["n_hit"], found["items"]) == (30, [])
    assert remove_benchmark_text(docs, items, item_id="doc_id").first()["text"].strip() == sentence(9, 60)


def test_pairs_with_one_last_word_are_all_evidence(spark):
    """Made-up words, each as common in both classes; only their pairs tell the classes apart."""
    toxic, ordinary = ["aa xx", "bb yy"], ["bb xx", "aa yy"]
    train = frame(spark, [(i, t, None, int(t in toxic)) for i, t in enumerate((toxic + ordinary) * 10)])
    model = learn_toxicity(train, "text", "toxic")
    assert all(model.evidence(t)[0] > 0.1 for t in toxic)
    assert all(model.evidence(t)[0] < -0.1 for t in ordinary)


def test_no_telling_word_is_left_out(spark):
    words = " ".join(f"w{i}" for i in range(5000))
    train = frame(spark, [(i, words, None, 1) for i in range(5)] + [(9, "other", None, 0)])
    assert set(word_hashes(words).tolist()) <= set(learn_toxicity(train, "text", "toxic").words.tolist())


def test_urls(spark):
    urls = {
        "http://www.Example.com/en/a?x": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://x.net/es/1": ("net/es/", "block"),
        "http://casino-1.org/": (None, "block"),
        "https://web.archive.org/web/2020/http://www.example.com/en/1": (None, "allow"),
        "https://archive.org/http://x.casino.com/": (None, "block"),
        "nothing": (None, "allow"),
    }
    rows = filter_urls(frame(spark, list(enumerate(urls))), "doc_id", "text").orderBy("doc_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == list(urls.values())


def test_misspelt_notice_is_found_with_its_span(spark):
    docs = [(1, "aa bb lisensed under the apacha license cc"), (2, "The MIT License; mit license"), (3, "under the license")]
    one, two, three = scan_licenses(frame(spark, docs)).orderBy("doc_id").collect()
    assert (one["n_base"], one["labels"], tuple(one["spans"][0])) == (0, "apache", ("apache", 2, 7, 2))
    assert (two["n_base"], two["first_word"], two["last_word"], two["base_labels"]) == (2, 1, 3, "mit")
    assert (three["labels"], three["score"]) == ("", 0.0)


def test_misspelt_short_phrases_are_found(spark):
    """Made-up texts with a wrong letter in the name of the license."""
    texts = {"Released under the MIT Licence": "mit", "see Apache Licence 2": "apache", "GNU Generel Public Licence": "gpl", "cc bi": "", "a driving licence": ""}
    rows = scan_licenses(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r["labels"], r["n_base"], r["score"] > 0.9) for r in rows] == [(label, 0, label != "") for label in texts.values()]


def test_text_statistics_match_a_plain_count(spark):
    docs = [(1, "a b c d e a b c d e f"), (2, "x y\nx y\n\n \nx  y"), (3, "# a| b"), (4, "a a a a a a a")]
    for row in text_statistics(frame(spark, docs)).collect():
        text = dict(docs)[row["doc_id"]]
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_near_copies_match_all_pairs(spark):
    base = sentence(20, 200).split()
    rng = random.Random(4)
    texts = [sentence(30 + i, 40) for i in range(10)] + [" ".join(base)] * 3
    texts += [" ".join(w if rng.random() > share else "new" for w in base) for share in (0.005, 0.01, 0.02, 0.03) for _ in range(10)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = frame(spark, list(enumerate(texts)))
    assert [r["component_id"] for r in near_duplicates(docs).orderBy("doc_id").collect()] == group
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(group)


def test_no_link_is_lost_between_parts_of_crowded_groups(spark, monkeypatch):
    """Texts change word by word, so each is linked with its neighbours only; limits are tiny."""
    for name, value in {"BUCKET_ROWS": 4, "SEEN_OF": 1, "GROUP_SHINGLES": 300, "SHARED_MEMBERS": 1}.items():
        monkeypatch.setattr(minhash, name, value)
    words, changed = sentence(1, 80).split(), sentence(2, 80).split()
    chain = [" ".join(changed[: 2 * i] + words[2 * i :]) for i in range(30)]
    docs = frame(spark, [(i, text) for i, text in enumerate(chain)] + [(50, sentence(3, 80)), (51, sentence(4, 80))])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == {i: 0 for i in range(30)} | {50: 50, 51: 51}


def test_repeats_match_a_scan_of_every_string(spark):
    shared, line = sentence(70, 60), "é" * 70 + " "
    docs = [(i, t) for i, t in enumerate([sentence(71, 40) + shared, shared[40:] + sentence(72, 9), line * 3, "-" * 450, shared, "x" + shared[:150] + line * 2, sentence(73, 5)])]
    rows = {r["doc_id"]: r for r in remove_repeats(frame(spark, docs)).collect()}
    seen = set()
    for doc_id, text in docs:
        body = text.encode()
        gone = set()
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(body[at : at + 100])
        kept = bytes(c for i, c in enumerate(body) if i not in gone)
        assert (rows[doc_id]["kept_bytes"] if gone else body) == kept
        assert (rows[doc_id]["removed_spans"] is None) == (not gone)


def test_mixing_meets_the_targets(spark):
    words = {"en": "the of and to in", "de": "der die und das ist", "es": "el la de que los"}
    docs = frame(spark, [(i, f"{words[k]} {sentence(i, 20)}", k) for i, k in enumerate(["en"] * 60 + ["de"] * 30 + ["es"] * 10)])
    rows = mix_documents(docs, docs, {"en": 1, "de": 1, "es": 2}).collect()
    tokens = {k: sum(r["n_tokens"] * r["rate"] * r["domains"][k] for r in rows) for k in words}
    assert [round(tokens[k] / sum(tokens.values()), 2) for k in words] == [0.25, 0.25, 0.5]
    assert all(r["rate"] >= 0 for r in rows)


def test_regions_leave_a_task_in_small_frames():
    """A batch of many texts must not be held as regions all at once. The texts are made up."""
    texts = ["".join(random.Random(i).choices("abcdefgh ", k=40_000)) for i in range(80)]
    frames = list(suffix_dedup._all_regions(iter([pd.DataFrame({"id": range(80), "tag": 0, "body": texts})])))
    assert [i for f in frames for i in f["id"].unique()] == list(range(80))
    assert sum(f["n"].sum() for f in frames) == 80 * (40_000 - suffix_dedup.LENGTH + 1)
    assert max(f["id"].nunique() for f in frames) <= 30
