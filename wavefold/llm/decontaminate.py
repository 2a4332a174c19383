"""Benchmark decontamination with a generalised suffix automaton.

The test items, normalised to words, are merged into one automaton whose paths
are all runs of words that any item contains. Training text then streams
through it word by word. The automaton keeps the length of the longest item run
that ends at the current word, so each text is read once whatever the number of
items. A run of ``window`` words marks the words it covers; an item shorter than
``window`` marks a text only where the whole item occurs.

Null or wordless texts have no words and no hits. Items without words match
nothing. Repeated documents are judged alike; repeated item ids count once. Items
without an id are searched too, but can't be named among the items found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import WORD, folded_words, merged

#: Bytes of item text that one automaton holds at most, on average over packs.
PACK_BYTES = 1_000_000


class ItemAutomaton:
    """Suffix automaton over the words of several items, with the items of each state."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in folded_words(text)]
            if words:
                texts.append((item_id, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        self._label(texts)

    def _add(self, length: int, link: int, follows: dict[int, int]) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the run of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _label(self, texts: list[tuple[str, list[int]]]) -> None:
        """Note which items contain each long run, and where a short item ends as a whole."""
        self.items: list[set[str | None]] = [set() for _ in self.next]
        whole: dict[int, dict[int, set[str]]] = {}
        for item_id, words in texts:
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while self.length[above] >= self.window and item_id not in self.items[above]:
                    self.items[above].add(item_id)
                    above = self.link[above]
            if len(words) < self.window:
                whole.setdefault(state, {}).setdefault(len(words), set()).add(item_id)
        self.short: list[tuple[tuple[int, set[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = self.short[self.link[state]] + tuple(whole.get(state, {}).items())

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of every window found in ``words``."""
        follows, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        state = matched = 0
        for at, word in enumerate(map(self.vocabulary.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in follows[state]:
                state = link[state]
                matched = length[state]
            state = follows[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                run = state
                while length[link[run]] >= window:
                    run = link[run]
                yield at - window, at, self.items[run]
            if short[state]:
                for size, items in short[state]:
                    if size <= matched:
                        yield at - size, at, items

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of hit words, in order, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end, items in self.hits(words):
            found |= items
            while spans and start <= spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans, found


def _pack_count(items: DataFrame, text: str) -> int:
    size = items.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return -(-size // PACK_BYTES) or 1


def _packs(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[ItemAutomaton]:
    """One automaton per pack of items, so that no task has to hold all of a large test collection."""
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("body"))
    packs = _pack_count(items, text)
    for pack in range(packs):
        yield ItemAutomaton(rows.filter(F.pmod(F.xxhash64("item", "body"), F.lit(packs)) == pack).toLocalIterator(), window)


def _matcher(automaton: ItemAutomaton):
    @F.pandas_udf("n_words long, spans array<array<int>>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = folded_words(text)
            spans, found = automaton.spans(words)
            rows.append((len(words), spans, list(found - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match


def _covered(spans: Column) -> Column:
    """Words that lie in any of the [start, end) spans, which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span[1]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span[1] - F.greatest(seen["end"], span[0]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def _searched(docs: DataFrame, items: DataFrame, item_id: str, item_text: str, window: int) -> DataFrame:
    """``docs`` with the n_words of their ``body``, and the spans and items that all packs find in it.

    Documents are only mapped, never shuffled. When the items need several
    automata, documents pass through them one after the other and the found
    spans are written in between.
    """
    columns, found = docs.columns, docs
    for automaton in _packs(items, item_id, item_text, window):
        spans, names = F.col("hit.spans"), F.col("hit.items")
        if found is not docs:
            found = found.checkpoint()
            spans, names = F.concat("spans", spans), F.array_union("items", names)
        found = found.withColumn("hit", _matcher(automaton)("body"))
        found = found.select(*columns, F.col("hit.n_words").alias("n_words"), spans.alias("spans"), names.alias("items"))
    return found


def find_benchmark_text(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Per document: its id, n_words, spans of hit words, n_hit words and the sorted ids of the items found."""
    found = _searched(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body")), items, item_id, item_text, window)
    return found.select(F.col("doc_id").alias(doc_id), "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items"))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    places = [m.span() for m in re.finditer(WORD, text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def _scrubber(automaton: ItemAutomaton, max_coverage: float):
    @F.pandas_udf("body string, whole boolean")
    def scrub(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            words = folded_words(body)
            spans, _ = automaton.spans(words)
            whole = sum(end - start for start, end in spans) <= max_coverage * len(words)
            while spans and whole:
                body = _cut(body, spans)
                spans, _ = automaton.spans(folded_words(body))
            rows.append((body, whole))
        return pd.DataFrame(rows, columns=["body", "whole"])

    return scrub


def _remove_by_packs(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int, max_coverage: float) -> DataFrame:
    """``remove_benchmark_text`` for items in several packs: each cut takes the spans of all packs at once.

    Only documents that were cut are searched again.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(text, merged([tuple(span) for span in found])) for text, found in zip(texts, spans, strict=True)], dtype=object)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("body"))
    clean: list[DataFrame] = []
    while not clean or not rows.isEmpty():
        found = _searched(rows, items, item_id, item_text, window).checkpoint()
        hit = found.filter(F.size("spans") > 0)
        if not clean:
            hit = hit.filter(_covered(F.col("spans")) <= max_coverage * F.col("n_words"))
        clean.append(found.filter(F.size("spans") == 0).select("row", "body"))
        rows = hit.select("row", without("body", "spans").alias("body"))
    return reduce(DataFrame.unionAll, clean).select(*((F.col("body") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut the hit spans out of the texts and drop documents that are mostly test items.

    Keeps the columns of ``docs``. A document goes when more than
    ``max_coverage`` of its words are hit; else only the hit spans go. Cutting
    repeats until no window is left, since words that meet after a cut can form
    a new one. Clean documents come back unchanged, null texts too.
    """
    if _pack_count(items, item_text) > 1:
        return _remove_by_packs(docs, items, text, item_id, item_text, window, max_coverage)
    mark, columns = "__kept_text", docs.columns
    (automaton,) = _packs(items, item_id, item_text, window)
    docs = docs.withColumn(mark, _scrubber(automaton, max_coverage)(F.col(text))).filter(F.col(f"{mark}.whole"))
    return docs.select(*(F.col(f"{mark}.body").alias(c) if c == text else F.col(f"`{c}`") for c in columns))
