"""Language identification by words first, then by ever shorter character runs.

A word seen in training scores by its log frequency in each language. A word
never seen backs off to its character 5-grams, then 4-grams and so on, down to
the longest length at which training knows any of them. The scores of all words
of a text add up to one posterior over the languages.

Texts that are null or hold no letter get ``und`` with score 0. With nothing to
learn from, every text does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import folded_words, sampled_by_class, written

#: Longest character run used for unseen words.
MAX_GRAM = 5

#: Labelled documents to learn from, at most (about): the model must fit into every task.
MAX_TRAIN_DOCS = 20_000

#: Characters of a word that are cut into runs at a time.
PIECE = 50

#: Unseen words remembered by a task before it forgets them again.
REMEMBERED = 500_000


class LogFrequencies:
    """Per key, the log of its smoothed share in each language, centred over the languages."""

    def __init__(self, counts: pd.DataFrame, languages: list[str]):
        keys, rows = np.unique(counts["key"].to_numpy(dtype=object), return_inverse=True)
        table = np.zeros((len(keys), len(languages)))
        np.add.at(table, (rows, counts["lang"].map(languages.index)), counts["n"])
        self.at = dict(zip((k.encode() for k in keys), range(len(keys)), strict=True))
        logs = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(1, len(keys))))
        self.scores = (logs - logs.sum(axis=1, keepdims=True) / max(1, len(languages))).astype(np.float32)


class WordScores(dict):
    """Row of ``table`` for each word; a word's row is worked out when it is first met."""

    def __init__(self, words: LogFrequencies, grams: LogFrequencies):
        super().__init__(words.at)
        self.grams, self.seen = grams, len(words.at)
        self.table = np.concatenate([words.scores, np.zeros((REMEMBERED, words.scores.shape[1]), dtype=np.float32)])

    def __missing__(self, word: bytes) -> int:
        chars = f" {word.decode('utf-8', 'replace')} "
        row = len(self)
        for size in range(MAX_GRAM, 0, -1):
            grams = (chars[i : i + size].encode("utf-8", "replace") for i in range(len(chars) - size + 1))
            known = [self.grams.at[g] for g in grams if g in self.grams.at]
            if known:
                self.table[row] = self.grams.scores[known].mean(axis=0)
                break
        else:
            self.table[row] = 0
        self[word] = row
        return row

    def of(self, text: str) -> np.ndarray:
        """The sum over the words of the text."""
        total = np.zeros(self.table.shape[1])
        words = folded_words(text.lower())
        for start in range(0, len(words), REMEMBERED // 2):
            if len(self) > self.seen + REMEMBERED // 2:
                for word in list(self)[self.seen :]:
                    del self[word]
            rows = list(map(self.__getitem__, words[start : start + REMEMBERED // 2]))
            total += self.table[rows].sum(axis=0, dtype=np.float64)
        return total


def learn_languages(train: DataFrame, doc_id: str, text: str, lang: str, max_docs: int = MAX_TRAIN_DOCS) -> tuple[list[str], LogFrequencies, LogFrequencies]:
    """Count words, and character runs of the words, by language in about ``max_docs`` labelled documents."""
    rows = train.select(F.col(doc_id).alias("id"), F.col(text).alias("body"), F.col(lang).alias("lang")).filter("body is not null and lang is not null")
    word = F.explode(F.split(F.lower("body"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    words = sampled_by_class(rows, F.col("id"), "lang", max_docs).select("lang", word.alias("key")).filter("key <> ''").groupBy("lang", "key").agg(F.count("*").alias("n"))
    words = written(words, "language-words")
    counts = words.toArrow().to_pandas()
    # Long words are cut into overlapping pieces, so that every run starts within one piece only.
    padded = F.concat(F.lit(" "), "key", F.lit(" "))
    pieces = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{1,{PIECE + MAX_GRAM - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    pieces = words.select("lang", "n", F.explode(pieces).alias("piece"))
    starts = F.sequence(F.lit(1), F.least(F.lit(PIECE), F.length("piece")))
    runs = F.flatten(F.transform(starts, lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(MAX_GRAM), F.length("piece") - at + 1)), lambda size: F.substring("piece", at, size))))
    grams = pieces.select("lang", "n", F.explode(runs).alias("key")).groupBy("lang", "key").agg(F.sum("n").alias("n")).filter("n > 1")
    languages = sorted(counts["lang"].unique())
    return languages, LogFrequencies(counts[counts["n"] > 1], languages), LogFrequencies(grams.toArrow().to_pandas(), languages)


def identify_languages(docs: DataFrame, train: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_docs: int = MAX_TRAIN_DOCS) -> DataFrame:
    """Per document its id, the likeliest of the languages in ``train`` and its posterior probability."""
    languages, words, grams = learn_languages(train, doc_id, text, lang, max_docs)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(words, grams)
        for texts in batches:
            yield named(texts, scores)

    def named(texts: pd.Series, scores: WordScores) -> pd.DataFrame:
        rows = []
        for value in texts:
            if not languages or value is None or not any(map(str.isalpha, value)):
                rows.append(("und", 0.0))
                continue
            total = scores.of(value)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            rows.append((languages[best], float(chance[best] / chance.sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.select(F.col(doc_id), identify(F.col(text)).alias("__language")).select(doc_id, "__language.*")
