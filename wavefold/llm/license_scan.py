"""Scan texts for short license notices, also misspelt ones.

Exact phrases are found word by word. For phrases and longer notices that were
retyped with a few errors, each of them is cut into one piece more than the errors allowed: however
the errors fall, one piece must survive unchanged (the pigeonhole principle).
Texts are searched for the pieces as plain bytes, and only around a find does
the ``regex`` library match the notice with bounded errors.

Null texts count as empty. Texts without words have no places and score 0.
"""

from __future__ import annotations

from itertools import pairwise

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import folded_words, merged

#: Phrases that name a license wherever their words stand together, and its label. Also searched with errors.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Longer notices searched with errors, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the apache license": "apache",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
}

#: A notice may have one error for so many of its characters.
CHARS_PER_ERROR = 11


class Notice:
    """One notice with its exact seeds and its pattern with bounded errors."""

    def __init__(self, text: str, label: str):
        self.label, self.size = label, len(text)
        words = text.encode().split()
        # An error in a short name makes it another word, as in "bit license".
        self.names = {w for w in words if len(w) <= 3} if len(words) == 2 else set()
        self.errors = len(text) // CHARS_PER_ERROR
        cuts = [len(text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(start, text[start:end].encode()) for start, end in pairwise(cuts)]
        self.pattern = regex.compile(b"(?e)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(text).encode(), self.errors))

    def places(self, body: bytes) -> list[tuple[int, int, int]]:
        """(start, end, errors) of each match in ``body``, which has a space at both ends."""
        reach = []
        for offset, seed in self.seeds:
            at = body.find(seed)
            while at >= 0:
                first = at - offset - self.errors - 1
                reach.append((max(0, first), first + self.size + 2 * self.errors + 2))
                at = body.find(seed, at + 1)
        found, done = [], 0
        for start, end in merged(reach):
            for match in self.pattern.finditer(body, max(start, done), min(end, len(body))):
                if self.names <= set(match.group().split()):
                    found.append((*match.span(), sum(match.fuzzy_counts)))
                done = match.end()
        return found


def exact_places(body: bytes, phrase: bytes) -> list[int]:
    """Character offsets where the phrase's words stand consecutively."""
    found, at = [], body.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at + 1)
        at = body.find(b" " + phrase + b" ", at + 1)
    return found


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Per document: exact phrase places, labels, the fuzzy spans and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact
    phrases; ``labels`` adds those of notices and phrases with errors. ``spans``
    lists the matches with at most the allowed errors as (label, first word, word after the last, errors). ``score`` is 1
    for an exact phrase, else the best share of a notice that is free of errors.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    exact = [(phrase.encode(), label) for phrase, label in phrases.items()]
    fuzzy = [Notice(notice, label) for notice, label in (*notices.items(), *phrases.items())]

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, spans array<struct<label string, start int, end int, errors int>>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = folded_words(value)
            body = b" %s " % b" ".join(words)
            places = [(at, label) for phrase, label in exact for at in exact_places(body, phrase)]
            near = [(notice, *place) for notice in fuzzy for place in notice.places(body)]
            spans = [(n.label, body.count(b" ", 0, start) - 1, body.count(b" ", 0, end), errors) for n, start, end, errors in near]
            base = {label for _, label in places}
            score = 1.0 if places else max((1 - errors / n.size for n, _, _, errors in near), default=0.0)
            ends = [body.count(b" ", 0, at) - 1 for at in (min(places)[0], max(places)[0])] if places else [None, None]
            labels = base | {span[0] for span in spans}
            rows.append((len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans))
        frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(doc_id), scan(F.col(text)).alias("__scan")).select(doc_id, "__scan.*")
