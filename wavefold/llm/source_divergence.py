"""Show how the sources of each language differ in their words.

Every task folds whole documents into stripes: for each term of a language, the
number of documents that hold it and its count in every source. Stripes are
written out when they fill the task's share of memory, and merged by term. One
pass over the merged stripes then gives the divergence of every two sources, and
of every source from its language, in exact whole numbers.

A term's share in a group is p = 1 + floor(10^9 * (count + 2) / (N + 2 * V)), where V terms
are kept in the language and N is their count in the group. Two shares diverge by
floor((p - q)^2 / (p + q)).

Null texts, languages and sources count as ''. A language without frequent terms
has pairs that diverge by 0 and no terms. The memory of a task grows with the
square of the sources in a language, as the report itself does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import written

#: Documents of its language that must hold a term.
MIN_DOCS = 10

#: Numbers that a task holds in its stripes before it writes them out.
HELD = 4_000_000

#: Rows of stripes handed on at a time.
ROWS = 10_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

Frames = Iterator[pd.DataFrame]


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division so that no step overflows."""
    whole, rest = np.divmod(counts + 2, total + 2 * terms)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digit
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _fold(places: dict[str, dict[str, int]], width: int) -> Callable[[Frames], Frames]:
    """Documents into stripes: the number of documents first, then the count in each source."""

    def spill(stripes: dict[str, dict[bytes, list[int]]]) -> Frames:
        for lang, table in stripes.items():
            terms = list(table)
            for at in range(0, len(terms), ROWS):
                part = terms[at : at + ROWS]
                numbers = np.array([table[t] for t in part], dtype=np.int64)
                yield pd.DataFrame({"lang": lang, "term": [t.decode("utf-8") for t in part], "stripe": [n.tobytes() for n in numbers]})

    def fold(frames: Frames) -> Frames:
        stripes: dict[str, dict[bytes, list[int]]] = {}
        held = 0
        for frame in frames:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"], strict=True):
                table, at = stripes.setdefault(lang, {}), places[lang][source]
                for term, count in Counter(text.encode("utf-8").translate(_LETTERS).split()).items():
                    stripe = table.get(term)
                    if stripe is None:
                        stripe = table[term] = [0] * width
                        held += width
                    stripe[0] += 1
                    stripe[at] += count
                if held > HELD:
                    yield from spill(stripes)
                    stripes, held = {}, 0
        yield from spill(stripes)

    return fold


def _numbers(frame: pd.DataFrame, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(frame["stripe"]), dtype=np.int64).reshape(-1, width)


def _merge(width: int, min_docs: int) -> Callable[[Frames], Frames]:
    """Sum the stripes of each term, which stand next to each other; rare terms go."""

    def merge(frames: Frames) -> Frames:
        last = None
        for frame in frames:
            rows = frame if last is None else pd.concat([last, frame], ignore_index=True)
            new = (rows["term"] != rows["term"].shift()) | (rows["lang"] != rows["lang"].shift())
            firsts = np.flatnonzero(new)
            sums = np.add.reduceat(_numbers(rows, width), firsts)
            rows = rows.iloc[firsts].assign(stripe=[s.tobytes() for s in sums])
            last = rows.iloc[-1:]
            yield rows.iloc[:-1][sums[:-1, 0] >= min_docs]
        if last is not None:
            yield last[_numbers(last, width)[:, 0] >= min_docs]

    return merge


def _totals(width: int) -> Callable[[Frames], Frames]:
    """Per language the number of terms (place 0) and the sum of each source."""

    def total(frames: Frames) -> Frames:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                numbers = _numbers(rows, width).sum(axis=0)
                numbers[0] = len(rows)
                yield pd.DataFrame({"lang": lang, "place": np.arange(width), "total": numbers})

    return total


def _diverge(names: dict[str, list[str]], totals: dict[str, np.ndarray], width: int) -> Callable[[Frames], Frames]:
    """Merged stripes into divergences: a row per source and telling term, and sums per two sources."""

    def diverge(frames: Frames) -> Frames:
        pairs = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                sources = np.array(names[lang], dtype=object)
                counts = _numbers(rows, width)[:, 1 : len(sources) + 1]
                total, terms = totals[lang][1 : len(sources) + 1], int(totals[lang][0])
                p = shares(counts, total, terms)
                q = shares(counts.sum(axis=1), total.sum(), terms)
                sums = np.stack([divergence(p[:, [at]], p).sum(axis=0) for at in range(len(sources))])
                pairs[lang] = pairs.get(lang, 0) + sums
                term, source = np.nonzero((counts > 0) & (p > q[:, None]))
                yield pd.DataFrame({
                    "lang": lang, "source": sources[source], "part": "term",
                    "item": rows["term"].to_numpy()[term], "value": divergence(p[term, source], q[term]),
                })
        for lang, sums in pairs.items():
            sources = np.array(names[lang], dtype=object)
            one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield pd.DataFrame({"lang": lang, "source": sources[one], "part": "pair", "item": sources[other], "value": sums[one, other]})

    return diverge


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): other sources by divergence (``pair``) and the most telling terms (``term``)."""
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = rows.select("lang", "source").distinct()
    names: dict[str, list[str]] = {}
    for lang, source in sorted(map(tuple, groups.collect())):
        names.setdefault(lang, []).append(source)
    places = {lang: {source: at for at, source in enumerate(sources, 1)} for lang, sources in names.items()}
    width = 1 + max(map(len, names.values()), default=0)

    schema = "lang string, term string, stripe binary"
    stripes = rows.mapInPandas(_fold(places, width), schema)
    merged = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInPandas(_merge(width, min_docs), schema)
    merged = written(merged, "term-stripes")
    totals = {lang: np.zeros(width, dtype=np.int64) for lang in names}
    for lang, place, total in merged.mapInPandas(_totals(width), "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total")).collect():
        totals[lang][place] = total

    found = merged.mapInPandas(_diverge(names, totals, width), "lang string, source string, part string, item string, value long")
    found = written(found, "divergences")
    every = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    zero = every.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = found.filter("part = 'pair'").unionByName(zero).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.filter("part = 'term'").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
