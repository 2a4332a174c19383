"""Learned quality rules: an ordered list of threshold conditions on text statistics.

Statistics are worked out inside each row with Spark's own functions. From
labelled rows, sequential covering learns one rule after the other: a rule grows
by the threshold that best separates bad texts from good ones, is pruned on rows
kept aside, and takes the rows it covers out of the next rule's view. Every step
is one small aggregation over all labelled rows. The finished list is a plain
``CASE WHEN`` expression that people can read and edit.

Null texts have no words. Without labelled rows there are no rules and every
text passes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import written

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Words in the windows whose repetition within a text counts.
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: str) -> Column:
    """The hash of the window that starts at each word; none in a text of fewer words."""
    count = F.greatest(F.size(words) - WINDOW + 1, F.lit(0))
    shifted = F.arrays_zip(*(F.slice(words, at + 1, count).alias(f"w{at}") for at in range(WINDOW)))
    return F.transform(shifted, lambda window: F.xxhash64(window))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given the hash of the window at each place."""
    placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    twice = let(placed, lambda s: F.filter(s, lambda x, i: same(F.get(s, i - 1), x) | same(F.get(s, i + 1), x)))
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    words = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, at: F.struct((at + WINDOW).alias("end"), (seen["n"] + WINDOW - F.greatest(F.lit(0), seen["end"] - at)).alias("n")),
        lambda seen: seen["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(words).cast("long")


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of counts per document; nothing is shuffled."""
    body = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")).alias("__body"))
    words = body.withColumn("__words", F.array_remove(F.split("__body", SPACE), ""))
    lines = F.filter(F.split("__body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ready = words.select(
        doc_id,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("__body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        lines.alias("__lines"),
        _window_hashes("__words").alias("__windows"),
    )
    return ready.select(
        doc_id,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("__windows")).alias("n_repeat_words"),
    )


def features() -> dict[str, Column]:
    """What rules may put a threshold on, worked out from the statistics."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "letters_per_word": per("word_chars", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Condition, ...]


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(and_, (c.holds(values) for c in rule), F.lit(True))


def _reached(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts the value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: value >= cut))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], rule: Rule) -> Condition | None:
    """The condition that gains most information about bad texts within ``rule``, if any does."""
    inside = rows.filter(_all(rule, {name: F.col(name) for name in cuts})).select("bad", F.posexplode("bins").alias("feature", "bin"))
    counts = inside.groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    names = list(cuts)
    best, chosen = 0.0, None
    for at_feature, group in groupby(sorted(counts.collect()), key=lambda r: r["feature"]):
        feature = names[at_feature]
        cells = {r["bin"]: (r["bad"], r["good"]) for r in group}
        all_bad, all_good = (sum(c[i] for c in cells.values()) for i in (0, 1))
        for at, cut in enumerate(cuts[feature], 1):
            over = [sum(c[i] for b, c in cells.items() if b >= at) for i in (0, 1)]
            for above, (bad, good) in ((True, over), (False, (all_bad - over[0], all_good - over[1]))):
                gain = bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0
                if gain > best + 1e-9:
                    best, chosen = gain, Condition(feature, above, cut)
    return chosen


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9, cuts_per_feature: int = 24) -> list[Rule]:
    """Rules for bad texts, from rows with ``features()``, ``bad`` and a ``fold`` of 0, 1 or 2.

    Folds 0 and 1 grow rules and fold 2 prunes them. A rule counts only if at
    least ``min_precision`` of the rows it covers there are bad.
    """
    names = list(features())
    shares = [(i + 1) / (cuts_per_feature + 1) for i in range(cuts_per_feature)]
    found = labelled.agg(*(F.array_union(F.percentile_approx(n, shares, 10_000), F.percentile_approx(F.when(F.col("bad"), F.col(n)), shares, 10_000)).alias(n) for n in names)).first()
    cuts = {n: sorted({c for c in found[n] or [] if c is not None}) for n in names}
    cuts = {n: c for n, c in cuts.items() if c}
    if not cuts:
        return []
    bins = F.array(*(_reached(F.col(n), c) for n, c in cuts.items()))
    labelled = written(labelled.withColumn("bins", bins), "labelled-statistics")
    values = {n: F.col(n) for n in names}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = reduce(lambda df, rule: df.filter(~_all(rule, values)), rules, labelled)
        rule: Rule = ()
        while len(rule) < max_conditions and (more := _grow(left.filter("fold < 2"), cuts, rule)):
            rule = (*rule, more)
        prefixes = [rule[: i + 1] for i in range(len(rule))]
        if not prefixes:
            break
        tests = [F.count_if(_all(p, values) & (F.col("bad") == bad)) for p in prefixes for bad in (True, False)]
        seen = list(left.filter("fold = 2").agg(*(t.alias(f"n{i}") for i, t in enumerate(tests))).first())
        scored = [((bad - good) / (bad + good), -i) for i, (bad, good) in enumerate(zip(seen[::2], seen[1::2], strict=True)) if bad + good and bad / (bad + good) >= min_precision]
        if not scored:
            break
        rules.append(prefixes[-max(scored)[1]])
    return rules


def passes_rules(rules: list[Rule]) -> Column:
    """The list as one ordered conditional: false for the first rule that fits, else true."""
    values = features()
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(_all(rule, values), False)
    return verdict.otherwise(True)
