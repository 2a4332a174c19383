"""Mix documents so that the domains of a corpus reach target shares of its tokens.

Membership is soft. A classifier learned from documents with a known domain
gives every document a posterior over the domains, known or not. Then each
document gets a rate, not below zero, so that the tokens expected per domain meet
the targets. The rates minimise the squared gaps, each relative to the domain's
size, by projected gradient steps. Each step needs one vector for the whole corpus, the gap between the
domains' expected tokens and their targets, which Spark sums over a narrow
table. All steps so far are folded into one expression, so rates are never stored
in between.

The classifier is multinomial naive Bayes on marker words: for each domain, the
words that its documents hold much more often than others do. Null and empty
texts get the prior. Documents without words have no tokens and keep rate 1.
"""

from __future__ import annotations

import warnings
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import sampled, written

#: Documents with a known domain that the classifier learns from, at most (about).
MAX_TRAIN_DOCS = 20_000

#: Marker words kept per domain.
MARKERS = 100


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _marker_counts(words: Column, markers: dict[str, list[str]]) -> list[Column]:
    """How many different marker words of each domain the text has."""
    return [F.size(F.array_intersect(words, _literal(m))) for m in markers.values()]


class DomainClassifier:
    """Log prior of each domain and log chance that a marker word in it is one of each domain's."""

    def __init__(self, known: DataFrame, doc_id: str, text: str, domain: str, max_docs: int = MAX_TRAIN_DOCS):
        rows = known.select(F.col(doc_id).alias("id"), F.col(domain).cast("string").alias("domain"), F.col(text).alias("body")).filter("domain is not null")
        words = written(sampled(rows, F.col("id"), max_docs).select("domain", F.array_distinct(split_words(F.col("body"))).alias("words")), "domain-words")
        sizes = {r["domain"]: r["count"] for r in words.groupBy("domain").count().collect()}
        total = sum(sizes.values())
        self.domains = sorted(sizes)
        size_of = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)) if sizes else F.create_map().cast("map<string,bigint>")
        counts = words.select("domain", F.explode("words").alias("word")).groupBy("word", "domain").count()
        everywhere = F.sum("count").over(Window.partitionBy("word"))
        own = F.col("count") / size_of[F.col("domain")]
        others = (everywhere - F.col("count") + 1) / (F.lit(total + 1) - size_of[F.col("domain")])
        ranked = counts.withColumn("edge", own * F.log(own / others)).filter("edge > 0")
        first = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("edge"), "word"))
        best = ranked.withColumn("rank", first).filter(F.col("rank") <= MARKERS).collect() if sizes else []
        self.markers = {d: [r["word"] for r in best if r["domain"] == d] or [""] for d in self.domains}
        found = words.select("domain", *(c.alias(f"m{i}") for i, c in enumerate(_marker_counts(F.col("words"), self.markers))))
        sums = {r["domain"]: r for r in found.groupBy("domain").agg(*(F.sum(f"m{i}").alias(f"m{i}") for i in range(len(self.domains)))).collect()} if sizes else {}
        self.prior = {d: log(sizes[d] / total) for d in self.domains}
        self.chance = {}
        for d in self.domains:
            seen = [sums[d][f"m{i}"] + 1 for i in range(len(self.domains))]
            self.chance[d] = [log(s / sum(seen)) for s in seen]

    def log_odds(self, counts: list[Column]) -> Column:
        """An array with the log score of each domain, given the text's counts of marker words."""
        return F.array(*(sum((n * F.lit(w) for n, w in zip(counts, self.chance[d], strict=True)), F.lit(self.prior[d])) for d in self.domains))


def posteriors(docs: DataFrame, doc_id: str, text: str, classifier: DomainClassifier) -> DataFrame:
    """Per document: id, n_tokens and the posterior of each domain, in the order of ``domains``."""
    words = docs.select(F.col(doc_id), split_words(F.col(text)).alias("__words"))
    every = sorted({word for markers in classifier.markers.values() for word in markers})
    found = words.select(doc_id, F.size("__words").cast("long").alias("n_tokens"), F.array_intersect("__words", _literal(every)).alias("__found"))
    counted = found.select(doc_id, "n_tokens", F.array(*_marker_counts(F.col("__found"), classifier.markers)).alias("__n"))
    scored = counted.select(doc_id, "n_tokens", classifier.log_odds([F.col("__n")[i] for i in range(len(classifier.domains))]).alias("__odds"))
    top = F.array_max("__odds")
    likely = scored.select(doc_id, "n_tokens", F.transform("__odds", lambda o: F.exp(o - top)).alias("__odds"))
    whole = F.aggregate("__odds", F.lit(0.0), lambda a, b: a + b)
    return likely.withColumn("__whole", whole).select(doc_id, "n_tokens", F.transform("__odds", lambda o: o / F.col("__whole")).alias("posterior"))


def rate_column(steps: list[list[float]]) -> Column:
    """The document's rate after the given steps, starting from 1 and never below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    moved = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - moved(step))))


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float] | None, max_steps: int = 40, tolerance: float = 1e-3) -> tuple[list[list[float]], list[float]]:
    """Gradient steps for ``rate_column``, and the target tokens per domain.

    ``targets`` are weights of the domains; without them each domain weighs its
    present share to the power 0.7, which lifts small domains. A target for a domain
    that no known document has is an error. If the steps end before the targets are
    met, a warning names the domains and their shares.
    """

    def expected(steps: list[list[float]]) -> list[float]:
        sums = [F.sum(F.col("n_tokens") * rate_column(steps) * F.col("posterior")[i]).alias(f"t{i}") for i in range(len(domains))]
        return [value or 0.0 for value in members.agg(*sums).first()]

    tokens = expected([]) if domains else []
    total = sum(tokens)
    if not total:
        return [], tokens
    missing = sorted(d for d, weight in (targets or {}).items() if weight > 0 and d not in domains)
    if missing:
        raise ValueError(f"no document is known to be of these target domains: {', '.join(missing)}")
    weights = [targets.get(d, 0.0) for d in domains] if targets else [t**0.7 for t in tokens]
    goal = [total * w / sum(weights) for w in weights]
    start = [max(t, 1.0) for t in tokens]
    steps: list[list[float]] = []
    for _ in range(max_steps):
        gap = [t - g for t, g in zip(tokens, goal, strict=True)]
        if max(map(abs, gap)) <= tolerance * total:
            break
        steps.append([g / s for g, s in zip(gap, start, strict=True)])
        tokens = expected(steps)
    unmet = [f"{d} {t / total:.3f} instead of {g / total:.3f}" for d, t, g in zip(domains, tokens, goal, strict=True) if abs(t - g) > tolerance * total]
    if unmet:
        warnings.warn(f"target shares not met after {len(steps)} steps: {'; '.join(unmet)}", stacklevel=2)
    return steps, goal


def mix_documents(docs: DataFrame, known: DataFrame, targets: dict[str, float] | None = None, doc_id: str = "doc_id", text: str = "text", domain: str = "lang") -> DataFrame:
    """Per document: id, n_tokens, its posterior by domain, its rate and whole copies.

    A rate of 2.3 means two copies, and a third one for three documents in ten,
    chosen by a hash of the id. ``known`` holds documents whose ``domain`` is known.
    """
    classifier = DomainClassifier(known, doc_id, text, domain)
    members = written(posteriors(docs, doc_id, text, classifier), "domain-members")
    steps, _ = fit_rates(members, classifier.domains, targets)
    rated = members.withColumn("rate", rate_column(steps))
    chance = F.pmod(F.xxhash64(F.col(doc_id), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    named = F.map_from_arrays(_literal(classifier.domains), "posterior")
    return rated.select(doc_id, "n_tokens", named.alias("domains"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
