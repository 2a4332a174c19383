"""Toxicity scores from two Kneser-Ney word models, one per class.

Two bigram models are counted over all labelled texts, one for toxic texts and
one for ordinary ones. Both back off to the same continuation counts, taken over
both classes, so an expression too rare to tell the classes apart is as likely
under either model and does not move the score. A text's score compares its two
log-likelihoods per word, mapped to 0..1 by a logistic curve. The curve is
fitted on labelled texts that were kept out of the counts.

Counting is a Spark aggregation that grows with the labelled texts. Scoring tasks
get the ratio of every expression that is frequent enough to tell the classes
apart, at 12 bytes each, so what they hold grows with the labelled vocabulary.

Null and empty texts have no evidence and get the score of the average text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import sampled, word_hashes, written

#: Kneser-Ney discount of every count.
DISCOUNT = 0.75

#: A class's own counts speak for an expression that it holds so often, or would hold at the common rate.
TELLING = 5

#: Labelled texts that fit the logistic curve, at most (about).
MAX_CURVE_DOCS = 20_000


def pair_keys(text: str | None) -> np.ndarray:
    """The distinct pairs of a word and the one before it, as numbers: upper half the earlier word, 0 at the start.

    A text counts each expression once, so that one long or repetitive text
    can't make an expression look common in its class.
    """
    words = word_hashes(text).astype(np.int64)
    return np.unique((np.concatenate([[0], words[:-1]]).astype(np.int64) << 32) | words) if len(words) else words


def count_pairs(train: DataFrame, text: str, toxic: str) -> DataFrame:
    """pair, n_toxic, n_ordinary over all texts of ``train``; batches are summed before the shuffle."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, texts in frame.groupby("label")["body"]:
                pairs, n = np.unique(np.concatenate([pair_keys(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n_toxic": n * label, "n_ordinary": n * (1 - label)})

    rows = train.select(F.col(text).alias("body"), (F.col(toxic) == 1).cast("long").alias("label")).filter("body is not null and label is not null")
    counted = rows.mapInPandas(count, "pair long, n_toxic long, n_ordinary long")
    return counted.groupBy("pair").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_ordinary").alias("n_ordinary"))


def _sorted_counts(counts: DataFrame, key: str, values: list[str]) -> pd.DataFrame:
    return counts.select(key, *values).toArrow().to_pandas().sort_values(key, ignore_index=True)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or NaN where ``keys``, which are sorted, lack it."""
    out = np.full(len(wanted), np.nan)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        out[found] = values[at[found]]
    return out


@dataclass
class ToxicModel:
    """Log-likelihood ratios (toxic over ordinary) of all telling words and word pairs, sorted by key."""

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The log-likelihood ratio of the text per word, and per square root of its words.

        Ratios are taken from the median of the text's known words: language and
        topic move all of them alike, and are not what makes a text toxic.
        """
        pairs = pair_keys(text)
        word = looked_up(self.words, self.word_ratio, pairs & 0xFFFFFFFF)
        known = ~np.isnan(word)
        if not known.any():
            return 0.0, 0.0
        pair = looked_up(self.pairs, self.pair_ratio, pairs)
        total = float((np.where(np.isnan(pair), word, pair)[known] - np.median(word[known])).sum())
        return total / len(pairs), total / len(pairs) ** 0.5


def learn_toxicity(train: DataFrame, text: str, toxic: str) -> ToxicModel:
    """Count both classes over all of ``train`` and work out the ratio of every telling expression."""
    pairs = written(count_pairs(train, text, toxic), "toxic-pairs")
    classes = ("toxic", "ordinary")
    sums = [F.sum(f"n_{c}").alias(f"n_{c}") for c in classes]
    ends = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("word")).agg(*sums, F.count("*").alias("kinds"))
    starts = pairs.groupBy(F.shiftrightunsigned("pair", 32).alias("word")).agg(*sums, F.count("*").alias("kinds"))
    names = ["n_toxic", "n_ordinary", "kinds"]
    total = ends.agg(*(F.sum(n).alias(n) for n in names), F.count("*").alias("words"), *(F.count_if(F.col(f"n_{c}") > 0).alias(f"words_{c}") for c in classes)).first().asDict()
    total = {name: value or 0 for name, value in total.items()}
    share = total["n_toxic"] / max(1, total["n_toxic"] + total["n_ordinary"])
    telling = F.greatest(F.col("n_toxic"), (F.col("n_toxic") + F.col("n_ordinary")) * share) >= TELLING
    # Both words of a telling pair are at least as frequent as the pair, so they are telling too.
    word, before = (_sorted_counts(counts.filter(telling), "word", names) for counts in (ends, starts))
    pair = _sorted_counts(pairs.filter(telling), "pair", names[:2])

    chance, pair_chance = {}, {}
    ending = np.searchsorted(word["word"], pair["pair"] & 0xFFFFFFFF)
    earlier = before.iloc[np.searchsorted(before["word"], pair["pair"].to_numpy() >> 32 & 0xFFFFFFFF)].reset_index(drop=True)
    shared = (word["kinds"] + 1) / (total["kinds"] + total["words"] + 1)
    for c in classes:
        own = (word[f"n_{c}"] - DISCOUNT).clip(lower=0)
        chance[c] = (own + DISCOUNT * max(1, total[f"words_{c}"]) * shared) / max(1, total[f"n_{c}"])
        spare = DISCOUNT * earlier["kinds"] / (earlier["n_toxic"] + earlier["n_ordinary"])
        pair_chance[c] = (pair[f"n_{c}"] - DISCOUNT).clip(lower=0) / earlier[f"n_{c}"].clip(lower=1) + spare * chance[c].to_numpy()[ending]
    word_ratio, pair_ratio = (np.log(p["toxic"] / p["ordinary"]).to_numpy(dtype=np.float32) for p in (chance, pair_chance))
    return ToxicModel(word["word"].to_numpy(), word_ratio, pair["pair"].to_numpy(), pair_ratio)


def fit_curve(features: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with a light ridge; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + 1e-2 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def toxicity_scores(docs: DataFrame, train: DataFrame, curve: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Per document its id and a score from 0 to 1: the chance that it is toxic.

    ``train`` and ``curve`` are labelled texts without common documents: the
    first are all counted, a bounded sample of the second fits the curve.
    """
    model = learn_toxicity(train, text, toxic)

    @F.pandas_udf("per_word double, per_root double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.evidence(t) for t in texts], columns=["per_word", "per_root"])

    rows = curve.select(F.col(doc_id).alias("id"), F.col(text).alias("body"), (F.col(toxic) == 1).cast("double").alias("label")).filter("label is not null")
    fitted = sampled(rows, F.col("id"), MAX_CURVE_DOCS).select("label", evidence("body").alias("e")).select("label", "e.*").toArrow().to_pandas()
    slope, root_slope, intercept = (float(w) for w in fit_curve(fitted[["per_word", "per_root"]].to_numpy(), fitted["label"].to_numpy()))

    def score(e: Column) -> Column:
        return 1 / (1 + F.exp(-(slope * e["per_word"] + root_slope * e["per_root"] + intercept)))

    return docs.select(F.col(doc_id), evidence(F.col(text)).alias("__e")).select(doc_id, score(F.col("__e")).alias("score"))
