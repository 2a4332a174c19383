"""Quality classifier learned without hand labels.

Several simple heuristics vote on every text: good, bad or no opinion. How far
each can be trusted is estimated from how they agree, with expectation
maximisation over the counts of vote patterns of the whole corpus. The resulting
chance that a text is good then serves as the label for a linear scorer on
hashed features, which also judges texts on which the heuristics are silent.

Texts that are null or have no words get no votes and the score of the
intercept; they pass unless most of the corpus is bad.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import sampled

GOOD, BAD, SILENT = 1, -1, 0

#: Documents that train the scorer, at most (about).
MAX_TRAIN_DOCS = 10_000

#: Size of the scorer's feature table.
BUCKETS = 1 << 13

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(128, 256))
_SHAPES = bytes(ord("X") if c in _CAPITALS else ord("x") if c in _LETTERS else ord("9") if chr(c).isdigit() else c for c in range(256))


def measures(body: bytes) -> dict[str, float]:
    """What the heuristics look at, each from 0 upwards."""
    words, lines = body.split(), [line for line in body.split(b"\n") if line.strip()]
    chars = max(1, len(body) - body.count(b" "))
    windows = list(zip(words, words[1:], words[2:], words[3:], strict=False))
    letters = len(body) - len(body.translate(None, _LETTERS))
    return {
        "capitals": (len(body) - len(body.translate(None, _CAPITALS))) / max(1, letters),
        "marks": 1 - letters / chars,
        "symbols": sum(map(body.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))) / max(1, len(words)),
        "shouts": body.count(b"!") / max(1, len(words)),
        "repeats": 1 - len(set(windows)) / max(1, len(windows)),
        "same_lines": 1 - len(set(lines)) / max(1, len(lines)),
    }


#: Heuristic: (measure up to which it votes good, measure from which it votes bad).
LABELLERS = {
    "capitals": (0.12, 0.35),
    "marks": (0.08, 0.2),
    "symbols": (0.02, 0.25),
    "shouts": (0.05, 0.4),
    "repeats": (0.05, 0.2),
    "same_lines": (0.05, 0.4),
}


def votes(values: dict[str, float]) -> list[int]:
    return [GOOD if values[name] <= good else BAD if values[name] >= bad else SILENT for name, (good, bad) in LABELLERS.items()]


def hashed_features(body: bytes, values: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights: runs of three character shapes, and the coarse size of each measure."""
    shape = np.frombuffer(body.translate(_SHAPES), dtype=np.uint8).astype(np.int64)
    runs = (shape[:-2] * 1_000_003 + shape[1:-1] * 10_007 + shape[2:] * 101) % (BUCKETS - 64)
    buckets, n = np.unique(runs, return_counts=True)
    coarse = [BUCKETS - 64 + 8 * i + min(7, int(10 * value)) for i, value in enumerate(values.values())]
    return np.concatenate([buckets, coarse]), np.concatenate([np.sqrt(n / max(1, len(runs))), np.full(len(coarse), 0.5)])


class LabelModel:
    """How often each heuristic votes each way on good and on bad texts."""

    def __init__(self, patterns: Counter[tuple[int, ...]], rounds: int = 100):
        seen = np.array(list(patterns), dtype=int).reshape(-1, len(LABELLERS))
        counts = np.array(list(patterns.values()), dtype=float)
        bad = np.where((seen == BAD).any(axis=1), 0.9, 0.1)
        for _ in range(rounds):
            share = {True: counts * bad, False: counts * (1 - bad)}
            self.prior = float((share[True].sum() + 1) / (counts.sum() + 2))
            self.table = {
                side: np.array([[(weight[seen[:, i] == vote].sum() + 1) / (weight.sum() + 3) for vote in (SILENT, GOOD, BAD)] for i in range(len(LABELLERS))])
                for side, weight in share.items()
            }
            bad = 1 - self.good(seen)

    def good(self, seen: np.ndarray) -> np.ndarray:
        """The chance that texts with these votes are good."""
        at = np.arange(len(LABELLERS))
        odds = np.log(self.table[False][at, seen]).sum(axis=1) - np.log(self.table[True][at, seen]).sum(axis=1) + np.log(1 / self.prior - 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300, rate: float = 4.0) -> tuple[np.ndarray, float]:
    """Logistic regression on hashed features by gradient steps with momentum."""
    weights, bias = np.zeros(BUCKETS), 0.0
    if not rows:
        return weights, bias
    of = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    at, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    push, bias_push = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(of, weights[at] * value, len(rows)) + bias, -30, 30)))
        miss = (labels - chance) / len(rows)
        push = 0.9 * push + np.bincount(at, miss[of] * value, BUCKETS) - 1e-6 * weights
        bias_push = 0.9 * bias_push + miss.sum()
        weights, bias = weights + rate * push, bias + rate * bias_push
    return weights, float(bias)


def _votes(texts: pd.Series) -> pd.Series:
    return pd.Series([votes(measures(t.encode("utf-8", "replace"))) if t and not t.isspace() else [SILENT] * len(LABELLERS) for t in texts])


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", score: str = "quality_score", max_docs: int = MAX_TRAIN_DOCS) -> DataFrame:
    """``docs`` with the column ``score`` added: the chance, from 0 to 1, that the text is good.

    Vote patterns are counted over all documents (there are at most 3 to the
    power of the heuristics); a bounded sample trains the scorer.
    """
    patterns = docs.groupBy(F.pandas_udf(_votes, "array<int>")(F.col(text)).alias("votes")).count().collect()
    model = LabelModel(Counter({tuple(r["votes"]): r["count"] for r in patterns}))
    bodies = sampled(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).filter("trim(body) <> ''"), F.col("id"), max_docs)

    @F.pandas_udf("good double, buckets array<int>, weights array<float>")
    def example(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            body = value.encode("utf-8", "replace")
            seen = measures(body)
            rows.append((float(model.good(np.array([votes(seen)]))[0]), *hashed_features(body, seen)))
        return pd.DataFrame(rows, columns=["good", "buckets", "weights"])

    examples = bodies.select(example("body").alias("e")).select("e.*").toArrow().to_pandas()
    weights, bias = fit_linear(list(zip(examples["buckets"], examples["weights"], strict=True)), examples["good"].to_numpy())

    @F.pandas_udf("double")
    def linear(texts: pd.Series) -> pd.Series:
        totals = []
        for value in texts:
            total = bias
            if value and not value.isspace():
                body = value.encode("utf-8", "replace")
                at, size = hashed_features(body, measures(body))
                total += float(weights[at] @ size)
            totals.append(total)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(totals, dtype=float), -30, 30))))

    return docs.withColumn(score, linear(F.col(text)))
