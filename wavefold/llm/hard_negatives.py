"""Find hard negatives: vectors of another label that score just below an anchor's positives.

1. *Blocks.* Vectors are ordered along a Hilbert curve through their widest
   dimensions and written in blocks of neighbours. A zone map keeps the smallest
   and largest value of each dimension in every block.
2. *Choice.* From a zone map, interval arithmetic bounds the score that any vector
   of the block can reach with an anchor. An anchor is sent only to blocks whose
   bounds meet one of its score windows.
3. *Search.* A task holds one block and streams the anchors sent to it past it.
   Only the best few rows for each window leave the task.

Positives are found first in the anchor's own block, which gives the score that
the other blocks have to reach. Negatives are then looked for in the windows that
the positives set.

Vectors that are null, or hold null or non-finite components, take no part, nor do
rows without a label. Shorter vectors count as filled up with zeros. Rows that
repeat an id are candidates of their own; an anchor never meets rows of its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import written

#: Dimensions and bits of each that the curve runs through.
CURVE_DIMS, CURVE_BITS = 8, 7

#: Vectors in a block: a share of all, within these bounds.
BLOCKS, MIN_BLOCK, MAX_BLOCK = 128, 1024, 1 << 18

#: Scores computed at a time.
CELLS = 1 << 21

#: Scores lie between these.
LOWEST, HIGHEST = -(1 << 44), 1 << 44


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    index = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, filled up with zeros."""
    sizes = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), width))
    if len(vectors):
        out[np.arange(width) < sizes[:, None]] = np.concatenate(vectors.to_numpy())
    return out


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score of each anchor with any vector between ``low`` and ``high`` of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _curve(low: np.ndarray, high: np.ndarray) -> Callable[[pd.Series], pd.Series]:
    dims = np.argsort(low - high, kind="stable")[:CURVE_DIMS]
    scale = (1 << CURVE_BITS) / (high - low + 1)

    def place(vectors: pd.Series) -> pd.Series:
        cells = (matrix(vectors, len(low)) - low) * scale
        return pd.Series(hilbert_index(cells[:, dims], CURVE_BITS))

    return place


def _best(held: tuple[np.ndarray, np.ndarray, np.ndarray], anchors: pd.DataFrame, same: bool, top: int) -> Iterator[pd.DataFrame]:
    """The ``top`` best held rows of each anchor in each of its windows."""
    ids, labels, vectors = held
    size = len(ids)
    top = min(top, size)
    step = max(1, CELLS // size)
    for at in range(0, len(anchors), step):
        part = anchors.iloc[at : at + step]
        name = part["id"].to_numpy()
        scores = (matrix(part["vector"], vectors.shape[1]) @ vectors.T).astype(np.int64)
        ranked = scores * size + np.arange(size)[::-1]
        allowed = ((part["label"].to_numpy()[:, None] == labels) == same) & (name[:, None] != ids)
        for window, (low, high) in enumerate(zip(np.stack(part["low"]).T, np.stack(part["high"]).T, strict=True)):
            fit = allowed & (scores >= low[:, None]) & (scores <= high[:, None])
            some = np.flatnonzero(fit.any(axis=1))
            order = np.argpartition(np.where(fit[some], ranked[some], np.iinfo(np.int64).min), size - top, axis=1)[:, size - top :]
            row, place = np.repeat(some, top), order.ravel()
            row, place = row[fit[row, place]], place[fit[row, place]]
            yield pd.DataFrame({"anchor_id": name[row], "window": window, "id": ids[place], "score": scores[row, place]})


def _search(blocks: DataFrame, anchors: DataFrame, width: int, same: bool, top: int) -> DataFrame:
    """Best rows per anchor and window, (anchor_id, window, id, score), from the block that each anchor row names."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, held = None, [], None
        for frame in frames:
            for number, rows in frame.groupby("block"):
                if number != block:
                    block, parts, held = number, [], None
                asked = rows["low"].notna()
                stored, anchors_here = rows[~asked], rows[asked]
                if len(stored):
                    parts.append((stored["id"].to_numpy(), stored["label"].to_numpy(), matrix(stored["vector"], width)))
                if len(anchors_here):
                    if held is None:
                        held, parts = tuple(map(np.concatenate, zip(*parts, strict=True))), []
                    yield from _best(held, anchors_here, same, top)

    rows = blocks.unionByName(anchors, allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", F.col("low").isNotNull(), "id")
    found = rows.mapInPandas(scan, "anchor_id long, window int, id long, score long")
    return _first(found, top)


def _first(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vectors`` (id, label, vector).

    Components are whole numbers, as ``whole_numbers`` makes them, and scores are
    inner products. ``is_anchor`` is a condition on ``id``. A negative scores
    between the two percentages ``window`` of the positive's score.
    """
    ranges = vectors.select(F.posexplode("vector").alias("dim", "value")).groupBy("dim").agg(F.min("value"), F.max("value"), F.count("*")).orderBy("dim").collect()
    low, high = (np.array([min(r[1], 0) for r in ranges], dtype=float), np.array([max(r[2], 0) for r in ranges], dtype=float))
    width, total = len(ranges), max((r[3] for r in ranges), default=0)
    size = min(max(total // BLOCKS, MIN_BLOCK), MAX_BLOCK)
    curve = F.pandas_udf(_curve(low, high), "long")
    ordered = vectors.withColumn("curve", curve("vector")).repartitionByRange(-(-total // size) or 1, "curve", "id").sortWithinPartitions("curve", "id")
    blocks = written(ordered.select("id", "label", "vector", F.spark_partition_id().alias("block")), "vector-blocks")

    zones: dict[int, np.ndarray] = {}
    for block, dim, least, most in blocks.select("block", F.posexplode("vector").alias("dim", "value")).groupBy("block", "dim").agg(F.min("value"), F.max("value")).collect():
        zones.setdefault(block, np.zeros((2, width)))[:, dim] = least, most
    numbers = np.array(list(zones), dtype=np.int32)
    floor, ceiling = (np.array([z[side] for z in zones.values()]).reshape(len(zones), width) for side in (0, 1))

    @F.pandas_udf("array<int>")
    def reached(vector: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
        least, most = score_bounds(matrix(vector, width), floor, ceiling)
        lows, highs = np.stack(lows)[:, :, None], np.stack(highs)[:, :, None]
        meet = ((most[:, None] >= lows) & (least[:, None] <= highs)).any(axis=1)
        return pd.Series([numbers[m] for m in meet])

    def sent(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.explode(reached("vector", "low", "high")))

    everything = [F.array(F.lit(LOWEST)).alias("low"), F.array(F.lit(HIGHEST)).alias("high")]
    anchors = blocks.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "block")).alias("a")).select("id", "a.*")
    near = written(_search(blocks, anchors.select("*", *everything), width, True, positives), "near-positives")
    reach = near.filter(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), "score")
    asking = anchors.withColumnRenamed("block", "home").join(reach, "id", "left")
    asking = asking.select("id", "label", "vector", "home", F.array(F.coalesce("score", F.lit(LOWEST))).alias("low"), everything[1])
    far = _search(blocks, sent(asking).filter("block <> home").drop("home"), width, True, positives)
    chosen = written(_first(near.drop("rank").union(far.drop("rank")), positives), "positives")

    # A window is whole scores s with window[0] * positive <= 100 * s <= window[1] * positive.
    bounds = chosen.select(
        F.col("anchor_id").alias("id"), "rank",
        (-F.floor(-F.col("score") * window[0] / F.lit(100).cast("decimal(3,0)"))).cast("long").alias("low"),
        F.floor(F.col("score") * window[1] / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"),
    )
    slots = [F.max(F.when(F.col("rank") == at + 1, F.struct("low", "high"))).alias(f"w{at}") for at in range(positives)]
    windows = bounds.groupBy("id").agg(*slots).select(
        "id",
        F.array(*(F.coalesce(f"w{at}.low", F.lit(HIGHEST)) for at in range(positives))).alias("low"),
        F.array(*(F.coalesce(f"w{at}.high", F.lit(LOWEST)) for at in range(positives))).alias("high"),
    )
    found = _search(blocks, sent(anchors.drop("block").join(windows, "id")), width, False, negatives)
    named = chosen.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def whole_numbers(table: DataFrame, vec_id: Column, label: Column, vector: Column, scale: int = 256) -> DataFrame:
    """(id, label, vector) of the usable rows, each component x as floor(scale * x)."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = table.filter(vec_id.isNotNull() & label.isNotNull() & vector.isNotNull() & finite)
    return rows.select(vec_id.cast("long").alias("id"), label.cast("int").alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
