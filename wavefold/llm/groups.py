"""Groups of linked documents: links within a task, and components over the whole cluster."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import written


def link_groups(size: int, linked: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of ``size`` items the first item of its group; ``linked(i)`` marks the items linked with item i.

    Items are compared one against all. Once most of them hang together, only
    the others still have to be compared: every link between two groups has one
    end outside the largest group. So no link that would join groups is missed,
    and a group of near copies needs few comparisons.
    """
    group = np.arange(size)
    compared = np.zeros(size, dtype=bool)
    while True:
        largest = np.bincount(group, minlength=size).argmax()
        left = np.flatnonzero(~compared & (group != largest))
        if not len(left):
            return group
        item = left[0]
        compared[item] = True
        joined = np.unique(np.append(group[linked(item)], group[item]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]


def components(links: DataFrame, job: str) -> DataFrame:
    """(id, component) for every id in the ``a`` and ``b`` of the links; a component is its smallest id.

    Repeats two steps until nothing changes: every id hands the smallest id near
    it to its larger neighbours, then to its smaller ones. Each step is an
    aggregation and a join, and only ever holds one row per link.
    """
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large, job)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*").filter("a <> b").distinct()
        small = written(small, job)
        changed = small.exceptAll(edges).limit(1).count() or edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
