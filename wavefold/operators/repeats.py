"""Find rows that stand for the same thing and choose the newest of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_repeats(rows: DataFrame, key: Sequence[str], order: Sequence[str], content: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with ``kept`` and ``same_cells``.

    The row that comes last by ``order`` is kept; ``order`` must tell all rows of a key
    apart. ``same_cells`` says whether a row's ``content`` equals that of the kept row.
    Rows with a NULL in the key are left out. The newest row of each key is found by an
    aggregation that starts in every task, so no task has to sort all rows of a frequent key.
    """
    known = rows.dropna(subset=list(key))
    newest = known.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*order, content)).alias("_newest")).where("_rows > 1")
    place = F.struct(*order) == F.struct(*(F.col("_newest")[c].alias(c) for c in order))
    return known.join(newest, list(key)).select(*rows.columns, place.alias("kept"), (F.col(content) == F.col("_newest")[content]).alias("same_cells"))
