"""Find documents with equal texts, white space aside, with counting quotient filters.

1. Each text is fingerprinted in 64 bits. A task folds its fingerprints into a
   counting quotient filter: the high bits (the quotient) name a run, which holds
   the sorted low bits (the remainders) and a counter for each.
2. The runs of all tasks are merged quotient by quotient. Counters add up, so
   nothing is lost, and a text with millions of copies is one entry per task.
3. Documents whose fingerprint counts more than once are verified on all of their
   bytes: by length and SHA-256. Others cannot have a copy.

Of equal texts the one with the most characters stays, then the smallest id.
Null texts count as empty. Rows that repeat an id each count in their group and
carry the same ``keep_id``. A null id gives way to any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import written
from wavefold.session import bounded_broadcast

#: Fingerprints that share a quotient, on average, and those a task holds before it writes its filter out.
RUN, HELD = 1 << 15, 1 << 21

#: Groups with more members are joined by broadcast; there is at most one for so many documents.
LARGE_GROUP = 100_000

BLANKS = " \t\n\x0b\x0c\r"


def counted(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with the sum of their counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    firsts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else order
    return prints[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def _build_filters(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    low = np.uint64(64 - bits)
    mask = np.uint64((1 << (64 - bits)) - 1)

    def runs(prints: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        quotients = (prints >> low).astype(np.int64)
        cuts = np.flatnonzero(np.diff(quotients)) + 1
        return pd.DataFrame({
            "quotient": quotients[np.append(0, cuts)],
            "remainders": [r.tobytes() for r in np.split(prints & mask, cuts)],
            "counters": [c.tobytes() for c in np.split(counts, cuts)],
        })

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints, counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for frame in frames:
            new = frame["print"].to_numpy(dtype=np.int64).view(np.uint64)
            prints, counts = counted(np.append(prints, new), np.append(counts, np.ones(len(new), dtype=np.int64)))
            if len(prints) > HELD:
                yield runs(prints, counts)
                prints, counts = prints[:0], counts[:0]
        if len(prints):
            yield runs(prints, counts)

    return build


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """(print, copies) of every value in the long column ``print`` that occurs more than once."""
    bits = max(4, (prints.count() // RUN).bit_length())

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders = np.frombuffer(b"".join(runs["remainders"]), dtype=np.uint64)
        remainders, copies = counted(remainders, np.frombuffer(b"".join(runs["counters"]), dtype=np.int64))
        found = remainders[copies > 1] | np.uint64(int(runs["quotient"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"print": found.view(np.int64), "copies": copies[copies > 1]})

    filters = prints.select("print").mapInPandas(_build_filters(bits), "quotient long, remainders binary, counters binary")
    return filters.groupBy("quotient").applyInPandas(merge, "print long, copies long")


def _with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left joined with ``groups``, whose ``size`` says how many rows share a key."""
    large = F.broadcast(groups.filter(F.col(size) > LARGE_GROUP))
    small = bounded_broadcast(groups.filter(F.col(size) <= LARGE_GROUP))
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key, "left"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, digest) for every row; ``digest`` is the SHA-256 of the text without white space."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = docs.select(F.col(doc_id).alias("id"), F.length(whole).alias("chars"), F.translate(whole, BLANKS, "").alias("bare"))
    rows = written(bare.select("id", "chars", F.octet_length("bare").alias("bytes"), F.xxhash64("bare").alias("print"), F.sha2("bare", 256).alias("digest")), "fingerprints")

    repeated = written(repeated_fingerprints(rows), "repeated-fingerprints")
    suspects = _with_groups(rows, repeated, "print", "copies").filter("copies is not null")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), "id"))
    groups = suspects.groupBy("digest", "bytes").agg(best.alias("best"), F.count("*").alias("group_size")).filter("group_size > 1")
    groups = written(groups.select("digest", F.col("best.id").alias("keep_id"), "group_size"), "equal-texts")
    found = _with_groups(rows.select("id", "digest"), groups, "digest", "group_size")
    alone = F.col("group_size").isNull()
    return found.select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "digest",
    )
