"""Word splitting and small table helpers shared by the corpus operators.

Words are handled as UTF-8 bytes inside tasks: one ``bytes.translate`` lower-cases
A-Z and blanks every ASCII separator, so splitting runs at C speed and leaves
letters of other scripts untouched.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.session import new_run_dir


def _fold(code: int) -> int:
    char = chr(code)
    if code >= 128 or char.isdigit() or char.islower():
        return code
    return ord(char.lower()) if char.isupper() else ord(" ")


_FOLDED = bytes(_fold(code) for code in range(256))

#: The same words as ``folded_words``, for use on str where offsets matter.
WORD = r"[0-9A-Za-z\x80-\U0010ffff]+"


def folded_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased. None has no words."""
    return text.encode("utf-8", "replace").translate(_FOLDED).split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """A 32-bit hash of every word of the text, in order."""
    return np.fromiter(map(crc32, folded_words(text)), dtype=np.uint32)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that never depends on row order."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, chosen by a hash of ``key``; all of a smaller table."""
    total = df.count()
    if total <= max_rows:
        return df
    steps = 1_000_000
    return df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(steps * max_rows / total))


def sampled_by_class(df: DataFrame, key: Column, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, an equal share for each value of ``label``; small classes stay whole."""
    sizes = df.groupBy(label).count()
    share = max_rows / max(1, sizes.count())
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return df.join(F.broadcast(sizes), label).filter(chance * F.col("count") < share).select(df.columns)
