"""Remove passages that repeat byte for byte anywhere earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.

1. *Places.* Every string of ``LENGTH`` bytes belongs to the ``SEED`` bytes in it
   with the smallest hash. Neighbouring strings mostly share their seed, so a
   text falls into about one region for every 35 bytes. Equal strings have equal
   seeds, wherever they stand.
2. *Regions.* Grouped by seed, regions that equal an earlier one are repeats as a
   whole. Regions whose seed occurs only in equal ones need no further look.
3. *Suffix arrays.* The different regions of a seed may still share strings.
   Their bytes are sorted as suffixes in two stages: only suffixes smaller than
   their successor are sorted directly, and one scan over the buckets of first
   bytes puts the others in place. Neighbours in that order with a common prefix
   of ``LENGTH`` bytes are repeats.

Null texts count as empty. Texts shorter than ``LENGTH`` bytes never change.
Repeated rows (same id and text) are one document. Different texts under one id
are ordered by their checksum. Rows without an id are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wavefold.llm.text import merged, written
from wavefold.session import bounded_broadcast

#: Bytes that must repeat.
LENGTH = 100

#: Bytes of a seed; a power of two.
SEED = 32

#: Text is searched for seeds in pieces of so many bytes, and sorted in blocks of so many.
PIECE, BLOCK = 1 << 19, 1 << 20

#: Regions take several times the memory of their texts, so they leave a task after so many characters of text.
HELD_TEXT = 1 << 20

#: With more different regions, a seed is too frequent for one block: its strings are compared by checksum.
SEED_REGIONS = 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` bytes from each position, by doubling."""
    found, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < SEED:
        found = found[:-width] * (_MIX + np.uint64(2 * width)) + found[width:]
        found ^= found >> np.uint64(29)
        width *= 2
    return found * _MIX


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def regions(body: bytes) -> np.ndarray:
    """A column of (seed, checksum, first start, number of starts) for each region of a text."""
    found = [np.empty((4, 0), dtype=np.int64)]
    for base in range(0, len(body) - LENGTH + 1, PIECE):
        hashes = seed_hashes(np.frombuffer(body, dtype=np.uint8)[base : base + PIECE + LENGTH - 1])
        low = np.uint64((1 << 20) - 1)
        packed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        at = (window_minima(packed, LENGTH - SEED + 1) & low).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        counts = np.diff(np.append(starts, len(at)))
        places = zip((base + starts).tolist(), (base + starts + counts + LENGTH - 1).tolist(), (at[starts] - starts).tolist(), strict=True)
        checks = np.array([xxh3_64_intdigest(body[start:end], offset) for start, end, offset in places], dtype=np.uint64)
        found.append(np.stack([hashes[at[starts]].view(np.int64), checks.view(np.int64), base + starts, counts]))
    return np.concatenate(found, axis=1)


def _by_text_size(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``HELD_TEXT`` characters of text; a longer text has a frame of its own."""
    for frame in frames:
        ends = frame["body"].map(len).cumsum().to_numpy()
        at = 0
        while at < len(frame):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + HELD_TEXT, side="right")))
            yield frame.iloc[at:end]
            at = end


def _all_regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _by_text_size(frames):
        found = [regions(text.encode("utf-8", "replace")) for text in frame["body"]]
        count = [f.shape[1] for f in found]
        values = dict(zip(("seed", "check", "first", "n"), np.concatenate(found, axis=1), strict=True))
        yield pd.DataFrame({"id": np.repeat(frame["id"].to_numpy(), count), "tag": np.repeat(frame["tag"].to_numpy(), count), **values})


def suffix_order(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of ``data`` ordered by the ``LENGTH`` bytes that follow.

    ``words[i]`` ranks the eight bytes from position i.
    """
    size = len(data)
    after = np.append(data[1:].astype(np.int16), -1)
    change = np.where(data != after, np.arange(size), size - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = data[change] < after[change]

    direct = np.flatnonzero(smaller)
    group = np.zeros(len(direct), dtype=np.int64)
    open_ = np.arange(len(direct))
    for depth in range(0, LENGTH, 8):
        if not len(open_):
            break
        key = group[open_] << 32 | words[np.minimum(direct[open_] + depth, size - 1)]
        order = np.argsort(key, kind="stable")
        key, direct[open_] = key[order], direct[open_][order]
        new = np.append(True, key[1:] != key[:-1])
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]

    ends = np.searchsorted(data[direct], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[data[-1]].append(np.array([size - 1]))
    out = []
    for byte in range(256):
        blocks = larger[byte]
        for block in blocks:  # grows while a run of equal bytes leads further back
            before = block[block > 0] - 1
            same = before[data[before] == byte]
            if len(same):
                blocks.append(same)
        bucket = np.concatenate([*blocks, direct[ends[byte] : ends[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(data[before], prepend=-1)) if len(before) else []
        for part in np.split(before, firsts[1:]) if len(before) else []:
            larger[data[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(bodies: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """Offsets in each body whose ``LENGTH`` bytes also start earlier; ``order`` says which bodies come first."""
    data = np.frombuffer(b"\0".join(bodies) + b"\0" * 8, dtype=np.uint8)
    words = np.zeros(len(data) - 7, dtype=np.uint64)
    for at in range(8):
        words = words << np.uint64(8) | data[at : at + len(words)]
    words = np.unique(words, return_inverse=True)[1]
    data = data[: len(words)]
    sizes = np.array([len(b) for b in bodies])
    starts = np.cumsum(sizes + 1) - sizes - 1
    count = np.maximum(sizes - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(bodies)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = np.full(len(data), -1, dtype=np.int64)
    place[starts[owner] + offset] = order[owner] << 32 | offset

    sorted_ = suffix_order(data, words)
    sorted_ = sorted_[place[sorted_] >= 0]
    common = np.arange(1, len(sorted_))
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        common = common[words[sorted_[common] + depth] == words[sorted_[common - 1] + depth]]
    new = np.ones(len(sorted_), dtype=bool)
    new[common] = False
    earliest = np.minimum.reduceat(place[sorted_], np.flatnonzero(new))[np.cumsum(new) - 1] if len(sorted_) else place[:0]
    repeat = np.zeros(len(data), dtype=bool)
    repeat[sorted_[place[sorted_] != earliest]] = True
    return [np.flatnonzero(repeat[s : s + n]) for s, n in zip(starts.tolist(), count.tolist(), strict=True)]


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring starts as (first, number)."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return [(int(run[0]), len(run)) for run in np.split(starts, cuts)] if len(starts) else []


def _repeats_in_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over rows sorted by seed; a seed never spans two blocks."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.empty(len(rows), dtype=np.int64)
        order[np.lexsort((rows["first"], rows["tag"], rows["id"]))] = np.arange(len(rows))
        found = repeated_starts(rows["body"].tolist(), order)
        out = [(i, tag, first + at, n) for i, tag, first, starts in zip(rows["id"], rows["tag"], rows["first"], found, strict=True) for at, n in _runs(starts)]
        return pd.DataFrame(out, columns=["id", "tag", "first", "n"])

    rest: list[pd.DataFrame] = []
    held = 0
    for frame in frames:
        rest.append(frame)
        held += int(frame["body"].map(len).sum())
        if held >= BLOCK:
            rows = pd.concat(rest, ignore_index=True)
            full = int(np.searchsorted(rows["seed"], rows["seed"].iloc[-1]))
            if full:
                yield block(rows.iloc[:full])
            rest = [rows.iloc[full:]]
            held = int(rest[0]["body"].map(len).sum())
    if held:
        yield block(pd.concat(rest, ignore_index=True))


def _cut_regions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the bytes of each region that the arrays ``seed``, ``first`` and ``n`` list."""
    for frame in _by_text_size(frames):
        count = frame["seed"].map(len).to_numpy()
        firsts, sizes = np.concatenate(frame["first"].to_numpy()), np.concatenate(frame["n"].to_numpy())
        texts = np.repeat(np.array([t.encode("utf-8", "replace") for t in frame["body"]], dtype=object), count)
        yield pd.DataFrame({
            "id": np.repeat(frame["id"].to_numpy(), count),
            "tag": np.repeat(frame["tag"].to_numpy(), count),
            "seed": np.concatenate(frame["seed"].to_numpy()),
            "first": firsts,
            "body": [t[at : at + n + LENGTH - 1] for t, at, n in zip(texts, firsts, sizes, strict=True)],
        })


def _merged_spans(firsts: pd.Series, sizes: pd.Series) -> pd.Series:
    """Flat [start, end, start, end ...] of the bytes that the repeated strings cover."""
    return pd.Series([[x for span in merged([(a, a + n + LENGTH - 1) for a, n in zip(f.tolist(), s.tolist(), strict=True)]) for x in span] for f, s in zip(firsts, sizes, strict=True)])


def without(body: bytes, spans: list[int]) -> bytes:
    """``body`` without the bytes of the flat list of spans."""
    edges = [0, *spans, len(body)]
    return b"".join(body[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True))


def _string_checks(bodies: pd.Series) -> pd.Series:
    """A checksum of the ``LENGTH`` bytes from every start."""
    sums = (np.array([xxh3_64_intdigest(b[i : i + LENGTH]) for i in range(len(b) - LENGTH + 1)], dtype=np.uint64) for b in bodies)
    return pd.Series([s.view(np.int64) for s in sums])


def with_tag(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("id"), F.crc32(body.cast("binary")).alias("tag"), body.alias("body"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, tag, spans) of every document with repeats; spans are a flat list of byte offsets, start then end.

    ``tag`` is the checksum of the text, which tells apart texts that share an id.
    """
    bodies = with_tag(docs, doc_id, text).select("id", "tag", "body").filter("id is not null")
    kind = bodies.schema["id"].dataType.simpleString()
    placed = bodies.filter(F.octet_length("body") >= LENGTH).mapInPandas(_all_regions, f"id {kind}, tag long, seed long, check long, first int, n int")
    seed = Window.partitionBy("seed")
    ranked = placed.select(
        "*",
        (F.min("check").over(seed) != F.max("check").over(seed)).alias("differ"),
        F.rank().over(Window.partitionBy("seed", "check").orderBy("id", "tag", "first")).alias("rank"),
    )
    marks = written(ranked.filter("rank > 1 or differ").select("id", "tag", "seed", "first", "n", (F.col("rank") > 1).alias("whole")), "repeated-regions")

    unclear = marks.filter("not whole").groupBy("id", "tag").agg(F.collect_set(F.struct("seed", "first", "n")).alias("m"))
    holders = bounded_broadcast(marks.filter("not whole").select("id", "tag").distinct())
    texts = bodies.join(holders, ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"]).join(unclear, ["id", "tag"])
    cut = texts.select("id", "tag", "body", "m.seed", "m.first", "m.n").mapInPandas(_cut_regions, f"id {kind}, tag long, seed long, first int, body binary")
    different = written(cut, "different-regions")
    crowded = bounded_broadcast(different.groupBy("seed").count().filter(F.col("count") > SEED_REGIONS).select("seed"))
    blocks = different.join(crowded, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
    by_suffix = blocks.select("id", "tag", "seed", "first", "body").mapInPandas(_repeats_in_blocks, f"id {kind}, tag long, first int, n int")
    checks = F.pandas_udf(_string_checks, "array<long>")
    strings = different.join(crowded, "seed", "left_semi").select("id", "tag", "first", F.posexplode(checks("body")).alias("at", "check"))
    strings = strings.select("id", "tag", (F.col("first") + F.col("at")).alias("first"), "check")
    by_check = strings.withColumn("rank", F.rank().over(Window.partitionBy("check").orderBy("id", "tag", "first"))).filter("rank > 1")

    found = marks.filter("whole").select("id", "tag", "first", "n").union(by_suffix).union(by_check.select("id", "tag", "first", F.lit(1)))
    gathered = found.groupBy("id", "tag").agg(F.collect_list(F.struct("first", "n")).alias("m"))
    return gathered.select("id", "tag", F.pandas_udf(_merged_spans, "array<int>")("m.first", "m.n").alias("spans"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeats cut out of the text, and the columns ``kept_bytes`` and ``removed_spans`` added.

    ``kept_bytes`` and ``removed_spans`` are null where nothing was removed. A cut
    can fall within a character; the text loses the rest of it, the bytes don't.
    """
    spans = written(repeated_passages(docs, doc_id, text), "repeated-passages")
    key = [F.col(doc_id).alias("__id"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("__tag")]
    named = spans.select(F.col("id").alias("__id"), F.col("tag").alias("__tag"), F.col("spans").alias("removed_spans"))
    keyed = docs.select("*", *key)
    holders = bounded_broadcast(named.select("__id", "__tag"))

    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        kept = [without(t.encode("utf-8", "replace"), s.tolist()) for t, s in zip(texts, removed, strict=True)]
        return pd.DataFrame({"bytes": kept, "text": [k.decode("utf-8", "ignore") for k in kept]})

    touched = keyed.join(holders, ["__id", "__tag"], "left_semi").join(named, ["__id", "__tag"])
    touched = touched.withColumn("__kept", F.pandas_udf(cut, "bytes binary, text string")(F.col(text), "removed_spans"))
    clean = keyed.join(holders, ["__id", "__tag"], "left_anti")
    changed = touched.select(*(F.col("__kept.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns), F.col("__kept.bytes").alias("kept_bytes"), "removed_spans")
    same = clean.select(*(F.col(f"`{c}`") for c in docs.columns), F.lit(None).cast("binary").alias("kept_bytes"), F.lit(None).cast("array<int>").alias("removed_spans"))
    return changed.union(same)
