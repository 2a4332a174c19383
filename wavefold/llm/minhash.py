"""Near-duplicate groups with b-bit MinHash.

Every document becomes a set of word shingles and a signature of its minimum
hashes. Bands of whole minima bring likely pairs into common buckets. Of each
minimum only the lowest bits travel along, packed into a few numbers: counting
equal bits, less those equal by chance, estimates the similarity within a bucket.
Groups that pass are confirmed on the full shingle sets. Buckets and groups too large
for one task are compared in parts, and then joined over all parts (see ``visits``).

Documents with equal sets are collapsed before any comparison, so thousands of
exact copies cost one. Documents with fewer words than a shingle are compared as
a whole. Documents without words are linked with nothing. Rows that share an id
are one document with several texts; rows without an id stand alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.groups import components, link_groups
from wavefold.llm.text import written
from wavefold.session import bounded_broadcast

SHINGLE = 5

#: Minima in a signature, and how many of them form one band. Of pairs that are 80 % alike, all
#: but five in a hundred million share a band.
MINIMA, BAND = 128, 4

#: Bits kept of each minimum, and how far an estimate may fall short before a pair is dismissed:
#: five standard deviations.
BITS, SLACK = 2, 0.2

#: Larger buckets are dealt into parts of about this size, which are joined afterwards. One
#: document in ``SEEN_OF`` is counted to find such buckets.
BUCKET_ROWS, SEEN_OF = 50_000, 100

#: Shingles that one task compares at once; larger groups are dealt into parts that share some
#: members, so that most of a group already hangs together when the parts are joined.
GROUP_SHINGLES, SHARED_MEMBERS = 2_000_000, 64

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 1 << 62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 62, MINIMA, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``SHINGLE`` words, A-Z lower-cased."""
    words = np.fromiter(map(crc32, text.encode("utf-8", "replace").lower().split()), dtype=np.uint64) if text else np.empty(0, np.uint64)
    length = min(SHINGLE, len(words))
    if not length:
        return words
    runs = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for at in range(length):
        runs = _mixed(runs * _MIX + words[at : at + len(runs)])
    return np.unique(runs)


def sketch(text: str | None) -> tuple[int, list[int], np.ndarray, np.ndarray]:
    """Set size, fingerprint of the set, band keys and packed low bits; the latter two are empty without words."""
    items = shingles(text)
    if not len(items):
        return 0, [0, 0], np.empty(0, np.int64), np.empty(0, np.int64)
    minima = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(items), 4096):
        minima = np.minimum(minima, (items[start : start + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    minima = _mixed(minima)
    bands = minima.reshape(-1, BAND)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = _mixed(keys * _MIX + column)
    planes = [np.packbits((minima >> np.uint64(bit) & np.uint64(1)).astype(bool)).view(np.int64) for bit in range(BITS)]
    fingerprint = [int(np.bitwise_xor.reduce(items).view(np.int64)), int(_mixed(items).sum(dtype=np.uint64).view(np.int64))]
    return len(items), fingerprint, keys.view(np.int64), np.concatenate(planes)


def _sketches(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([sketch(t) for t in texts], columns=["n_shingles", "fingerprint", "bands", "bits"])


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for bits that agree by chance."""
    differ = (one ^ many).reshape(*many.shape[:-1], BITS, MINIMA // 64)
    equal = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=-2).view(np.uint64)).sum(axis=-1, dtype=np.int64) / MINIMA
    return (equal - 0.5**BITS) / (1 - 0.5**BITS)


def _bucket_links(least: float):
    """Links that hold each bucket's alike members together, from rows sorted by bucket."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = rest[["key", "part"]].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(ends):
                yield buckets(rest.iloc[: ends[-1]], ends)
                rest = rest.iloc[ends[-1] :]
        if rest is not None and len(rest):
            yield buckets(rest, np.array([len(rest)]))

    def buckets(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        shared = np.repeat(sizes > 1, sizes)
        bits = np.zeros((len(rows), BITS * MINIMA // 64), dtype=np.int64)
        if shared.any():
            bits[shared] = np.stack(rows["bits"].to_numpy()[shared])
        ids = rows["id"].to_numpy()
        pairs = starts[sizes == 2]
        pairs = pairs[estimates(bits[pairs], bits[pairs + 1]) >= least]
        found = [(ids[pairs], ids[pairs + 1])]
        for start, end in zip(starts[sizes > 2], ends[sizes > 2], strict=True):
            own = bits[start:end]
            group = link_groups(end - start, lambda i, own=own: estimates(own[i], own) >= least)
            found.append((ids[start:end], ids[start:end][group]))
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return link


def _bucket_visits(least: float):
    """Links of visitors to the groups of residents whose signatures are alike."""

    def visit(rows: pd.DataFrame) -> pd.DataFrame:
        at_home, visitors = rows[~rows["visitor"]], rows[rows["visitor"]]
        if at_home.empty:
            return pd.DataFrame({"a": [], "b": []})
        bits = np.stack(at_home["bits"].to_numpy())
        return _links_to_groups(visitors, at_home, (estimates(own, bits) >= least for own in visitors["bits"]))

    return visit


def _links_to_groups(visitors: pd.DataFrame, at_home: pd.DataFrame, linked: Iterable[np.ndarray]) -> pd.DataFrame:
    """One link from a visitor's group to each other group that it has a linked resident of."""
    groups, of = np.unique(at_home["component"], return_inverse=True)
    found = [(own, other) for own, near in zip(visitors["component"], linked, strict=True) for other in groups[np.unique(of[near])] if other != own]
    return pd.DataFrame(found, columns=["a", "b"]).drop_duplicates()


class ShingleSets:
    """The full shingle sets of some texts, for comparing one with all."""

    def __init__(self, texts: pd.Series, similarity: int):
        self.similarity = similarity
        sets = [shingles(text) for text in texts]
        self.sizes = np.array([len(s) for s in sets])
        _, self.items = np.unique(np.concatenate(sets), return_inverse=True)
        self.owner, self.ends = np.repeat(np.arange(len(sets)), self.sizes), np.cumsum(self.sizes)
        self.held = np.zeros(len(self.items), dtype=bool)

    def linked(self, i: int) -> np.ndarray:
        own = self.items[self.ends[i] - self.sizes[i] : self.ends[i]]
        self.held[own] = True
        common = np.bincount(self.owner[self.held[self.items]], minlength=len(self.sizes))
        self.held[own] = False
        return (common > 0) & (100 * common >= self.similarity * (self.sizes[i] + self.sizes - common))

    def most_central(self) -> np.ndarray:
        """Positions of the texts, those first whose shingles are the most common ones."""
        return np.argsort(-np.bincount(self.owner, np.bincount(self.items)[self.items]) / np.maximum(self.sizes, 1), kind="stable")


def _confirmed(similarity: int):
    """Links between members of a group whose full sets are alike."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sets = ShingleSets(rows["body"], similarity)
        central = sets.most_central()
        group = link_groups(len(ids), lambda i: sets.linked(central[i])[central])
        return pd.DataFrame({"a": ids, "b": ids[central][group[np.argsort(central)]]})

    return confirm


def _confirmed_visits(similarity: int):
    """Links of visitors to the groups of residents whose full sets are alike."""

    def visit(rows: pd.DataFrame) -> pd.DataFrame:
        sets = ShingleSets(rows["body"], similarity)
        visitor = rows["visitor"].to_numpy()
        return _links_to_groups(rows[visitor], rows[~visitor], (sets.linked(i)[~visitor] for i in np.flatnonzero(visitor)))

    return visit


def visits(members: DataFrame) -> DataFrame:
    """Meetings that find every link left between the parts of groups that were too large for one task.

    ``members`` has the group, its number of ``parts``, the id and the component
    known so far. A link between two components has at least one end outside the
    group's largest one. So only members outside it visit all parts, in blocks
    about as large as a part. Returns group, part, block, id, component, visitor.
    """
    sizes = members.groupBy("group", "parts", "component").count()
    main = sizes.groupBy("group", "parts").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    outside = F.col("all") - F.col("most")
    open_groups = main.filter(outside > 0).select("group", "main", F.ceil(outside * F.col("parts") / F.col("all")).cast("int").alias("blocks"))
    held = members.withColumn("parts", F.col("parts").cast("int")).join(open_groups, "group")
    part, block = (F.pmod(F.xxhash64("id", F.lit(use)), F.col(n)).cast("int") for use, n in (("part", "parts"), ("block", "blocks")))
    place = lambda part, block, visitor: F.struct(part.alias("part"), block.alias("block"), F.lit(visitor).alias("visitor"))
    at_home = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: place(part, b, False))
    away = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: place(p, block, True))
    places = F.when(F.col("component") == F.col("main"), at_home).otherwise(F.concat(at_home, away))
    return held.withColumn("place", F.explode(places)).select("group", "id", "component", "place.*")


def merged_components(found: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """``found`` (id, component) after joining the components that ``links`` connect."""
    joined = components(links, job)
    renamed = found.join(joined.select(F.col("id").alias("component"), F.col("component").alias("root")), "component", "left")
    return renamed.select("id", F.coalesce("root", "component").alias("component")).union(joined.join(found, "id", "left_anti"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = 80) -> DataFrame:
    """Per row of ``docs``: id, n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked when their shingle sets share at least
    ``similarity`` per cent of their union.
    """
    sketches = F.pandas_udf(_sketches, "n_shingles long, fingerprint array<long>, bands array<long>, bits array<long>")
    bodies = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"))
    sketched = written(bodies.select("id", sketches("body").alias("s")).select("id", "s.*"), "sketches")
    known = sketched.filter("id is not null and n_shingles > 0")
    first = known.groupBy("fingerprint", "n_shingles").agg(F.min_by(F.struct("id", "bands", "bits"), "id").alias("f"))
    first = written(first.select("fingerprint", "n_shingles", "f.*"), "distinct-sketches")
    copies = known.join(first.select("fingerprint", "n_shingles", F.col("id").alias("b")), ["fingerprint", "n_shingles"]).select(F.col("id").alias("a"), "b")

    banded = first.select("id", "bits", F.explode("bands").alias("key"))
    some = banded.filter(F.pmod(F.xxhash64("id", F.lit("crowd")), F.lit(SEEN_OF)) == 0)
    crowded = some.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS // SEEN_OF)
    crowded = written(crowded.select("key", F.ceil(F.col("count") * SEEN_OF / BUCKET_ROWS).alias("parts")), "crowded-buckets")
    dealt = banded.join(bounded_broadcast(crowded), "key", "left").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))))
    kind = first.schema["id"].dataType.simpleString()
    sorted_rows = dealt.select("key", "part", "id", "bits").repartition("key", "part").sortWithinPartitions("key", "part")
    least = similarity / 100 - SLACK
    likely = components(sorted_rows.mapInPandas(_bucket_links(least), f"a {kind}, b {kind}"), "likely-groups")
    in_crowds = banded.join(bounded_broadcast(crowded), "key").join(likely, "id", "left")
    in_crowds = written(in_crowds.select(F.col("key").alias("group"), "parts", "id", "bits", F.coalesce("component", "id").alias("component")), "crowded-members")
    met = visits(in_crowds.drop("bits")).join(first.select("id", "bits"), "id")
    likely = merged_components(likely, met.groupBy("group", "part", "block").applyInPandas(_bucket_visits(least), f"a {kind}, b {kind}"), "joined-buckets")

    sized = likely.join(first.select("id", "n_shingles"), "id")
    weight = sized.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"))
    count = F.ceil(F.col("weight") / GROUP_SHINGLES).cast("int")
    everywhere = F.pmod(F.xxhash64("id", F.lit("shared")), F.ceil(F.col("members") / SHARED_MEMBERS)) == 0
    places = F.when(everywhere, F.sequence(F.lit(0), count - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), count).cast("int")))
    members = written(sized.join(weight, "component").select("id", "component", count.alias("parts"), F.explode(places).alias("part")), "likely-members")
    full = bodies.join(bounded_broadcast(members), "id").select("id", "component", "part", "body")
    links = full.groupBy("component", "part").applyInPandas(_confirmed(similarity), f"a {kind}, b {kind}")

    found = components(copies.union(links), "near-duplicates")
    split = members.filter("parts > 1").select(F.col("component").alias("group"), "parts", "id").distinct()
    split = written(split.join(found, "id", "left").select("group", "parts", "id", F.coalesce("component", "id").alias("component")), "split-members")
    met = bodies.join(bounded_broadcast(written(visits(split), "visits")), "id")
    found = merged_components(found, met.groupBy("group", "part", "block").applyInPandas(_confirmed_visits(similarity), f"a {kind}, b {kind}"), "joined-groups")
    return sketched.select("id", "n_shingles").join(found, "id", "left").select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = 80) -> DataFrame:
    """``docs`` with one row left of every group of near copies: that of the smallest id.

    Of several rows with that id, one stays. Rows without an id all stay.
    """
    grouped = written(near_duplicates(docs, doc_id, text, similarity).filter(F.col(doc_id).isNotNull()), "near-duplicate-groups")
    dropped = bounded_broadcast(grouped.filter(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct())
    again = bounded_broadcast(grouped.groupBy(doc_id).count().filter("count > 1").select(doc_id))
    left = docs.join(dropped, doc_id, "left_anti")
    return left.join(again, doc_id, "left_anti").union(left.join(again, doc_id, "left_semi").dropDuplicates([doc_id])).select(docs.columns)
