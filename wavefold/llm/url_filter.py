"""URL filtering with a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL (lower-case host, then path). All
globs are packed side by side into a row of 64-bit words, one bit per position
in a glob. Reading one character moves the bits of all rules at once (the
Shift-And method), and numpy does so for a whole batch of URLs per step.

Null URLs, and URLs without ``://``, have an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: In a glob, any run of characters without a slash, so that it ends with the host; ``*`` is any run at all.
IN_HOST = "\0"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}*", f"{IN_HOST}.{self.name}*"


#: Verdicts by site; of several that fit, the longest wins.
SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)

#: Globs that block a URL for which there is no site rule.
BLOCKED_GLOBS = ("*spam*", "*adult*", "*porn*", "*casino*", "*xxx*", "*phishing*", "*malware*")


class GlobAutomaton:
    """Shift-And over several globs, in which ``*`` and ``IN_HOST`` stand for runs of characters."""

    def __init__(self, globs: list[str]):
        enters: list[tuple[int, int]] = []  # (character, bit)
        starts, loops, host_loops, self.finals = [], [], [], []
        bit = 0
        for glob in globs:
            starts.append(bit)
            for char in glob.encode():
                if char == ord("*"):
                    loops.append(bit)
                elif char == ord(IN_HOST):
                    host_loops.append(bit)
                else:
                    bit += 1
                    enters.append((char, bit))
            self.finals.append(bit)
            bit += 1
        self.width = -(-bit // 64)
        self.start = self._mask(starts)
        self.loop = np.repeat(self._mask(loops + host_loops)[None, :], 256, axis=0)
        self.loop[ord("/")] = self._mask(loops)
        self.enter = np.zeros((256, self.width), dtype=np.uint64)
        for char, at in enters:
            self.enter[char, at // 64] |= np.uint64(1 << at % 64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.width, dtype=np.uint64)
        for at in bits:
            mask[at // 64] |= np.uint64(1 << at % 64)
        return mask

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per glob: does the glob fit the whole text?"""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        chars = np.frombuffer(b"".join(texts) + b"\0", dtype=np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.repeat(self.start[None, :], len(texts), axis=0)
        for step, count in enumerate(live):
            now = state[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            read = chars[begins[:count] + step]
            state[:count] = (moved & self.enter[read]) | (now & self.loop[read])
        finals = np.array(self.finals)
        fits = (state[:, finals // 64] >> (finals % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty(fits.shape, dtype=bool)
        out[order] = fits
        return out


def filter_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: tuple[SiteRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """Per page: its host, path, the site rule that decided (null if none) and the verdict.

    Of the site rules that fit, the longest wins, then the one given first.
    Without one, any of the ``blocked`` globs blocks the page; else it is allowed.
    """
    globs = [glob for rule in rules for glob in rule.globs] + list(blocked)
    automaton = GlobAutomaton(globs)
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        fits = automaton.match([f"{host}{path}".encode("utf-8", "replace") for host, path in zip(hosts, paths, strict=True)])
        verdict = np.where(fits[:, 2 * len(rules) :].any(axis=1), "block", "allow").astype(object)
        name = np.full(len(hosts), None, dtype=object)
        for at in reversed(ranked):
            rule, fit = rules[at], fits[:, 2 * at] | fits[:, 2 * at + 1]
            name[fit], verdict[fit] = rule.name, rule.verdict
        return pd.DataFrame({"rule": name, "verdict": verdict})

    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.regexp_replace(rest, r"^[^/?#]*", ""), r"^[^?#]*", 0)
    parts = pages.select(F.col(page_id), host.alias("host"), path.alias("path"))
    return parts.withColumn("__judged", judge("host", "path")).select(page_id, "host", "path", "__judged.*")
