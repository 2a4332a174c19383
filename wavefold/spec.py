"""The survey spec: hand-kept column lists that drive harmonisation and decoding.

A spec is small metadata (column names and wave table names), so it is read to
the driver once and used to build column lists for ``select``; respondent data
never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the lists in a spec table of (list_name, position, item).
ALL_SOURCE = "all_source"
DEMOGRAPHIC = "demographic"
RESERVED = "reserved"
SENSITIVE = "sensitive"
WAVE_TABLES = "wave_tables"


def _unique(items):
    seen = []
    for item in items:
        if item not in seen:
            seen.append(item)
    return tuple(seen)


@dataclass(frozen=True)
class StagingColumns:
    """Source column names that staging reads for identity and demographics.

    The defaults are the names this poll's exports use; another survey passes
    its own.
    """

    response_ids: tuple[str, ...] = ("responseid", "respid")
    weight: str = "weight"
    quartile: str = "quartile_country"
    gender: str = "gender"
    age: str = "age"
    qualification: str = "qualification2020"
    region: str = "gor_code"
    ethnicity: str = "ethnicity"
    language: str = "lang"


@dataclass(frozen=True)
class SurveySpec:
    """Column lists of one survey.

    ``all_source``, ``demographic``, ``reserved`` and ``sensitive`` hold
    lower-cased names, each once, in list order. ``wave_tables`` holds the wave
    table names as written. ``sensitive_raw`` keeps the sensitive items as
    written, for matching raw export headers.
    """

    all_source: tuple[str, ...]
    demographic: tuple[str, ...]
    reserved: tuple[str, ...]
    sensitive: tuple[str, ...]
    wave_tables: tuple[str, ...]
    sensitive_raw: tuple[str, ...] = ()
    staging: StagingColumns = field(default_factory=StagingColumns)

    @property
    def master(self) -> tuple[str, ...]:
        """The master column list: every source column except reserved names."""
        return tuple(c for c in self.all_source if c not in self.reserved)

    @property
    def answer_columns(self) -> tuple[str, ...]:
        """Master columns that hold answers: not identity or demographic."""
        return tuple(c for c in self.master if c not in self.demographic)

    @classmethod
    def from_lists(cls, lists: dict[str, list[str | None]], staging: StagingColumns | None = None) -> SurveySpec:
        """Build a spec from raw list items in position order.

        NULL and empty items are ignored; names are lower-cased and kept once,
        except wave table names, which are kept as written.
        """

        def clean(name, lower=True):
            items = [i for i in lists.get(name, []) if i is not None and i != ""]
            return _unique(i.lower() if lower else i for i in items)

        return cls(
            all_source=clean(ALL_SOURCE),
            demographic=clean(DEMOGRAPHIC),
            reserved=clean(RESERVED),
            sensitive=clean(SENSITIVE),
            wave_tables=clean(WAVE_TABLES, lower=False),
            sensitive_raw=clean(SENSITIVE, lower=False),
            staging=staging or StagingColumns(),
        )

    @classmethod
    def from_table(cls, spec_lists: DataFrame, staging: StagingColumns | None = None) -> SurveySpec:
        """Read a spec table of (list_name, position, item) to the driver.

        The table is a hand-kept list of column and table names, so its size is
        bounded by the width of the survey, not by the number of respondents.
        """
        rows = (
            spec_lists.where(F.col("list_name").isin(ALL_SOURCE, DEMOGRAPHIC, RESERVED, SENSITIVE, WAVE_TABLES))
            .select("list_name", "position", "item")
            .dropDuplicates(["list_name", "position"])
            .orderBy("list_name", "position")
            .collect()
        )
        lists: dict[str, list[str | None]] = {}
        for r in rows:
            lists.setdefault(r["list_name"], []).append(r["item"])
        return cls.from_lists(lists, staging)
