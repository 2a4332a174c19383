"""Let a wave's new load replace its table only if few enough of its records are bad.

The load is written and counted apart from the wave tables first. Readers keep the
earlier table until the new one is known to be within the limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.operators.harmonize import tag_wave
from wavefold.plans.ingest import wave_table_name
from wavefold.sources import sinks


def publish_waves(spark: SparkSession, records: DataFrame, waves: list[int], sensitive, root: str, database: str) -> None:
    """Write the stacked ``records`` of the given waves as one table per wave, without the sensitive columns."""
    numbers = tag_wave(records).where(F.col("wave_number").isin(waves)).select("table_name", "wave_number")
    tables: dict[int, list[str]] = {}
    for r in numbers.collect():
        tables.setdefault(r["wave_number"], []).append(r["table_name"])
    kept = [c for c in records.columns if c.lower() not in {*sensitive, "table_name"}]
    for wave, names in sorted(tables.items()):
        sinks.replace_table(spark, records.where(F.col("table_name").isin(names)).select(*kept), f"{root}/tables", database, f"wave_{wave}")


def load_within_limit(spark: SparkSession, results: DataFrame, outcomes: DataFrame, staged: str, max_bad: int, root: str, database: str) -> DataFrame:
    """Replace each wave's table by its load in the database ``staged``, unless more than ``max_bad`` records are bad.

    ``results`` and ``outcomes`` are those of the ingest that wrote ``staged``. Returns a
    row per wave: (max_bad, wave, status, bad_records, table_rows). A wave over the limit
    is ``refused``, and one without a readable file is an ``error``; both keep their table.
    """
    bad = {r["wave"]: r["count"] for r in outcomes.where("reject_reason is not null").groupBy("wave").count().collect()}
    loads: dict[int, set[str]] = {}
    for r in results.select("wave", "filename", "status").collect():
        loads.setdefault(r["wave"], set()).update({wave_table_name(r["filename"])} if r["status"] == "success" else ())
    rows = []
    for wave, tables in sorted(loads.items()):
        status = "error" if not tables else "refused" if bad.get(wave, 0) > max_bad else "loaded"
        name = f"`{database}`.`wave_{wave}`"
        if status == "loaded":
            parts = [spark.table(f"`{staged}`.`{table}`") for table in sorted(tables)]
            sinks.replace_table(spark, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), f"{root}/tables", database, f"wave_{wave}")
        rows.append((max_bad, wave, status, bad.get(wave, 0), spark.table(name).count() if spark.catalog.tableExists(name) else 0))
    return spark.createDataFrame(rows, "max_bad long, wave long, status string, bad_records long, table_rows long")
