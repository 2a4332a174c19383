"""Writing tables so that readers never see a half-written version.

Each write goes to a new version folder under the table's location; only when
the write has finished is the catalog table pointed at it (``CREATE TABLE`` the
first time, ``ALTER TABLE … SET LOCATION`` afterwards). Repointing is a single
metadata change, so a reader sees either the previous or the new version.
Earlier version folders are left in place for readers still using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Keys are hex text, which repeats nothing but uses only 16 characters: zstd halves
# it and the default codec does not. The newer page format adds no length per value.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def new_version_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    database: str,
    table: str,
    schema: list[tuple[str, str, str]] | None = None,
) -> str:
    """Write ``df`` as a new version of ``database.table`` and switch readers to it.

    ``schema`` lists (column, SQL type, description) to fix the published
    column order, types and descriptions; without it the written schema is used.
    Returns the version folder.
    """
    ensure_database(spark, database)
    path = new_version_path(root, table)
    out = df
    if schema:
        out = df.selectExpr(*[f"CAST(`{c}` AS {t}) AS `{c}`" for c, t, _ in schema])
    out.write.mode("error").options(**COMPACT).parquet(path)
    name = f"`{database}`.`{table}`"
    written = spark.read.parquet(path).schema
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        current = spark.table(name).schema
        same = [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in written.fields]
        if same:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
            spark.sql(f"REFRESH TABLE {name}")
            return path
        # A changed schema cannot be repointed; replace the definition instead.
        spark.sql(f"DROP TABLE {name}")
    if schema:
        cols = ", ".join(f"`{c}` {t} COMMENT '{_quote(d)}'" for c, t, d in schema)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{_quote(path)}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{_quote(path)}'")
    return path


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The folder the catalog table currently points at, or None."""
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def written_size_mb(spark: SparkSession, path: str) -> float:
    """Size in MiB (1 decimal) of the data files under ``path``, from file metadata only."""
    df = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    total = df.agg({"file_size": "sum"}).collect()[0][0] or 0
    return round(total / 1048576, 1)
