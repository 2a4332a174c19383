"""Harmonise survey waves whose columns change over time.

Wave tables are stored stacked, one row per respondent row, with a
``table_name`` column naming the wave table it was loaded into and the union of
all waves' columns; a column a wave lacks is NULL on its rows. A column catalog
of ``(table_name, table_catalog, column_name)`` records which columns each wave
table really has. Harmonising selects the master column list from the listed
tables and tags each row with its wave name. Because the waves share one
stacked table, the union of hundreds of waves is a single filtered scan rather
than a chain of ``UNION ALL`` branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavefold.functions.text import quote_name
from wavefold.spec import SurveySpec

WAVE_NAME = "wave_name"


def wave_number(table_name) -> F.Column:
    """The digits after the last ``_wave_`` of a table name, as a number (NULL if none)."""
    digits = F.regexp_extract(table_name, r"^.*_wave_([0-9]+)", 1)
    return F.when(digits != "", digits.cast("long"))


def wave_name_of(number) -> F.Column:
    """``'wave <n>'`` for a wave number, without leading zeros."""
    return F.concat(F.lit("wave "), number.cast("string"))


def tag_wave(tables: DataFrame) -> DataFrame:
    """Wave number and wave name of each distinct ``table_name``.

    ``src_tallyhouse_wave_13`` gives 13 and ``'wave 13'``.
    """
    n = wave_number(F.col("table_name"))
    return (
        tables.select("table_name")
        .distinct()
        .select("table_name", n.alias("wave_number"), wave_name_of(n).alias(WAVE_NAME))
    )


def column_catalog(columns: DataFrame, spec: SurveySpec) -> DataFrame:
    """Lower-cased column names of the listed wave tables, without reserved names.

    One row per catalog row of a listed table; unlisted tables are left out.
    """
    lower = F.lower(F.col("column_name"))
    return columns.where(F.col("table_name").isin(list(spec.wave_tables)) & ~lower.isin(list(spec.reserved))).select(
        "table_name", "table_catalog", lower.alias("column_name")
    )


def master_column_list(catalog: DataFrame) -> DataFrame:
    """Every column any catalogued table has, each once, ranked in byte order from 1.

    The distinct names are few (the width of the survey), so ranking them in one
    ordered window is cheap.
    """
    names = catalog.select("column_name").distinct()
    return names.select(F.row_number().over(Window.orderBy("column_name")).cast("long").alias("position"), "column_name")


def names_frame(spark: SparkSession, names, column: str = "column_name") -> DataFrame:
    """A one-column DataFrame from a driver-side list of names."""
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def select_answer_columns(spark: SparkSession, spec: SurveySpec) -> DataFrame:
    """The spec's answer columns: the master list without reserved and demographic names."""
    return names_frame(spark, spec.answer_columns)


def align_to_master(records: DataFrame, master) -> list[str]:
    """SQL expressions placing ``records`` on the master columns, all as text.

    Names match without regard to case; a master column the records lack is a
    NULL text column.
    """
    present = {c.lower(): c for c in records.columns}
    return [
        (f"CAST({quote_name(present[m])} AS STRING)" if m in present else "CAST(NULL AS STRING)") + f" AS {quote_name(m)}"
        for m in master
    ]


WAVE_NAME_SQL = (
    "concat('wave ', CAST(CAST(nullif(regexp_extract(table_name, '^.*_wave_([0-9]+)', 1), '') AS BIGINT) AS STRING))"
)


def union_waves(records: DataFrame, spec: SurveySpec, row_id: str | None = None) -> DataFrame:
    """The listed wave tables on the master columns, with ``wave_name``.

    Rows are kept as they are, duplicates included. A listed table with no rows
    contributes nothing and an unlisted table is left out. With ``row_id`` set,
    a column of that name gets a unique id per row, assigned right after the
    filtered scan (so the filter still reaches the Parquet reader) in a narrow
    step whose partitioning is fixed by the input files.
    """
    listed = records.where(F.col("table_name").isin(list(spec.wave_tables)))
    extra = []
    if row_id:
        listed = listed.withColumn(row_id, F.monotonically_increasing_id())
        extra = [quote_name(row_id)]
    return listed.selectExpr(*align_to_master(records, spec.master), f"{WAVE_NAME_SQL} AS {WAVE_NAME}", *extra)


def stack_wave_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack separately stored wave tables into one frame with ``table_name``.

    Columns are matched by lower-cased name; a column a table lacks is NULL on
    its rows. The union is built as a balanced tree so that hundreds of waves
    do not produce one very deep plan.
    """
    frames = []
    for name, df in tables.items():
        frames.append(df.select(F.lit(name).alias("table_name"), *[F.col(f"`{c}`").cast("string").alias(c.lower()) for c in df.columns]))
    if not frames:
        raise ValueError("no wave tables to stack")
    while len(frames) > 1:
        paired = []
        for i in range(0, len(frames), 2):
            if i + 1 < len(frames):
                paired.append(frames[i].unionByName(frames[i + 1], allowMissingColumns=True))
            else:
                paired.append(frames[i])
        frames = paired
    return frames[0]


def check_schema_drift(spark: SparkSession, catalog: DataFrame, spec: SurveySpec) -> DataFrame:
    """Master names no listed table has, and observed names outside the master list.

    ``wave_name`` is added by harmonisation and never counts as unexpected.
    Ordered by discrepancy type, then column name.
    """
    master = names_frame(spark, spec.master)
    observed = catalog.select("column_name").distinct()
    missing = master.join(observed, "column_name", "left_anti").select(
        "column_name", F.lit("MISSING_IN_TABLE").alias("discrepancy_type")
    )
    unexpected = (
        observed.where(F.col("column_name") != WAVE_NAME)
        .join(master, "column_name", "left_anti")
        .select("column_name", F.lit("UNEXPECTED_IN_TABLE").alias("discrepancy_type"))
    )
    return missing.unionByName(unexpected).orderBy("discrepancy_type", "column_name")
