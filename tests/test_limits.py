"""Loads with too many bad records are refused and keep the earlier table. All rows are made up."""

from __future__ import annotations

from wavefold.plans import jobs


def test_loads_over_the_limit_keep_the_earlier_table(spark, tmp_path):
    """Wave 1 has one record with an over-long field, wave 2 none, wave 3 no lines and wave 4 only a header."""
    names = {n: f"d/src_a_wave_{n}.csv" for n in (1, 2, 3, 4)}
    lines = [(names[1], 1, "respid,qs7"), (names[1], 2, "1,secret"), (names[1], 3, "2," + "x" * 140_000), (names[2], 1, "respid"), (names[2], 2, "5"), (names[2], 3, "5"), (names[4], 1, "respid")]
    records = [("src_a_wave_1", str(n), "secret") for n in range(5)] + [("src_a_wave_3", "1", None), ("src_a_wave_4", "1", None), ("src_a_wave_9", "1", None)]
    tables = {
        "poll_export_lines": (lines, "file_path string, line_no long, line string"),
        "poll_export_files": ([(p, 9, None) for p in names.values()], "file_path string, length long, modified_at timestamp"),
        "poll_spec_lists": ([("sensitive", 1, "qs7")], "list_name string, position long, item string"),
        "poll_records": (records, "table_name string, respid string, qs7 string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    same = [(2, "loaded", 0, 2), (3, "error", 0, 1), (4, "loaded", 0, 0)]
    for limits, first in (((0, 1), [(1, "refused", 1, 5), (1, "loaded", 1, 1)]), ((1, 0), [(1, "loaded", 1, 1), (1, "refused", 1, 1)])):
        found = [tuple(r) for r in jobs.load_waves_within_limit(spark, str(tmp_path), limits).orderBy("run", "wave").collect()]
        assert found == [(run, limit, *row) for run, limit in enumerate(limits, 1) for row in [first[run - 1], *same]]
