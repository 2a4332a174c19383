"""Export ingest against a brute-force Python pass over the same lines, plus the writing job."""

from __future__ import annotations

import csv
import datetime
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from wavefold.operators import ingest as ops
from wavefold.plans import ingest as ingest_plan
from wavefold.plans import jobs
from wavefold.sources.csvfiles import read_export_files

WAVE_FILE = re.compile(r"^src_[^/]+_wave_([0-9]+)\.csv$")
MAX_FIELD = 131072


def python_fields(line: str) -> list[str]:
    csv.field_size_limit(10**8)
    stripped = line.strip()
    return next(csv.reader([stripped])) if stripped else []


def python_normalize(raw: list[str]) -> list[str]:
    out, bases = [], []
    for i, name in enumerate(raw):
        base = name.strip().lower()
        if not any(c.isalnum() for c in base):
            base = f"column_{i + 1}"
        k = bases.count(base)
        cand = base if k == 0 else f"{base}_{k}"
        while cand in out:
            k += 1
            cand = f"{base}_{k}"
        out.append(cand)
        bases.append(base)
    return out


@pytest.fixture(scope="module")
def brute(small):
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_path, line_no, line FROM '{small}/poll_export_lines.parquet' ORDER BY file_path, line_no").fetchall()
    files = {}
    for path, no, line in lines:
        if WAVE_FILE.match(path.rsplit("/", 1)[-1]):
            files.setdefault(path, []).append((no, line))
    audit, headers = {}, {}
    for path, rows in files.items():
        header = next(csv.reader([rows[0][1].lstrip("﻿").rstrip("\r")]))
        headers[path] = python_normalize(header)
        width = len(header)
        for no, line in rows[1:]:
            fields = python_fields(line)
            if any(len(f) > MAX_FIELD for f in fields):
                audit[(path, no)] = (False, "field_too_long")
            else:
                audit[(path, no)] = (len(fields) != width, None)
    return {"audit": audit, "headers": headers}


def test_normalized_headers_match(spark, small, brute):
    got = {}
    for r in jobs.normalize_headers(spark, small).orderBy("file_path", "position").collect():
        got.setdefault(r.file_path, []).append(r.normalized_name)
    assert got == brute["headers"]


def test_audit_matches_brute_force(spark, small, brute):
    got = {(r.file_path, r.line_no): (r.is_jagged, r.reject_reason) for r in jobs.ingest_audit(spark, small).collect()}
    assert got == brute["audit"]


def test_quarantine_keeps_only_lengths(spark, small):
    rows = jobs.quarantine_malformed(spark, small).collect()
    assert rows and all(r.longest_field > MAX_FIELD and r.reject_reason == "field_too_long" for r in rows)


def test_repair_pads_and_cuts_to_header_width(spark, small, brute):
    widths = {p: len(h) for p, h in brute["headers"].items()}
    for r in jobs.repair_jagged_rows(spark, small).collect():
        assert len(r.fields) == widths[r.file_path]
        assert r.is_jagged == (r.n_fields != widths[r.file_path])


def test_written_clean_csv_keeps_every_line_and_has_no_problems(spark, small):
    expected = Counter(map(tuple, jobs.clean_csv_lines(spark, small).collect()))
    assert Counter(map(tuple, jobs.write_clean_csv(spark, small).collect())) == expected
    assert jobs.check_clean_csv(spark, small).count() == 0
    assert jobs.check_export_records(spark, small).where("issue = 'width'").count() > 0


def test_lines_of_text_files_are_numbered_over_blocks(spark, tmp_path):
    """Two made-up files, read in blocks of 50 bytes; one has blank lines and carriage returns."""
    texts = {"a/src_acme_wave_1.csv": [f"line {i}" for i in range(200)], "b/notes.txt": ["x\r", "", "y", "", "z"]}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "b" / "empty.csv").touch()
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "50")
        files, lines = read_export_files(spark, str(tmp_path))
        found = sorted((r.file_path.split(str(tmp_path) + "/")[1], r.line_no, r.line) for r in lines.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == sorted((name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines))
    assert {r.file_path.split(str(tmp_path) + "/")[1]: r.length for r in files.collect()} == {name: len("\n".join(lines)) for name, lines in texts.items()}


def test_ingest_job_results_audit_and_redaction(spark, small, brute):
    results, folder = jobs._run_ingest(spark, small)
    by_path = {r.file_path: r for r in results.collect()}
    audit = brute["audit"]
    for path, r in by_path.items():
        if r.status == "error":
            assert r.rows_processed is None and r.error
            continue
        kept = [v for (p, _), v in audit.items() if p == path and v[1] is None]
        assert r.rows_processed == len(kept)
        assert r.jagged_rows_fixed == sum(1 for v in kept if v[0])
        table = spark.table(f"{jobs.INGEST_DATABASE}.{ingest_plan.wave_table_name(r.filename)}")
        assert table.count() == r.rows_processed
        assert not {"qs7", "qs7_1"} & set(table.columns)
    read_back = ingest_plan.read_audit(spark, folder)
    assert Counter((r.file_path, r.line_no) for r in read_back.collect()) == Counter(audit.keys())


def _fixed(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row[:7])


def test_restarted_ingest_equals_one_run(spark, small):
    once = {_fixed(r) for r in jobs.ingest_wave_exports(spark, small).collect()}
    resumed = {_fixed(r) for r in jobs.resume_wave_ingest(spark, small).collect()}
    assert once == resumed


def test_reconcile_drops_only_rejects(spark, small):
    rows = jobs.reconcile_row_counts(spark, small).collect()
    assert all(r.dropped == 0 for r in rows if r.stage != "repaired")
    assert sum(r.dropped for r in rows) == jobs.quarantine_malformed(spark, small).count()


def test_a_wave_table_holds_the_records_of_every_batch(spark, tmp_path):
    """Two batches export the same wave; the second has one more column. The rows are made up."""
    when = datetime.datetime(2024, 1, 1)
    paths = [f"exports/batch_{i}/src_acme_wave_71.csv" for i in (1, 2)]
    lines = [(paths[0], 1, "id,q 1,q_1"), (paths[0], 2, "a,1,2"), (paths[0], 3, "b,3,4"), (paths[1], 1, "id,q 1,q_1,extra"), (paths[1], 2, "c,5,6,7")]
    files = spark.createDataFrame([(p, 10, when) for p in paths], "file_path string, length long, modified_at timestamp")
    export = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    results = ingest_plan.ingest_wave_exports(spark, files, export, (), str(tmp_path), "two_batches").collect()
    assert [(r.status, r.rows_processed) for r in results] == [("success", 2), ("success", 1)]
    rows = spark.table("two_batches.src_acme_wave_71").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", "1", "2", None), ("b", "3", "4", None), ("c", "5", "6", "7")]


def test_a_wave_table_is_written_by_many_tasks(spark, tmp_path):
    """The made-up records of one file are parsed in four tasks; loading them gathers them in no single one."""
    path = "exports/src_acme_wave_72.csv"
    files = spark.createDataFrame([(path, 10, datetime.datetime(2024, 1, 1))], "file_path string, length long, modified_at timestamp")
    export = spark.createDataFrame([(path, 1, "id"), *((path, n, f"r{n}") for n in range(2, 402))], "file_path string, line_no long, line string")
    ingest_plan.ingest_wave_exports(spark, files, export.repartition(4), (), str(tmp_path), "many_tasks")
    table = spark.table("many_tasks.src_acme_wave_72")
    assert sorted(r.id for r in table.collect()) == sorted(f"r{n}" for n in range(2, 402))
    assert table.select(F.input_file_name()).distinct().count() > 1


def test_every_header_position_says_whether_it_is_kept(spark):
    """Made-up header and record: the second and last columns are sensitive."""
    records = spark.createDataFrame([("f", 1, True, ["id", "email", "a", "email"]), ("f", 2, False, ["7", "x", " b,c "])], "file_path string, line_no long, is_header boolean, fields array<string>")
    headers = ops.file_headers(ops.normalize_headers(records), ["email"])
    assert headers.first()["is_kept"] == [True, False, True, False]
    outcomes = ops.record_outcomes(records, headers)
    assert outcomes.select("cells_changed", ops.kept_values(outcomes)).collect() == [(1, ["7", "bc"])]
