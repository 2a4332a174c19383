"""The search for personal data in loaded wave tables."""

from __future__ import annotations

from wavefold.operators import profile


def test_personal_data_is_counted_by_column_and_kind(spark):
    """All addresses and numbers are made up for the test."""
    rows = [
        ("t", "write to a.b@mail.example or x@y.zz", "0123 456-789 0"),
        ("t", "a@b and c.d", "1012345678"),
        ("t", None, "+44 20 7946 0000"),
        ("u", "me@there.org, 020 7946 0000", "01--23456789"),
    ]
    found = profile.find_personal_data(spark.createDataFrame(rows, "table_name string, qs7 string, `odd name` string"), ["QS7"])
    assert {tuple(r) for r in found.collect()} == {
        ("t", "qs7", "email", 1, True),
        ("t", "odd name", "phone", 2, False),
        ("u", "qs7", "email", 1, True),
        ("u", "qs7", "phone", 1, True),
    }
