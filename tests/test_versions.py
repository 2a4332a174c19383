"""Changes between table versions, unused versions, and the review of a reload."""

from __future__ import annotations

import datetime

import pytest

from wavefold.operators import model
from wavefold.plans import jobs
from wavefold.plans.build import SurveyBuild

ROWS = "name string, weight double"


def test_review_of_a_reload_adds_up(spark, small):
    found = {r["table_name"]: r for r in jobs.compare_model_versions(spark, small).collect()}
    build = SurveyBuild.from_root(spark, small)
    assert set(found) == set(model.MODEL_TABLES)
    for name in ("survey_waves", "survey_responses", "questions"):
        assert found[name]["removed"] + found[name]["unchanged"] == getattr(build, name).count()
    assert found["survey_responses"]["added"] > 0 and found["questions"]["added"] == 0


DAY = datetime.timedelta(days=1)
NOW = datetime.datetime(2024, 5, 20, 12)


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up versions: v1 is old, v10 too but in use, v2 has one new file, v3 is exactly at the limit."""
    files = [("t/v1/a", "t/v1", 5, NOW - 9 * DAY), ("t/v1/_SUCCESS", "t/v1", 0, NOW - 8 * DAY), ("t/v10/a", "t/v10", 7, NOW - 99 * DAY)]
    files += [("t/v2/a", "t/v2", 1, NOW - 30 * DAY), ("t/v2/b", "t/v2", 1, NOW), ("t/v3/a", "t/v3", 1, NOW - 7 * DAY)]
    tables = [("s.t", "t/v10"), ("s.view", None), ("s.lost", "t/v99")]
    return spark.createDataFrame(files, "file_path string, version_path string, length long, modified_at timestamp"), spark.createDataFrame(tables, "catalog_table string, version_path string")
