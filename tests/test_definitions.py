"""Test that every job with an exact expected result matches its SQL definition."""

from __future__ import annotations

import pytest

from tallystar.jobs import discover_jobs
from tallystar.plans.definitions import list_definition_names
from tallystar.session import MAX_GROUP_ROWS, settings
from tests.comparing import assert_matches_definition

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]


@pytest.mark.parametrize("dataset", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize(
    "name",
    ["chargeback_history", "chargeback_payment_match", "chargeback_nearest_payment"],
)
def test_job_matches_sql_definition_with_oversized_groups(spark, awkward_dir, name):
    with settings(spark, {MAX_GROUP_ROWS: "2"}):
        assert_matches_definition(JOBS[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "chargeback_payment_match",
        "gateway_dispute_rates",
        "landed_change_report",
        "refund_match",
    ],
)
def test_job_matches_sql_definition_with_salted_joins(spark, awkward_dir, name):
    with settings(
        spark, {MAX_GROUP_ROWS: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_matches_definition(JOBS[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
