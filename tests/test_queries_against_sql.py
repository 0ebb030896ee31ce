"""Tests that each query with an equivalent SQL statement returns the same rows as that statement in DuckDB."""

import inspect

import pytest

from beatbook.plans import named_queries
from tests.support.compare import assert_matches_sql

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries that handle skew by splitting large groups across tasks.
QUERIES_WITH_DIVISION = (
    "auc_by_model",
    "average_precision_by_model",
    "best_f1_threshold",
    "block_repeat_history",
    "gains_by_decile",
    "incident_status_history",
    "metrics_by_segment",
    "multi_record_cases",
    "roc_curve",
)


@pytest.mark.parametrize("folder", ["sample_dir", "city_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_DIVISION)
def test_plan_for_large_groups_matches_sql(spark, city_dir, name):
    assert_matches_sql(QUERIES[name](spark, city_dir), STATEMENTS[name], city_dir)
