"""Tests comparing the standard queries with their reference SQL."""

import math

import pytest

from dustline.cli import STANDARD_QUERIES
from dustline.queries import (
    analysis_sql,
    consolidation_sql,
    extracts_sql,
    live_sql,
    quality_sql,
    reports_sql,
)
from tests.support import (
    assert_matches_sql,
    get_generated_data_dir,
    collect_sorted_rows,
    write_study,
)

SQL = {
    name: getattr(module, name.upper())
    for module in (
        extracts_sql,
        consolidation_sql,
        reports_sql,
        quality_sql,
        analysis_sql,
        live_sql,
    )
    for name in STANDARD_QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_generated_data(spark, name):
    data_dir = get_generated_data_dir("sf0.01")
    assert_matches_sql(STANDARD_QUERIES[name](spark, data_dir), data_dir, SQL[name])


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_data(strained, awkward, name):
    assert_matches_sql(STANDARD_QUERIES[name](strained, awkward), awkward, SQL[name])


@pytest.mark.parametrize("name", [name for name in STANDARD_QUERIES if name not in SQL])
def test_queries_without_reference_sql_return_finite_values_on_edge_case_data(
    strained, awkward, name
):
    rows = collect_sorted_rows(STANDARD_QUERIES[name](strained, awkward))
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", STANDARD_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert STANDARD_QUERIES[name](spark, write_study(tmp_path)).collect() == []
