"""Results are unchanged when the label, cutoff, rule and digest tables are too large to broadcast."""

import pytest

from dustline.llm import queries
from dustline.operators import joins
from tests.support import assert_rows_equal, get_generated_data_dir


@pytest.mark.parametrize(
    "run",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.source_mix,
        queries.url_verdicts,
        queries.archived_pages,
    ],
)
def test_results_match_without_broadcast_joins(strained, monkeypatch, run):
    expected = run(strained, get_generated_data_dir("sf0.001")).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    assert_rows_equal(run(strained, get_generated_data_dir("sf0.001")), expected)
