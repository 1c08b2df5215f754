"""Tests that batch jobs handle empty input tables without raising errors."""

import pytest

from fitwright.catalog import batch_jobs
from tests.support import running_ahead

# These jobs report on columns or epochs, so they return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "car_training_resume": 8,
    "csv_inferred_load": 54,
    "fund_price_approx_median_fill": 6,
    "fund_price_column_stats": 6,
    "one_hot_width_estimate": 23,
    "table_profile": 49,
    "token_loss_weights": 2000,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_tables):
    with running_ahead(
        request, lambda job: job(spark, empty_tables).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", batch_jobs().values())
def test_job_accepts_empty_tables(request, outcomes, job):
    assert len(outcomes[request.node.nodeid].result()) == FIXED_ROW_COUNTS.get(
        job.__name__, 0
    )
