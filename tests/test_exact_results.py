"""Compare every exact-result batch job with its DuckDB reference query on a mix of regular and edge-case rows."""

import pytest

from headline_signals.jobs import JOBS
from tests.helpers import assert_matches_sql
from tests.statements import STATEMENTS

BATCH_JOBS = [name for name in STATEMENTS if not name.startswith("stream_")]
FIXED_SIZE_REPORTS = {
    "class_balance_by_threshold": 18,
    "label_band_sweep": 24,
    "missing_price_reasons": 5,
    "previous_class_baseline": 9,
    "stage_row_counts": 6,
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, configure, odd_dir, name):
    # Codegen may reorder the evaluation of guarded expressions, so enable it for the edge-case rows.
    configure(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    )
    assert assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, STATEMENTS[name]) > 0


@pytest.mark.parametrize(("name", "n_rows"), FIXED_SIZE_REPORTS.items())
def test_fixed_size_report_returns_all_rows_on_empty_input(
    spark, empty_dir, name, n_rows
):
    assert (
        assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])
        == n_rows
    )
