"""Test that every job handles empty input tables."""

import pytest

from lonepine.cli import find_jobs
from tests.odd_tables import ALL_SCHEMAS, write_table
from tests.support import run_selected_jobs


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ALL_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return run_selected_jobs(request, spark, str(data_dir))


@pytest.mark.parametrize("job", find_jobs().values(), ids=find_jobs())
def test_job_handles_empty_input(empty_results, job):
    if job.__name__ in ("estimator_fit", "baseline_fit_predict"):
        with pytest.raises(ValueError, match="no row has usable features"):
            empty_results[job].result()
    else:
        expected_row_count = (
            4 if job.__name__ == "describe_whole_table" else 0
        )  # One row per feature.
        assert empty_results[job].result().num_rows == expected_row_count
