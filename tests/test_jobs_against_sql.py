"""Check that every job with an equivalent SQL query returns the same rows as that query."""

from gristwork.catalog import JOBS, load_equivalent_sql
from tests.comparing import assert_same_rows, run_sql
from tests.jobs import parametrize_job_runs

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]
# Jobs whose query plan depends on the input size.
SIZE_DEPENDENT_JOBS = [
    *(
        name
        for name in JOBS_WITH_SQL
        if name.startswith(("series_", "traffic_", "exp_smoothing_", "baseline_"))
    ),
    *(
        "flight_distribution_report",
        "numeric_histograms",
        "symbolic_value_counts",
        "roc_curve",
    ),
]


@parametrize_job_runs(*JOBS_WITH_SQL, cramped=SIZE_DEPENDENT_JOBS)
def test_job_matches_equivalent_sql(run):
    expected = run_sql(load_equivalent_sql(JOBS[run.name]), run.data_dir)
    assert expected
    assert_same_rows(run.rows, expected)
