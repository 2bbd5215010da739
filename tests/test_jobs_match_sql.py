"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql
from tillhouse.jobs import all_jobs, has_sql, get_job_settings, get_sql

JOBS_WITH_SQL = sorted(filter(has_sql, all_jobs()))
# Right after a close-out these jobs wait for the next minute, so their rerun tests use a fake clock.
WALL_CLOCK_JOBS = {"csv_to_gold_run", "medallion_paced_run"}
RERUNNABLE_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "lake_root" in get_job_settings(name)
    if name not in WALL_CLOCK_JOBS
]

GOLD_SKETCH_TOLERANCE = {"unique_customers": 0.15}
JOB_TOLERANCES = {
    "gold_kpi_stream": GOLD_SKETCH_TOLERANCE,
    "gold_tail_closeout": GOLD_SKETCH_TOLERANCE,
    "gold_rebuild": GOLD_SKETCH_TOLERANCE,
    "gold_latest_rows": GOLD_SKETCH_TOLERANCE,
    "gold_chart_points": GOLD_SKETCH_TOLERANCE,
    "customers_per_window": GOLD_SKETCH_TOLERANCE,
    "kpi_summary": {"unique_customers": 0.05},
    "dashboard_refresh": {"estimate": 0.05},
    "unique_customers_rollup": {"unique_customers": 0.08},
    "rolling_active_customers": dict.fromkeys(
        ("active_1d", "active_7d", "active_30d"), 0.08
    ),
}

CASES = [(case, name) for case in ("sample", "odd", "empty") for name in JOBS_WITH_SQL]
CASES += [("rerun", name) for name in RERUNNABLE_JOBS]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir, "rerun": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs, tmp_path_factory):
    """Yield a future per selected case. Query planning dominates small jobs, so they run concurrently."""
    lakes_dir = tmp_path_factory.mktemp("lakes")
    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["case"], item.callspec.params["name"])
        for item in selected
    ]
    job_locks = {name: Lock() for name in JOBS_WITH_SQL}

    def run_case(case, name):
        session = spark.newSession()
        job = all_jobs()[name]
        options = {}
        if case == "odd":
            for setting in (
                LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
            ).items():
                session.conf.set(*setting)
        # Lock per job, because concurrent runs would share the same catalog database.
        with job_locks[name]:
            if case == "rerun":
                options["lake_root"] = str(lakes_dir / name)
                job(session, data_dirs[case], **options)
            return job(session, data_dirs[case], **options).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "name"), CASES)
def test_job_matches_sql(results, data_dirs, case, name):
    actual = results[case, name].result()
    assert_same_rows(
        actual, run_sql(get_sql(name), data_dirs[case]), JOB_TOLERANCES.get(name)
    )
    assert actual.num_rows > 0 or case == "empty"
