"""Shared fixtures for Spark sessions, input tables and job runs."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from gristwork.catalog import JOBS
from gristwork.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from gristwork.session import build_session
from tests.jobs import JobRun
from tests.tables import write_tables

SPARK_CONF = {
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "6g",
    # The optimising JIT compiler (C2) is not worth its overhead on small test inputs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
# Low thresholds force small tables through the large-scale code paths: blocking, cells, salting and shuffle joins.
CONSTRAINED_SPARK_CONF = {
    BROADCAST_BYTES_KEY: "0",
    GROUP_ROWS_KEY: "70",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Daylight saving time starts in this zone during the test traffic readings, which must not affect results.
    "spark.sql.session.timeZone": "Australia/Sydney",
}
CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    session = spark.newSession()
    for key, value in CONSTRAINED_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def either(request):
    """Parametrize a test over the default and constrained Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def background_jobs():
    return {}


@pytest.fixture
def monkeypatch(monkeypatch, background_jobs):
    """Wait for background jobs to finish before patching, so that they do not read the patched limits."""
    wait(background_jobs.values())
    return monkeypatch


@pytest.fixture(scope="session")
def started_jobs(request, spark, cramped, data_dir, tmp_path_factory, background_jobs):
    """Submit each job run required by the selected tests to a thread pool once, and yield the futures."""

    def run_job(job_name: str, session_name: str, out_dir: Path) -> JobRun:
        output_kwargs = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(JOBS[job_name]).parameters
            else {}
        )
        result_df = JOBS[job_name](
            {"spark": spark, "cramped": cramped}[session_name],
            data_dir,
            **output_kwargs,
        )
        return JobRun(job_name, result_df.toArrow(), data_dir, out_dir)

    requested_runs = [
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(CONCURRENT_JOBS)
    for run_key in dict.fromkeys(requested_runs):
        background_jobs[run_key] = executor.submit(
            run_job, *run_key, tmp_path_factory.mktemp(run_key[0])
        )
    yield background_jobs
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs):
    return started_jobs[request.param].result()
