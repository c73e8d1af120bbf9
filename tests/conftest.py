import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pytest

from lanetally.session import build_session
from lanetally.sources.store import Warehouse
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # This zone has a DST gap from 02:00 to 03:00 on 31 March 2024, a date that all test tables cover.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def any_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def run_job(request, spark):
    """Provide a function that returns a job's result for a data directory as a DataFrame and an Arrow table.

    Query planning dominates run time on small tables, so the jobs of all selected tests run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "run_job" in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run(job, data_dir):
        df = job(spark, data_dir)
        return df, df.toArrow()

    @cache
    def submit_jobs(data_dir):
        return {job: pool.submit(run, job, data_dir) for job in jobs}

    pool = ThreadPoolExecutor(4)
    yield lambda job, data_dir: submit_jobs(data_dir)[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Temporarily override a Spark config value within a ``with`` block."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf
