"""Check every job that has an exact result against its SQL definition."""

import pytest

from askmill.jobs import all_jobs
from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    large_scale_ways,
    session_settings,
    run_concurrently,
    write_forum,
)

JOBS = all_jobs()


def run_jobs(request, spark, folder):
    return run_concurrently(request, lambda job: JOBS[job](spark, folder).toArrow())


@pytest.fixture(scope="class")
def on_sample(request, spark, sample):
    return run_jobs(request, spark, sample)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward):
    """Run jobs with hot-key splitting, in a time zone with DST and a negative, fractional-hour UTC offset."""
    with large_scale_ways(spark), session_settings(
        spark, {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        return run_jobs(request, spark, awkward)


@pytest.fixture(scope="class")
def empty(tmp_path_factory):
    return write_forum(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def on_empty(request, spark, empty):
    return run_jobs(request, spark, empty)


@pytest.mark.parametrize("job", DEFINITIONS)
class TestSampleTables:
    def test_matches_sql_definition(self, on_sample, sample, job):
        assert assert_matches_definition(on_sample[job].result(), job, sample) > 0


@pytest.mark.parametrize("job", DEFINITIONS)
class TestAwkwardTables:
    def test_matches_sql_definition(self, on_awkward, awkward, job):
        assert assert_matches_definition(on_awkward[job].result(), job, awkward) > 0
