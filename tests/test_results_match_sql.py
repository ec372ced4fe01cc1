"""Check that each job with a reference SQL query returns exactly that query's rows and types."""

import pyarrow.parquet as pq
import pytest

from gatehold.catalog import JOBS
from gatehold.schemas import INPUT_TABLES
from tests.awkward import EDGE_CASE_ROWS
from tests.building import LandingZone
from tests.comparing import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def compare(spark, tmp_path_factory, small_tables, ahead_of_time):
    dirty_zone, empty_zone = (
        LandingZone(tmp_path_factory.mktemp("tables")) for _ in range(2)
    )
    dirty_zone.add(
        **{
            name: pq.read_table(f"{small_tables}/{name}.parquet")
            for name in INPUT_TABLES
        }
    )
    folders = {"dirty": dirty_zone.add(**EDGE_CASE_ROWS), "empty": empty_zone.path}
    return ahead_of_time(
        lambda job, data: assert_matches_sql(
            JOBS[job](spark, folders[data]), job, folders[data]
        )
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["dirty", "empty"])
def test_job_matches_reference_sql(compare, job, data):
    compare(job=job, data=data)
