"""Test that each batch job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_matches_sql
from wardway import statements
from wardway.cli import JOBS

JOBS_WITH_SQL = [
    name for name in JOBS if name in statements.available() and "stream" not in name
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough, duck, name):
    assert_matches_sql(JOBS[name](spark, rough), duck, statements.load(name))
