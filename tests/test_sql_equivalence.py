"""Each job with an SQL statement of its result returns exactly the rows DuckDB computes."""

import os

import pytest

from opslens.jobs import catalogue
from opslens.plans import sql as job_sql
import oracle

JOBS = catalogue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", job_sql.names())
def test_job_matches_its_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    problems = oracle.diff(JOBS[name](spark, base), job_sql.load(name), base)
    assert not problems, "\n".join(problems)
