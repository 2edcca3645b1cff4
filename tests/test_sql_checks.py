"""Each job against its plain SQL statement, on the small tables and on the odd tables."""

import os

import pytest

from regulens.plans import jobs
from regulens.plans.check_sql import CHECKS

from .compare import compare, duck


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, small_dir, name):
    problems = compare(getattr(jobs, name)(spark, small_dir), duck(small_dir), CHECKS[name])
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    problems = compare(getattr(jobs, name)(spark, odd), duck(odd), CHECKS[name])
    assert not problems, problems
