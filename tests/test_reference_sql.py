"""Every job that has reference SQL returns the same rows as that SQL."""

import os

import pytest

from oracle import compare, duck
from sentinela.plans import dashboard, epidemiology, features, ingest, inputs
from sentinela.plans.reference_sql import REFERENCE_SQL

MODULES = (dashboard, epidemiology, features, ingest, inputs)


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and f.__module__ == m.__name__:
            return f
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    ok, msg = compare(job(name)(spark, data_dir), duck(data_dir), REFERENCE_SQL[name])
    assert ok, msg
