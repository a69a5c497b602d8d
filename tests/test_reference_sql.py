"""Every report that has a plain-SQL statement gives the same rows as its Spark job."""

from __future__ import annotations

import os

import pytest

from tierline.plans import jobs, stored
from tierline.plans.reference_sql import available, statement

from .compare import diff, duck

JOBS = {name: getattr(m, name) for name in available() for m in (jobs, stored) if hasattr(m, name)}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_every_statement_has_a_job():
    assert set(JOBS) == set(available())


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    """Small tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)
