"""Each job that states its result as SQL agrees with DuckDB running that SQL on sf0.01."""

import os

import pytest

from batchlens.plans import customers, readings, retail, students, tables, text, till
from helpers import bag, duck

MODULES = [customers, retail, readings, students, text, tables, till]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and hasattr(m, name[:-4].lower())]


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, data_root, module, name):
    root = os.path.join(data_root, "sf0.01")
    got = getattr(module, name)(spark, root).collect()
    expected = duck(root).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert bag(got) == bag(expected)
