"""Each job with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same tables."""

from __future__ import annotations

import pytest

from logpulse.plans import lines, messages, requests
from tests.conftest import canon, duck

MODULES = [lines, messages, requests]
JOBS = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m.__name__.split('.')[-1]}.{j}" for m, j in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    tables = f"{data_root}/{folder}"
    df = getattr(module, job)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    res = duck(tables).execute(getattr(module, f"{job.upper()}_SQL"))
    assert df.columns == [d[0] for d in res.description]
    assert canon(got) == canon(res.fetchall())


def test_every_module_has_jobs():
    assert len(JOBS) >= 30
