"""Every job that has a reference statement returns exactly its rows.

The statements live beside the jobs (``graph_sql``, ``reviews_sql``) and
state the results with plain joins; DuckDB runs them over the same Parquet
files.  The ``odd`` folder, when present, holds a small copy of the tables
with extra nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import compare
from circlekit import jobs
from circlekit.operators import graph_sql, reviews_sql


def _cases():
    out = []
    for module in (graph_sql, reviews_sql):
        for const in sorted(dir(module)):
            if const.isupper() and not const.startswith("_"):
                out.append((const.lower(), getattr(module, const)))
    return out


CASES = _cases()


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name, _ in CASES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    assert compare.diff(getattr(jobs, name)(spark, base), sql, base) is None
