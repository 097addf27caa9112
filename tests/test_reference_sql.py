"""Every job with a reference query returns exactly the rows the query states."""

from __future__ import annotations

import inspect

import pytest
from oracle import compare

from carelake.plans.catalog import JOBS
from carelake.plans.reference_sql import QUERIES



def _run(name, spark, source, out_dir):
    job = JOBS[name]
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, source, out_dir=out_dir)
    return job(spark, source)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sf0001(name, spark, data_dir, out_dir):
    source = f"{data_dir}/sf0.001"
    assert compare(_run(name, spark, source, out_dir), source, QUERIES[name]) == []


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_on_odd_rows(name, spark, data_dir, out_dir):
    """The odd copy has nulls, repeated rows and repeated keys."""
    source = f"{data_dir}/odd"
    assert compare(_run(name, spark, source, out_dir), source, QUERIES[name]) == []
