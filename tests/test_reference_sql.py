"""Every query with reference SQL returns exactly what the SQL states (DuckDB)."""

from __future__ import annotations

import os

import pytest

import oracle
from partweave.plans import queries
from partweave.plans.reference_sql import reference_sql
from partweave.streaming import jobs as streaming

REFERENCE = reference_sql()
STREAMING = sorted(n for n in REFERENCE if n.startswith("stream_"))
BATCH = sorted(n for n in REFERENCE if not n.startswith("stream_"))


def _run(spark, name, data_dir):
    module = streaming if name.startswith("stream_") else queries
    return getattr(module, name)(spark, data_dir)


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_reference(spark, sf001, name):
    con = oracle.duck(sf001)
    assert oracle.compare(_run(spark, name, sf001), con, REFERENCE[name]) is None


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_reference_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the test data")
    con = oracle.duck(odd)
    assert oracle.compare(_run(spark, name, odd), con, REFERENCE[name]) is None


@pytest.mark.parametrize("name", STREAMING)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_final_result_matches_reference(spark, data_root, name, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} tables")
    con = oracle.duck(data)
    assert oracle.compare(_run(spark, name, data), con, REFERENCE[name]) is None
