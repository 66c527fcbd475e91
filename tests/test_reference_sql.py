"""Queries compared with the DuckDB SQL that states their result, over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from patchledger.operators import qc, registry
from patchledger.plans import jobs
from patchledger.sources import forms

SQL = {
    "distinct_cells": registry.DISTINCT_CELLS_SQL,
    "read_operator_lookup": registry.OPERATOR_LOOKUP_SQL,
    "union_sequencing": qc.UNION_SEQUENCING_SQL,
    "sweep_catalog": qc.SWEEP_CATALOG_SQL,
    "latest_sweep_state": qc.LATEST_SWEEP_STATE_SQL,
    "recording_features": qc.RECORDING_FEATURES_SQL,
    "scan_forms": forms.SCAN_FORMS_SQL,
}

TABLES = ("specimens", "donors", "organisms", "projects", "structures", "ephys_roi_results",
          "ephys_sweeps", "ephys_stimuli", "sequencing_results", "rig_operators", "form_files")


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(SQL[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert rows_of(got) == rows_of(expected)
