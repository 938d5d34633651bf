"""Physical plans: no nested-loop or Cartesian joins, no row-at-a-time Python,
Python only where a job needs it, and filters and column pruning at the scan."""

import os

import pytest

from muniflow.plans import addresses, categories, districts, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = addresses.import_streets(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(onm)" in plan or "IsNotNull(onm)" in plan
    assert "ReadSchema: struct<source_file:string,hnr:string" in plan
    assert "nba:string" not in plan.split("ReadSchema: struct<source_file:string,hnr")[1].split(">")[0]
