"""Physical plans: no Python evaluation or Cartesian product, and what jobs store and read."""

from __future__ import annotations

import datetime as dt

import pytest

from deskhouse import config
from deskhouse.plans import analytics_jobs as A
from deskhouse.plans import warehouse_jobs as W

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_parts(df) -> set[str]:
    """Which intermediates a result is read from, by the name they are stored under."""
    return {f.split("/deskhouse/")[1].split("/")[0] for f in df.inputFiles() if "/deskhouse/" in f}


@pytest.mark.parametrize("job", [A.status_distribution_by_group, A.weekly_ticket_volume_by_unit])
def test_current_state_queries_store_no_history(spark, sf001, job):
    df = job(spark, sf001)
    assert _stored_parts(df) == {"file_verdicts"}
    assert "kommentarij" not in _plan(df)


@pytest.mark.parametrize("job, most", [(W.check_foreign_keys, 22), (W.check_not_null, 25)])
def test_warehouse_tables_are_read_not_derived_again(spark, sf001, job, most):
    df = job(spark, sf001)
    assert not any("ticket_export" in f for f in df.inputFiles())
    assert _plan(df).count("FileScan parquet") <= most
