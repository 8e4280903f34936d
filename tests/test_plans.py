"""Plan shape: built-in expressions only, no Cartesian products, no single-partition windows."""

import pytest

from clipframe.operators.selection import sample_per_subject
from clipframe.plans import mediation, selection, signals
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [ mediation.apply_decisions, mediation.subject_agreement,
     signals.signal_coverage, selection.top_up_sample],
)
def test_no_python_no_cartesian_no_global_window(spark, query):
    plan = _plan(query(spark, str(data_root() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


def test_sampling_uses_group_limit(spark):
    pool = selection.screen_coded_epochs(spark, str(data_root() / "sf0.001"))
    plan = _plan(sample_per_subject(pool, 12, 1))
    assert "WindowGroupLimit" in plan
