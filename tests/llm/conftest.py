"""Fixture for capturing the physical plans an operator runs."""

import pytest

from equity_engine import workspace


@pytest.fixture
def plans_of(monkeypatch):
    """Return a function that calls an operator and captures the physical plans of its result and intermediate tables."""

    def capture_plans(operator) -> str:
        plans, original_copy = [], workspace._copy
        monkeypatch.setattr(
            workspace,
            "_copy",
            lambda rows, path: plans.append(get_physical_plan(rows))
            or original_copy(rows, path),
        )
        return get_physical_plan(operator()) + "".join(plans)

    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    return capture_plans
