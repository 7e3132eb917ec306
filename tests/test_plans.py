"""Compare each plan with its reference SQL on the sample and edge-case tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyhouse import plans
from tests.support import assert_matches_sql

# Physical operators for Cartesian and nested-loop joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]

# Spark scheduling overhead dominates on tiny tables, so run several plans concurrently.
MAX_CONCURRENT_PLANS = 6


def discover_plans_with_sql() -> dict[str, tuple[Callable[..., DataFrame], str]]:
    module_names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    modules = list(map(importlib.import_module, module_names))
    members = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name: (plan, members[f"{name.upper()}_SQL"])
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__
        and "data_dir" in inspect.signature(plan).parameters
        and f"{name.upper()}_SQL" in members
    }


PLANS = discover_plans_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, table_folders):
    """Submit the SQL comparison for each selected test case up front and yield the futures."""

    def run_comparison(name: str, data_dir: Path) -> DataFrame:
        plan, sql = PLANS[name]
        result_df = plan(spark, str(data_dir))
        assert_matches_sql(result_df, data_dir, sql)
        return result_df

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (name, dataset): pool.submit(run_comparison, name, table_folders[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_without_slow_operators(capsys, comparisons, name, tables):
    comparisons[name, tables].result().explain("formatted")
    physical_plan = capsys.readouterr().out
    assert [operator for operator in SLOW_OPERATORS if operator in physical_plan] == []
