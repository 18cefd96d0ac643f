"""Every deterministic query, checked against its reference SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimsift.queries.catalog import get_named_queries
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, run_sql

QUERIES = get_named_queries()

# Physical plan operators that do not scale.
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data, awkward_data):
    """Yield futures for the selected cases, run concurrently as small queries are latency-bound."""

    def run_query(name, data):
        session = spark.newSession()
        data_dir = small_data if data == "ordinary" else awkward_data
        if data == "awkward_as_if_huge":
            for key, value in LARGE_SCALE_SETTINGS.items():
                session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        return (
            data_dir,
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "awkward_as_if_huge"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(outcomes, name, data):
    data_dir, rows, plan = outcomes[name, data].result()
    assert_same_rows(rows, run_sql(get_reference_sql(name), data_dir))
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
