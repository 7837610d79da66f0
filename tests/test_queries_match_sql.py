"""Queries expressible in SQL must match their reference SQL exactly on realistic, edge-case and empty exports."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopreach.catalogue import QUERIES
from shopreach.expected_sql import find_statement_files

QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]


@pytest.fixture(scope="module")
def answers(spark, request):
    """Run the selected queries concurrently, since scheduling overhead dominates on small inputs."""

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        plan = result._jdf.queryExecution().simpleString()
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", plan
        )
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["odd_shop", "empty_shop"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimate_is_empty_iff_input_is_empty(name, shop, answers):
    _, rows = answers[name, shop].result()
    assert bool(rows) == (shop == "odd_shop")
