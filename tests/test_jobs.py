"""Run every job on sample, edge-case and empty inputs, and compare it with its reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermart.catalog import get_all_jobs
from ordermart.statements import has_statement, load_statement
from tests.helpers import assert_matches_sql, get_executed_plan

JOBS = get_all_jobs()

# The reference SQL omits these surrogate keys, so check separately that they are consecutive from 1.
GAPLESS_KEYS = {
    "load_dim_customer": "customer_key",
    "load_dim_seller": "seller_key",
    "load_dim_product": "product_key",
    "upsert_customers": "customer_key",
    "customer_history": "customer_key",
}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, source_dirs):
    """Yield futures for each selected job's rows and executed plan. Small jobs mostly wait, so run them concurrently."""

    def run_job(name: str, source: str):
        result = JOBS[name](spark, source_dirs[source])
        return result.collect(), get_executed_plan(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["source"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(outcomes, source_dirs, name, source):
    rows, plan = outcomes[name, source].result()

    assert rows or source == "empty"
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if has_statement(JOBS[name]):
        assert_matches_sql(rows, load_statement(JOBS[name]), source_dirs[source])
    if name in GAPLESS_KEYS:
        assert sorted(row[GAPLESS_KEYS[name]] for row in rows) == list(
            range(1, len(rows) + 1)
        )
