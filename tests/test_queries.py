"""Test every predefined query with an exact expected result against its reference SQL on each input dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql
from tests.helpers import INPUT_SETTINGS, settings

PACKAGES = "archive changelog functions maintenance operators plans reconcile retention sources streaming".split()
CONCURRENT_QUERIES = 4


def collect_declared_queries() -> dict[str, tuple]:
    declared_queries = {}
    for package in PACKAGES:
        queries, expected = (
            import_module(f"lakeward.{package}.{module}")
            for module in ("queries", "expected")
        )
        for name, query in vars(queries).items():
            if getattr(query, "__module__", None) == queries.__name__ and hasattr(
                expected, name.upper()
            ):
                declared_queries[name] = query, getattr(expected, name.upper())
    return declared_queries


DECLARED_QUERIES = collect_declared_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons in a thread pool, since small jobs spend most of their time in query planning."""

    def compare(name: str, kind: str) -> None:
        query, sql = DECLARED_QUERIES[name]
        session = spark.newSession()
        with settings(session, INPUT_SETTINGS[kind]):
            assert_matches_sql(query(session, folders[kind]), folders[kind], sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        (case["name"], case["kind"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", INPUT_SETTINGS)
@pytest.mark.parametrize("name", DECLARED_QUERIES)
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()
