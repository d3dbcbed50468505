"""Compare each query with its reference SQL, where one exists, on tables with extra nulls and duplicates."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from airtrust.cli import QUERIES
from airtrust.queries import expected
from tests.compare import assert_same_rows, query_expected_rows


@pytest.fixture(scope="module")
def results(request, spark, dirty_data) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query would leave most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda name: QUERIES[name](spark, dirty_data).toArrow(), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in expected.names() if name in QUERIES])
def test_query_matches_reference_sql(name, results, dirty_data):
    expected_rows = query_expected_rows(name, dirty_data)
    assert len(expected_rows) > 0
    assert_same_rows(results[name].result(), expected_rows)
