"""Test that every deterministic catalog query matches its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from offblock.plans import catalog
from offblock.plans.statements import get_statement_files
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES = {
    name: query for name, query in catalog().items() if name in get_statement_files()
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since no single query saturates the machine on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_reference_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
