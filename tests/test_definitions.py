"""Check that every query with a reference SQL definition matches DuckDB's result for that SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.cli import discover_queries
from tillhouse.statements import has_statement, load_statement

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected cases concurrently and return their futures, since a single case leaves most cores idle."""
    data_dirs = {"awkward rows": awkward_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample shop"] = f"{request.getfixturevalue('data_root')}/sf0.001"

    def compare(name, data):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), load_statement(name), data_dirs[data]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["data"]): pool.submit(compare, **case) for case in cases
        }


@pytest.mark.parametrize("data", ["sample shop", "awkward rows"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, data):
    if data == "sample shop":
        request.getfixturevalue("data_root")
    comparisons[name, data].result()
