"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries import get_all_queries
from skyledger.queries.definitions import list_queries_with_sql
from tests.awkward import EdgeCaseTables
from tests.builders import write_tables
from tests.comparison import assert_matches_reference_sql

QUERIES = get_all_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(list_queries_with_sql()))


@pytest.fixture(scope="module")
def folders(sample_tables, tmp_path_factory):
    return {
        "sample": sample_tables,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).rows()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected tests. Small queries are latency-bound, so they run concurrently."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries_with_sql())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    row_count = assert_matches_reference_sql(
        results[name, tables].result(), name, folders[tables]
    )
    assert (row_count == 0) == (tables == "empty")
