"""Tests comparing each query with its reference SQL on typical, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmine.queries.catalog import QUERIES
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.plans import assert_scalable


def get_reference_sql(query_name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return getattr(sql_module, query_name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because each uses only one core."""

    def run_query(query_name: str, data_dir: str):
        result_df = QUERIES[query_name](spark, data_dir)
        assert_scalable(result_df)
        return result_df.toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(request, results, name, folder):
    actual = results[name, folder].result()
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(folder))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
