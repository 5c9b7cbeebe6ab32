"""Compare each named query with its reference SQL, where available, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from wagenpark.catalog import load_expected_sql, discover_queries, find_sql_files

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - find_sql_files().keys())
DATA_DIR_FIXTURES = ("data_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since one query on small tables leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_expected_sql(name), data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    data_dirs = {
        folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(compare, name, data_dirs[folder])
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_expected_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_comparison_detects_single_value_mismatch(spark, awkward_dir):
    mismatched_df = QUERIES["powertrain_classes"](spark, awkward_dir).replace(
        "P7", "P7 ", "licence_plate"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            mismatched_df, load_expected_sql("powertrain_classes"), awkward_dir
        )
