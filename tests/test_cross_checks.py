"""Cross-check named queries against their DuckDB SQL on realistic, edge-case and empty input."""

import pytest

from eventlens.catalog import cross_check_sql, named_queries
from tests.comparison import assert_tables_equal, run_duckdb_query
from tests.conftest import DATASET_FIXTURES
from tests.parallel import selected_cases, started

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if cross_check_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures with the Spark and DuckDB results of each selected test case."""
    data_dirs = {data: request.getfixturevalue(data) for data in DATASET_FIXTURES}

    def run_spark_and_duckdb(name: str, data: str):
        query, data_dir = QUERIES[name], data_dirs[data]
        spark_result = query(spark.newSession(), data_dir).toArrow()
        return spark_result, run_duckdb_query(data_dir, cross_check_sql(query))

    with started(run_spark_and_duckdb, selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("data", DATASET_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_result(request, results, name, data):
    assert_tables_equal(*results.pop(request.node.nodeid).result())
