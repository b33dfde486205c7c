"""Compare every query expressible in SQL against its reference SQL on each dataset."""

import pytest

from spokehouse.queries.catalog import all_queries
from tests.compare import assert_tables_equal, run_sql, get_sql_statements

STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_query_matches_reference_sql(spark, data_sets, concurrently, name, data):
    def check(name, data):
        result_df = all_queries()[name](spark.newSession(), data_sets[data])
        assert_tables_equal(result_df, run_sql(STATEMENTS[name], data_sets[data]))

    concurrently(check)


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, data_sets, concurrently, name):
    def check(name):
        expected_row_counts = {"build_all_models": 9, "data_quality_suite": 16}
        result_df = all_queries()[name](spark.newSession(), data_sets["empty"])
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)

    concurrently(check)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
