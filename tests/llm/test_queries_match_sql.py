import duckdb
import pytest

from spokehouse.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["common_line_removal", "repeated_passage_removal"])
def test_query_matches_reference_sql(spark, data_sets, name):
    data_dir = data_sets["sf0.001"]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, data_dir)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
