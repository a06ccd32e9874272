import pytest

from starcast.llm import queries, queries_sql
from tests.support import assert_same_table, run_sql

SQL_QUERY_NAMES = [name for name in vars(queries_sql) if name.isupper()]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    dataset_dir = data_dir / "sf0.01"
    result = getattr(queries, name.lower())(spark, str(dataset_dir))
    assert_same_table(result, run_sql(dataset_dir, getattr(queries_sql, name)))
