"""Check that every query with reference SQL matches the result of that SQL on DuckDB."""

import importlib
import pkgutil

import pytest

from fleetsieve import plans
from tests.support import assert_rows_equal


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.endswith("_sql") and module_info.name != "rule_sql":
            sql_module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            query_module = importlib.import_module(
                sql_module.__name__.removesuffix("_sql")
            )
            for name, query in vars(query_module).items():
                if name.islower() and hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = tables.sql(sql)
    result_df = query(spark, tables.path)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())
