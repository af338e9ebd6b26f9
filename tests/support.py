"""Test helpers for building input tables and comparing results."""

import json
import math
from decimal import Decimal
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetsieve.schemas import TABLE_SCHEMAS
from fleetsieve.sources.tables import table_path
from tests import one_by_one


def make_arrow_table(name, rows):
    """Convert dicts to an Arrow table with the declared schema. Missing columns are null."""
    columns_ddl = (
        TABLE_SCHEMAS[name].replace("<", "(").replace(">", ")").replace(":", "")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({columns_ddl})")
        schema = connection.table("shape").to_arrow_table().schema
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


class InputTables:
    """A directory containing all input tables as Parquet files."""

    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def write(cls, path, **rows):
        Path(path).mkdir(exist_ok=True)
        for name in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, rows.get(name, [])), table_path(str(path), name)
            )
        return cls(path)

    def rows(self, name):
        return pq.read_table(table_path(self.path, name)).to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for parquet_path in Path(self.path).glob("*.parquet"):
                connection.read_parquet(str(parquet_path)).create_view(
                    parquet_path.stem
                )
            return connection.sql(query).to_arrow_table()

    @cached_property
    def judged_envelopes(self):
        return one_by_one.classify(self.rows("envelopes"))

    @cached_property
    def judged_deliveries(self):
        return one_by_one.classify(
            map(one_by_one.decode_delivery, self.rows("deliveries"))
        )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def group_rows(rows, key):
    """Group rows by a column name or key function, preserving their order."""
    groups = {}
    for row in rows:
        groups.setdefault(key(row) if callable(key) else row[key], []).append(row)
    return groups


def hour_of(row):
    return row["arrival_ms"] // 3_600_000 * 3_600_000


def assert_rows_equal(df, expected, json_columns=("payload_json",)):
    """Assert that the DataFrame's rows equal the expected tuples or dicts, ignoring order.

    Dicts are compared on the DataFrame's columns only. Floats are compared with a small
    tolerance, and JSON columns by their parsed values.
    """

    def normalize_rows(rows):
        rows = [
            r if isinstance(r, dict) else dict(zip(columns, r, strict=True))
            for r in rows
        ]
        tuples = [
            tuple(
                _normalize_json(row[name]) if name in json_columns else row[name]
                for name in columns
            )
            for row in rows
        ]
        return sorted(
            tuples, key=lambda row: [repr(v) for v in row if _is_exact_type(v)]
        )

    columns = df.columns
    actual_rows = normalize_rows(collect_dicts(df))
    expected_rows = normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n!=\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_json(text):
    """Parse strict JSON for comparison by value. Invalid JSON is compared verbatim."""
    try:
        return {
            "json": json.loads(
                text, parse_float=Decimal, parse_constant=one_by_one.reject
            )
        }
    except ValueError:
        return {"text": text}


def _is_exact_type(value):
    return isinstance(value, int | str) or value is None


def _values_match(ours, theirs):
    if isinstance(ours, float) and theirs is not None:
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def statuses(outputs):
    return {
        row["envelope_id"]: row["status"] for row in collect_dicts(outputs.outcomes())
    }
