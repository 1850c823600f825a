"""Helpers for comparing Spark results with DuckDB results over the same Parquet files."""

import math
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.schema import TABLE_TYPES

# Density estimates are binned, so they are only guaranteed to within this fraction of the curve's peak.
DENSITY_TOLERANCE = 0.01


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the bank's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"create view {name} as select * from '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    expected_rows = _sorted_rows(expected)
    peaks = {}
    for row in expected_rows if "density" in expected.column_names else []:
        peaks[_curve_key(row)] = max(peaks.get(_curve_key(row), 0.0), row["density"])
    for actual_row, expected_row in zip(_sorted_rows(actual), expected_rows):
        for column, value in expected_row.items():
            abs_tol = (
                DENSITY_TOLERANCE * peaks[_curve_key(expected_row)]
                if column == "density"
                else 1e-8
            )
            assert _is_close(
                actual_row[column], value, abs_tol
            ), f"{column} differs: {actual_row} != {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _curve_key(row: dict) -> tuple:
    return tuple(
        row[column] for column in takewhile(lambda column: column != "point_no", row)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so that rounding errors cannot change which rows are compared."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, abs_tol) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
