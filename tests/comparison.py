"""Compare a Spark result with a DuckDB query over the same exported tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.sources.dataset import SCHEMAS


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, with timestamps and dates as integers and doubles as strings for exact equality."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*map(_to_comparable_values, table.columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    message = f"{len(extra)} surplus: {extra[:3]!s:.900}\n{len(missing)} missing: {missing[:3]!s:.900}"
    assert len(extra) + len(missing) == 0, message


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_date32(column.type):
        return column.cast(pa.int32()).to_pylist()
    if pa.types.is_floating(column.type) or pa.types.is_nested(column.type):
        return [repr(value) for value in column.to_pylist()]
    return column.to_pylist()


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
