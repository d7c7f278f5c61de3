"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pushtide.sources.tables import FEED, LANGUAGES, PAGES, POSTS, SIGHTINGS

TABLES = (SIGHTINGS, FEED, PAGES, POSTS, LANGUAGES)
START = datetime(2022, 3, 14, 9, tzinfo=timezone.utc)


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after START."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def record(name, pushed=30, stars=0, description=None, **others) -> dict:
    """Build a page or feed record; an integer `pushed` is an offset in seconds from START."""
    pushed_at = (
        f"{at(pushed):%Y-%m-%dT%H:%M:%SZ}" if isinstance(pushed, int) else pushed
    )
    fields = {
        "pushed_at": pushed_at,
        "stargazers_count": stars,
        "description": description,
    }
    return {"full_name": name, **fields, **others}


def line(**arrays: list) -> str:
    return json.dumps(arrays)


def make_page_body(*items, incomplete=False) -> str:
    return json.dumps(
        {"total_count": 7, "incomplete_results": incomplete, "items": items}
    )


def make_sighting(
    sighting_id, seen, name, lang="Python", pushed=None, stars=None, description=None
):
    return (sighting_id, at(seen), lang, name, at(pushed), stars, description)


def to_arrow(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def write_landing_file(table: pa.Table, folder: Path) -> None:
    """Write a Parquet file to a landing folder, with a later mtime than the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (START.timestamp() + file_index,) * 2)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return [(value is None, value) for value in non_floats], floats


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result as sorted tuples, with timestamps in UTC."""
    return sorted(to_tuples(_as_arrow(result)), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = table.path_in(data_dir)
            files = f"{path}/*" if os.path.isdir(path) else path
            connection.read_parquet(files).to_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-15)
    return type(left) is type(right) and left == right
