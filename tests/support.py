"""Helpers for comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import session_settings


def get_data_folder(scale: str) -> str:
    """Return the sample data folder for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    if not records:
        return spark.createDataFrame([], struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class CollectedResult(list):
    """The collected rows of a DataFrame, along with its column names."""

    def __init__(self, df: DataFrame):
        super().__init__(df.collect())
        self.columns = df.columns


def run_queries(
    spark: SparkSession, folder: str, queries: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run queries concurrently, since each leaves most cores idle. Errors are raised by ``Future.result()``."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda fn: CollectedResult(fn(spark, folder)), query)
            for query in queries
        }


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that two results contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | CollectedResult, sql: str, folder: str
) -> None:
    """Assert that a result's columns and rows match DuckDB's output for ``sql`` on the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def assert_quantile(estimate, values: list, quantile: float) -> None:
    """Assert that a quantile estimate is one of the values and has a rank error of at most 1%."""
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text. After an action on it, this is the final executed plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout the queries expect, and return the folder path."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return (
        isinstance(left, float)
        and isinstance(right, float)
        and math.isclose(left, right, rel_tol=1e-9)
    )
