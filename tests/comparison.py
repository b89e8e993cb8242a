"""Compare Spark results with reference SQL queries or expected rows, ignoring row order."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from fleetvitals.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables of a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result has the same columns (in order) and rows as the SQL statement's output."""
    columns, expected = run_sql(statement, data_dir)
    assert result.columns == columns
    assert_rows(result, expected)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, comparing doubles with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan. Once the result has been collected, this is the final executed plan."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def find_plan_nodes(plan: str, name_pattern: str) -> list[str]:
    """Return the details of each node in a formatted plan whose name matches the regex ``name_pattern``."""
    return [
        node
        for node in map(str.strip, plan.split("\n\n"))
        if re.match(rf"\(\d+\) (?:{name_pattern})\b", node)
    ]


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the plan of every Parquet write within the block, including writes to scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
