"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import importlib
import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import INPUT_TABLES, EMBEDDING_DIM, Table
from marketlake.sources.lake import Lake

START = datetime(2025, 4, 7, tzinfo=UTC)
SAMPLE_BAR = {
    "t": int(START.timestamp() * 1000),
    "o": 1,
    "h": 4,
    "l": 0.5,
    "c": 2,
    "v": 30,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_vector(*leading_values: float) -> list[float]:
    return [*map(float, leading_values), *[0.0] * (EMBEDDING_DIM - len(leading_values))]


def answer(endpoint: str, body: object, **fields: object) -> dict:
    """Build a fake feed response, serializing the body as JSON unless it is a string or None."""
    text = body if isinstance(body, str | None) else json.dumps(body)
    return {
        "endpoint": endpoint,
        "ticker": "abc",
        "http_status": 200,
        "body": text,
        **fields,
    }


def quote(bar: dict, **fields: object) -> dict:
    return answer("quote", {"results": [bar]}, **fields)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to the table's schema. Missing required columns get defaults, unique for a single-column key."""
    defaults_by_type = {
        "string": "x",
        "int": 1,
        "bigint": 1,
        "double": 1.0,
        "timestamp": START,
        "array<float>": make_vector(1),
    }
    filled_rows = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(table.columns), row
        defaults = {
            name: defaults_by_type[table.types[name]] for name in table.required
        }
        if len(table.key) == 1:
            defaults[table.key[0]] = (
                f"k{row_number}"
                if table.types[table.key[0]] == "string"
                else row_number
            )
        filled_rows.append(defaults | row)
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


class Workspace:
    """A test workspace with a directory of initially empty input tables and a sibling lake directory."""

    def __init__(self, spark: SparkSession, root_dir: Path) -> None:
        self.spark = spark
        self.data_dir = str(root_dir / "data")
        self.lake = Lake(spark, self.data_dir, str(root_dir / "lake"))
        for table in INPUT_TABLES:
            self.add(table, [])

    def add(self, table: Table, rows: Iterable[dict] | pa.Table) -> None:
        """Append the rows to an input table as a new Parquet file."""
        table_dir = Path(self.lake.export_path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        data = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
        filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(data, table_dir / f".{filename}")
        (table_dir / f".{filename}").rename(table_dir / filename)

    def run(self, job: Callable[..., DataFrame], **parameters: object) -> list[dict]:
        return to_records(job(self.spark, self.data_dir, self.lake.root, **parameters))

    def read(self, table: Table | str) -> list[dict]:
        return to_records(self.lake.read(table))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries in a deterministic order, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return _sort_rows(pa.table(columns, table.column_names).to_pylist())


def get_unit_vectors(df: DataFrame, key: str) -> dict[object, np.ndarray]:
    """Return L2-normalized embeddings by key, skipping null and zero vectors."""
    embeddings = select_values_by_key(
        to_records(df.select(key, "embedding")), key, "embedding"
    )
    return {
        row_key: np.array(vector) / np.linalg.norm(vector)
        for row_key, vector in embeddings.items()
        if any(vector or ())
    }


def select_values(rows: Iterable[dict], *columns: str) -> list:
    """Return the given columns of each row: a single value for one column, otherwise a tuple."""
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def select_values_by_key(rows: Iterable[dict], key: str, *columns: str) -> dict:
    """Return the result of `select_values` as a dictionary keyed by a unique column."""
    rows = list(rows)
    by_key = dict(zip(select_values(rows, key), select_values(rows, *columns)))
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring row order. Floating-point values may differ by 1e-9."""
    actual, expected = (
        _sort_rows(rows) if isinstance(rows, list) else to_records(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _agree(got[name], wanted[name])
        }
        assert not mismatches, f"(actual, expected) = {mismatches} in {got}"


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run the query in DuckDB, with each input table registered as a view, and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return to_records(pa.table(connection.sql(sql)))


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for the job's expected result, or None if it has none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            value for value in row.values() if not isinstance(value, (float, list))
        ]
        return repr(exact_values), [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        rows,
        key=lambda row: sort_key(
            {name: _to_comparable(value) for name, value in row.items()}
        ),
    )


def _to_comparable(value: object) -> object:
    if isinstance(value, datetime):
        value = value.astimezone(UTC)
    if isinstance(value, date):
        return value.isoformat()
    return f"{value:020d}" if isinstance(value, int) else value


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_agree, got, wanted))
    return type(got) is type(wanted) and got == wanted
