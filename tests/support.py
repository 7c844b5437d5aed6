"""Helpers for building small test inputs and comparing results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.catalog import with_shared_ctes
from skyledger.schemas import INPUT_SCHEMAS, MEASURES

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def hour(number):
    return BASE_TIME + timedelta(hours=number)


def to_naive_datetime(timestamp):
    return timestamp.replace(tzinfo=None)


def make_staging_row(lat=10.0, lon=20.0, at=0, loaded=100, **values):
    """Build a staging row observed at hour `at` and loaded at hour `loaded`, in standard units."""
    return {
        "lat": lat,
        "lon": lon,
        "validdate": None if at is None else hour(at),
        "load_timestamp": to_naive_datetime(hour(loaded)),
        **{m.unit_column: m.unit for m in MEASURES},
        **values,
    }


def create_arrow_table(table_name, rows):
    """Create an Arrow input table from dicts, or from tuples in column order."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def from_pandas(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def create_staging_df(spark, rows):
    return create_input_df(spark, "weather_raw", rows)


def write_inputs(folder, tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder, query):
    """Run a query in DuckDB. Queries that exceed the memory limit fail instead of spilling."""
    with duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def compute_expected_readings(folder):
    """Compute the expected readings for an input folder in DuckDB, independently of Spark."""
    return run_sql(folder, with_shared_ctes("SELECT * FROM readings")).to_pandas()


def to_pandas_utc(df):
    """Convert to pandas with timestamps in UTC, regardless of the session time zone."""
    return df.toArrow().to_pandas()


def collect_as_set(df):
    return {tuple(row.values()) for row in df.toArrow().to_pylist()}


def list_files(folder):
    return {str(path) for path in Path(folder).rglob("*") if path.is_file()}


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def pairwise_distances_km(a, b):
    """Return the great-circle distance matrix for two pandas DataFrames with `lat` and `lon`."""
    lat_a, lon_a = (np.radians(a[name].to_numpy())[:, None] for name in ("lat", "lon"))
    lat_b, lon_b = (np.radians(b[name].to_numpy())[None, :] for name in ("lat", "lon"))
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term).clip(max=1))
    )


def find_connected_components(num_nodes, edges):
    """Label each node with the smallest node ID in its component, using depth-first search."""
    adjacency = [[] for _ in range(num_nodes)]
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = [None] * num_nodes
    for start in range(num_nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if labels[node] is None:
                labels[node] = start
                stack += adjacency[node]
    return pd.Series(labels, dtype=int).to_numpy()
