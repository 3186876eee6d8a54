"""Helpers for building small test inputs and comparing results."""

import math
import re
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from rosterloom.sources.formats import Format
from rosterloom.sources.inputs import SCHEMAS
from rosterloom.sources.tables import Draft, create_small_df

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def add_input_file(data_dir, name, rows):
    """Append dict rows to an input table as a new Parquet file. Missing columns are null."""
    columns = dict(column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(data_dir, **tables):
    for name, rows in tables.items():
        add_input_file(data_dir, name, rows)
    return str(data_dir)


def load(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.register(path.stem, pq.read_table(path))
        return pa.table(conn.sql(sql))


def make_df(spark, schema, *rows):
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected):
    """Assert that a DataFrame has the expected rows, ignoring order and floating-point rounding."""

    def sort_key(row):
        return repr(
            [
                float(f"{value:.6g}") + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual, data_dir, sql):
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"{actual.schema.simpleString()} != {expected_schema}"
    assert_rows(actual, collect_rows(expected))


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(table_name, skip=0, error=Stopped):
    """Make writes to a table fail just before commit, after letting the first ``skip`` succeed."""
    original_commit = Draft.commit
    commit_counter = count()

    def failing_commit(draft, *args, **kwargs):
        if draft.table.path.endswith(f"/{table_name}") and next(commit_counter) >= skip:
            raise error(table_name)
        original_commit(draft, *args, **kwargs)

    with patch.object(Draft, "commit", failing_commit):
        yield


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    """Fail on Cartesian or nested-loop joins, row-wise UDFs, and single-partition sorts or windows."""
    forbidden = (
        r"Cartesian|NestedLoop|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
    )
    assert not re.findall(forbidden, get_physical_plan(df))
    return df


def run_job(job, spark, data_dir):
    """Run a job and return its result, checking the plans of the result, writes and checkpoints."""
    df_class = type(spark.range(0))
    original_write = Format.write
    original_checkpoint = df_class.checkpoint

    def checked_write(format, df, *args):
        original_write(format, assert_scalable(df), *args)

    with (
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(assert_scalable(df))
        ),
        patch.object(Format, "write", checked_write),
    ):
        return assert_scalable(job(spark, data_dir))


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
