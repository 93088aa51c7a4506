"""Test helpers for writing input tables and comparing results."""

import itertools
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heftcast.session import create_local_df
from heftcast.sources.tables import SCHEMAS

# Start ten minutes before midnight so that windows, alerts and daily tables span two days.
START_TIME = datetime(2026, 3, 7, 23, 50, tzinfo=UTC)

_request_ids = itertools.count()


def timestamp_at(seconds):
    """Return the timestamp `seconds` seconds after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def make_web_requests(offset_seconds, count=1, **overrides):
    """Build request log rows with unique IDs, defaulting to low-latency 2xx responses."""
    defaults = {
        "service_name": "predictor",
        "response_code_class": "2xx",
        "latency_ms": 50.0,
    }
    row = (
        defaults
        | {
            "ts": timestamp_at(offset_seconds),
            "received_at": timestamp_at(offset_seconds),
        }
        | overrides
    )
    return [row | {"request_id": next(_request_ids)} for _ in range(count)]


def make_error_requests(offset_seconds, count):
    """Build request log rows with 4xx responses."""
    return make_web_requests(offset_seconds, count, response_code_class="4xx")


def make_slow_request(offset_seconds):
    """Build a list with one request log row that breaches the latency threshold."""
    return make_web_requests(offset_seconds, latency_ms=3_000.0)


def undo_last_commit(output_dir):
    """Delete each stream's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output_dir).glob("**/_checkpoint/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_table(data_dir, table_name, rows):
    """Append dict rows to an input table as one Parquet file. Omitted columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so that a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet")


def write_in_parts(data_dir, table_name, rows, num_files):
    """Append rows in order, split across up to `num_files` files of roughly equal size."""
    rows_per_file = math.ceil(len(rows) / num_files)
    for start in range(0, len(rows), rows_per_file):
        write_table(data_dir, table_name, rows[start : start + rows_per_file])


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def collect_as_dicts(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def apply_column_function(spark, column_fn, values, value_type):
    """Apply a column function to each value and return the results in input order."""
    input_df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {value_type}"
    )
    result_df = input_df.repartition(2).select(
        "place", column_fn(input_df["value"]).alias("result")
    )
    return [
        row["result"]
        for row in sorted(collect_as_dicts(result_df), key=lambda row: row["place"])
    ]


def get_physical_plan(df):
    """Return a DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that two lists of dict rows match in any order, within a floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} instead of {expected_row}"


def get_quantile_bounds(values, quantile):
    """Return the lower and upper bounds of a quantile, allowing a relative rank error of 0.001."""
    sorted_values, count = sorted(values), len(values)
    lower_rank = max(1, math.floor((quantile - 0.001) * count))
    upper_rank = min(count, math.ceil((quantile + 0.001) * count) + 1)
    return sorted_values[lower_rank - 1], sorted_values[upper_rank - 1]


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _row_sort_key(row):
    """Return a sort key with non-float columns first, so rounding errors cannot misalign rows."""
    exact_key = [
        "" if isinstance(value, float) else repr(_normalize_timestamp(value))
        for value in row.values()
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _normalize_timestamp(value):
    return value.timestamp() if isinstance(value, datetime) else value
