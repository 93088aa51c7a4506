"""Declared schemas and batch and streaming readers for the input tables.

A *data location* is either a directory that holds each table as a Parquet file or directory named
`<name>.parquet`, or `catalog:<namespace>` for tables registered in the session's catalog.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from heftcast.features import FEATURES
from heftcast.sources.files import FileSystem

CATALOG_PREFIX = "catalog:"

_FEATURE_SCHEMA = ", ".join(f"{feature} bigint" for feature in FEATURES)
_ATTRIBUTION_FIELDS = ", ".join(f"{feature}: double" for feature in FEATURES)

# Required columns for each table. A stored table may have additional columns.
SCHEMAS = {
    "natality": """
        row_id bigint, weight_pounds double, is_male boolean, mother_age bigint, plurality bigint,
        gestation_weeks bigint, cigarette_use boolean, alcohol_use boolean, year bigint,
        month bigint, wday bigint, state string, mother_birth_state string""",
    "training_runs": """
        run_id bigint, started_at timestamp, model_name string, version_aliases string,
        comparison_metric string, thresholds_json string, endpoint_name string""",
    "metric_log": """
        entry_id bigint, run_id bigint, model string, name string, value string,
        logged_at timestamp""",
    "eval_predictions": """
        run_id bigint, model string, row_id bigint, data_split string, weight_pounds double,
        prediction double""",
    "model_versions": """
        model_id string, name string, version string, framework string, aliases array<string>,
        run_id bigint, created_at timestamp, description string""",
    "model_weights": """
        unit_id bigint, model_id string, rectified boolean, out_weight double, bias double,
        w_male double, w_age double, w_plurality double, w_weeks double, w_cigarette double,
        w_alcohol double""",
    "endpoints": "endpoint_id bigint, display_name string, created_at timestamp",
    "deployments": """
        deployed_model_id bigint, endpoint_id bigint, model_path string, deployed_at timestamp,
        traffic_percentage bigint""",
    "form_requests": f"""
        request_id bigint, ts timestamp, app string, endpoint_name string, {_FEATURE_SCHEMA}""",
    "predict_calls": """
        call_id bigint, ts timestamp, deployed_model_id bigint, instance string,
        response string""",
    "explanations": f"""
        call_id bigint, ts timestamp, baseline_output_value double, instance_output_value double,
        feature_attributions struct<{_ATTRIBUTION_FIELDS}>""",
    "request_log": """
        request_id bigint, ts timestamp, received_at timestamp, service_name string,
        revision string, response_code_class string, latency_ms double""",
}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `df`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def scan_table(
    spark: SparkSession, data_dir: str, table: str, *, stored_as: str | None = None
) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The stored schema is validated rather than overridden, because Spark would fill a declared but
    missing column with nulls, and a filter would then silently drop every row.

    Args:
        table: The table to read, as a key of `SCHEMAS`.
        stored_as: The table's name in the data location, if different from `table`.
    """
    table_name = stored_as or table
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(_qualified_table_name(data_dir, table_name))
    else:
        df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[table])
    require_columns(df, schema.names, f"table {table_name}")
    return df.to(schema)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int
) -> DataFrame:
    """Read an input table as a file stream.

    If the table already has files, its schema is validated as for a batch read.
    """
    try:
        scan_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    schema = StructType.fromDDL(SCHEMAS[table])
    if data_dir.startswith(CATALOG_PREFIX):
        return reader.table(_qualified_table_name(data_dir, table)).to(schema)
    path = f"{data_dir}/{table}.parquet"
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so pass a single file as a glob.
        path = f"{data_dir}/{{{table}}}.parquet"
    return reader.schema(schema).parquet(path)


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, table_name: str
) -> str | None:
    """Return a hash that changes when any of the table's files change, or None if it has no files.

    Only file metadata (path, size and modification time) is read.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        paths = [
            unquote(path)
            for path in spark.table(
                _qualified_table_name(data_dir, table_name)
            ).inputFiles()
        ]
    else:
        paths = [f"{data_dir}/{table_name}.parquet"]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    combined_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(combined_hash)).first()[0]


def _qualified_table_name(data_dir: str, table_name: str) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table_name}"
