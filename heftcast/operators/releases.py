"""Build the rows that training runs add to the model registry and the serving tables.

Runs are applied in order of start time, then run id. The order is resolved with aggregations
rather than by iterating over runs, so the number of shuffles is constant for any number of runs,
even when they are skewed towards one name. Every function skips existing rows, which makes
merges idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from heftcast.functions.times import utc_stamp
from heftcast.operators.joins import join_with_aggregate
from heftcast.operators.ordering import with_cumulative_offset
from heftcast.operators.routing import extract_model_id, get_latest_endpoints

FIRST_VERSION = "1"
DEFAULT_ALIAS = "v1"

# New ids are generated in this many interleaved sequences to avoid a single-partition window.
_ID_SEQUENCES = 4_096


def add_registration_metadata(runs: DataFrame) -> DataFrame:
    """Add the `name`, `created_at`, `aliases` and `metadata` columns used to register a run."""
    raw_aliases = split(coalesce("version_aliases", lit(DEFAULT_ALIAS)), ",")
    metadata_columns = ["comparison_metric", "thresholds_json"]
    return runs.withColumns(
        {
            "name": col("model_name"),
            "created_at": col("started_at"),
            "aliases": transform(raw_aliases, lambda alias: trim(alias)),
            "metadata": map_from_arrays(
                lit(metadata_columns), array(*metadata_columns)
            ),
        }
    )


def build_new_versions(models: DataFrame, registered: DataFrame) -> DataFrame:
    """Return the models of unregistered runs, with `model_id` and `version` added.

    The first model under a new name is version 1. All others are versioned by `created_at`.
    """
    # Drop versions without a run to avoid skew on the null join key.
    unregistered = models.join(
        registered.select("run_id").dropna(), "run_id", "left_anti"
    )
    first_runs = _get_first_run_per_new_name(
        unregistered.select("name", "created_at", "run_id"), registered, "name"
    )
    first_runs = first_runs.select("run_id", lit(FIRST_VERSION).alias("version"))
    return unregistered.join(first_runs, "run_id", "left").withColumns(
        {
            "version": coalesce("version", utc_stamp("created_at")),
            "model_id": concat(lit("run-"), col("run_id").cast("string")),
        }
    )


def get_first_run_per_endpoint(runs: DataFrame) -> DataFrame:
    """Return the `run_id` and `started_at` of the earliest run for each `endpoint_name`."""
    first_run = F.min(struct("started_at", "run_id")).alias("first")
    return (
        runs.groupBy("endpoint_name").agg(first_run).select("endpoint_name", "first.*")
    )


def new_endpoints(runs: DataFrame, endpoints: DataFrame, last_id: int) -> DataFrame:
    """Build an endpoint, with an id above `last_id`, for each requested name that has none."""
    requested = runs.select("endpoint_name", "started_at", "run_id")
    requested = requested.toDF("display_name", "created_at", "run_id")
    missing = _get_first_run_per_new_name(requested, endpoints, "display_name").drop(
        "run_id"
    )
    return _assign_deterministic_ids(missing, "display_name", "endpoint_id", last_id)


def build_new_deployments(
    releases: DataFrame,
    endpoints: DataFrame,
    deployments: DataFrame,
    *,
    last_id: int,
    last_micros: int | None,
    traffic_percentage: int,
) -> DataFrame:
    """Build a deployment on the requested endpoint for each released version that has none.

    Ids and timestamps increase in release order and are greater than all existing ones.
    `deployed_at` is the version's creation time, or just after `last_micros` if that is later,
    plus one microsecond for each preceding release.
    """
    deployed = deployments.select(extract_model_id())
    pending = releases.select("model_id", "run_id", "created_at", "endpoint_name")
    pending = pending.join(deployed, "model_id", "left_anti")
    ordered = with_cumulative_offset(pending, ["created_at", "run_id"], lit(1))
    earliest_micros = greatest(
        unix_micros("created_at"), lit(last_micros).cast("long") + 1
    )
    return join_with_aggregate(
        ordered, get_latest_endpoints(endpoints), "endpoint_name"
    ).select(
        (col("position") + (last_id + 1)).alias("deployed_model_id"),
        "endpoint_id",
        concat(lit("models/"), "model_id").alias("model_path"),
        timestamp_micros(earliest_micros + col("position")).alias("deployed_at"),
        lit(traffic_percentage).cast("long").alias("traffic_percentage"),
    )


def summarize_live_releases(releases: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the release count, live release and idle deployment count per endpoint with releases."""
    served = splits.join(releases, "model_id", "left")
    live_columns = {
        "live_run_id": "run_id",
        "live_name": "name",
        "live_model": "framework",
        "live_version": "version",
    }
    return (
        served.groupBy("endpoint_id")
        .agg(
            F.max("endpoint_name").alias("endpoint_name"),
            count("run_id").alias("releases"),
            *(
                F.max(when(col("is_target"), col(source))).alias(column)
                for column, source in live_columns.items()
            ),
            count_if(col("traffic_percent") == 0).alias("idle_deployments"),
        )
        .filter(col("releases") > 0)
    )


def _get_first_run_per_new_name(
    runs: DataFrame, existing: DataFrame, name_column: str
) -> DataFrame:
    """Return the `created_at` and `run_id` of the earliest run for each name not in `existing`."""
    # Existing names are unioned in with nulls, which sort first, so a single aggregation both
    # finds the earliest run and identifies the names to exclude.
    unioned = runs.unionByName(existing.select(name_column), allowMissingColumns=True)
    first_runs = unioned.groupBy(name_column).agg(
        F.min(struct("created_at", "run_id")).alias("first")
    )
    return first_runs.select(name_column, "first.*").filter(isnotnull("run_id"))


def _assign_deterministic_ids(
    df: DataFrame, key: str, id_column: str, last_id: int
) -> DataFrame:
    """Assign distinct ids above `last_id` that are stable across retries. `key` must be unique."""
    sequence = col("_sequence")
    row_index = (
        row_number().over(Window.partitionBy(sequence).orderBy(key)).cast("long") - 1
    )
    return (
        df.withColumn("_sequence", pmod(xxhash64(key), lit(_ID_SEQUENCES)))
        .withColumn(id_column, row_index * _ID_SEQUENCES + sequence + (last_id + 1))
        .drop("_sequence")
    )
