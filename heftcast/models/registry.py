"""The writable model registry and serving tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    unix_micros,
    zeroifnull,
)

from heftcast.features import CURRENT, LABEL, LEGACY
from heftcast.models.served import TrainedModel
from heftcast.operators import releases, routing
from heftcast.session import create_empty_df, materialize, create_local_df
from heftcast.sources.tables import SCHEMAS, scan_table
from heftcast.sources.workspace import CommittedWrite, Workspace

NAMESPACE = "registry"
TRAFFIC_SPLITS = f"{NAMESPACE}.traffic_splits"

# Columns that the registry adds to the schema of the `model_versions` input table.
# `added` is false for versions imported from `start_from`. `released_to` is an endpoint name or null.
_VERSION_DETAILS_SCHEMA = """
    metrics map<string, double>, metadata map<string, string>, artifact_path string,
    released_to string, added boolean"""
_SCHEMAS = SCHEMAS | {
    "model_versions": f"{SCHEMAS['model_versions']}, {_VERSION_DETAILS_SCHEMA}"
}


class Registry:
    """Manages a workspace's `model_versions`, `endpoints`, `deployments` and `traffic_splits` tables.

    Each write replaces one table atomically and inserts only missing rows. Each release step reads
    the state persisted by the previous step. Jobs are therefore idempotent: rerunning an
    interrupted job completes it, and rerunning a completed job is a no-op.

    Args:
        start_from: Data location to import the initial tables from. If omitted, they start empty.
    """

    def __init__(self, workspace: Workspace, start_from: str | None = None) -> None:
        self._workspace = workspace
        self._start_from = start_from
        self._taken_over = cache(partial(scan_table, workspace.spark, start_from))

    def versions(self) -> DataFrame:
        """Return all registered model versions."""
        return self._read("model_versions").fillna({"added": False})

    def releases(self) -> DataFrame:
        """Return the versions registered for deployment, with their target `endpoint_name`."""
        released_df = self.versions().filter(isnotnull("released_to"))
        return released_df.withColumnRenamed("released_to", "endpoint_name")

    def endpoints(self) -> DataFrame:
        """Return all serving endpoints."""
        return self._read("endpoints")

    def deployments(self) -> DataFrame:
        """Return all deployments of models to endpoints."""
        return self._read("deployments")

    def register(self, models: DataFrame) -> None:
        """Insert a model version for each run that is not registered yet.

        Args:
            models: One row per `run_id`, with `name`, `created_at` and any other version columns.
        """
        existing_df = self.versions()
        new_df = releases.build_new_versions(models, existing_df).withColumn(
            "added", lit(True)
        )
        self._merge("model_versions", existing_df, new_df)

    def publish(
        self,
        artifact: CommittedWrite,
        name: str,
        *,
        framework: str,
        aliases: Sequence[str],
        metrics: Mapping[str, float | None],
        metadata: Mapping[str, str],
        released_to: str | None = None,
    ) -> str:
        """Register a saved model if it is not registered yet, and return its version."""
        run_id = int(hashlib.sha256(artifact.location.encode()).hexdigest()[:15], 16)
        provenance = {
            "application_id": self._workspace.spark.sparkContext.applicationId
        }
        details = (framework, list(aliases), dict(metrics), {**provenance, **metadata})
        row = (
            run_id,
            name,
            datetime.now(UTC),
            *details,
            artifact.location,
            released_to,
        )
        schema = """
            run_id bigint, name string, created_at timestamp, framework string,
            aliases array<string>, metrics map<string, double>, metadata map<string, string>,
            artifact_path string, released_to string"""
        self.register(create_local_df(self._workspace.spark, [row], schema))
        return self.versions().filter(col("run_id") == run_id).first()["version"]

    def ensure_endpoint(self, name: str) -> None:
        """Create the named endpoint if it does not exist."""
        schema = "run_id bigint, started_at timestamp, endpoint_name string"
        self.ensure_endpoints(
            create_local_df(
                self._workspace.spark, [(0, datetime.now(UTC), name)], schema
            )
        )

    def ensure_endpoints(self, runs: DataFrame) -> None:
        """Create any missing endpoints for `runs` (`run_id`, `started_at`, `endpoint_name`)."""
        self._add_endpoints(runs, self._highest().endpoint_id)

    def deploy_releases(
        self, traffic_percentage: int = routing.FULL_TRAFFIC_PERCENT
    ) -> None:
        """Deploy all pending releases and shift traffic to the latest one.

        Endpoints without a new deployment keep their stored split, which preserves rollbacks.
        """
        released_df = self.releases()
        max_values = self._highest()
        runs = released_df.withColumnRenamed("created_at", "started_at")
        self._add_endpoints(runs, max_values.endpoint_id)

        deployments = self.deployments()
        new_deployments = releases.build_new_deployments(
            released_df,
            self.endpoints(),
            deployments,
            last_id=max_values.deployed_model_id,
            last_micros=max_values.micros,
            traffic_percentage=traffic_percentage,
        )
        self._merge("deployments", deployments, new_deployments)
        if not self._workspace.find(TRAFFIC_SPLITS):
            self.update_traffic()
            return
        unrouted_df = self.deployments().join(
            self.traffic_splits(), "deployed_model_id", "left_anti"
        )
        affected_df = self.deployments().join(unrouted_df, "endpoint_id", "left_semi")
        self._replace_splits(routing.traffic_splits(affected_df))

    def shift_traffic(
        self, targets: DataFrame, percent: float = routing.FULL_TRAFFIC_PERCENT
    ) -> None:
        """Route `percent` of each endpoint's traffic to its target and split the rest evenly.

        Other endpoints keep their splits, and the deployments table is not modified.

        Args:
            targets: `endpoint_id` and `deployed_model_id`, one pair per endpoint.

        Raises:
            ValueError: If `percent` or any target is invalid. Nothing is written in that case.
        """
        if not 0 <= percent <= routing.FULL_TRAFFIC_PERCENT:
            raise ValueError(f"percent must lie between 0 and 100, not {percent}")
        join_keys = ["endpoint_id", "deployed_model_id"]
        deployments = self.deployments()
        targets = materialize(targets.select(*join_keys).distinct())
        if unmatched := targets.join(deployments, join_keys, "left_anti").first():
            raise ValueError(
                f"deployment {unmatched[1]} is not on endpoint {unmatched[0]}"
            )
        if (
            conflict := targets.groupBy("endpoint_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"endpoint {conflict.endpoint_id} has more than one target"
            )
        overrides = targets.toDF("endpoint_id", "target_id").withColumn(
            "asked", lit(percent)
        )
        self._replace_splits(routing.traffic_splits(deployments, overrides))

    def update_traffic(self) -> None:
        """Recompute every endpoint's traffic split from its deployments and overwrite the table."""
        self._workspace.replace_table(
            TRAFFIC_SPLITS, routing.traffic_splits(self.deployments())
        )

    def traffic_splits(self) -> DataFrame:
        """Return the stored traffic splits, or derive them from the deployments if none exist."""
        if self._workspace.find(TRAFFIC_SPLITS):
            return self._workspace.read_table(TRAFFIC_SPLITS)
        return routing.traffic_splits(self.deployments())

    def load_model(
        self, name: str | None = None, version: str | None = None
    ) -> TrainedModel:
        """Load the latest saved model, optionally filtered by name and by version or alias."""
        condition = lit(True) if name is None else col("name") == name
        if version is not None:
            condition &= (col("version") == version) | array_contains(
                "aliases", version
            )
        return self._load_newest(
            condition, f"with name {name!r} and version {version!r}"
        )

    def load_live_model(self, keywords: Sequence[str]) -> tuple[int, TrainedModel]:
        """Return the ID and latest model of the newest endpoint whose name contains a keyword."""
        endpoint_id, model_id = routing.find_live_model(
            self.endpoints(), self.deployments(), keywords
        )
        condition = col("model_id") == lit(model_id)
        return endpoint_id, self._load_newest(
            condition, f"on an endpoint named like {keywords}"
        )

    def load_models(
        self, df: DataFrame, column: str = "model_id"
    ) -> Iterator[TrainedModel]:
        """Lazily load the saved models whose IDs appear in `column`."""
        model_ids = df.select(col(column).alias("model_id")).distinct()
        return map(
            _load_trained_model,
            self._servable().join(model_ids, "model_id").toLocalIterator(),
        )

    def _servable(self) -> DataFrame:
        """Return the versions that have a saved artifact and predict birth weight."""
        label = coalesce(col("metadata")["label"], lit(LABEL))
        return self.versions().filter(isnotnull("artifact_path") & (label == LABEL))

    def _load_newest(self, condition: Column, description: str) -> TrainedModel:
        latest = (
            self._servable()
            .filter(condition)
            .orderBy(desc("created_at"), "model_id")
            .first()
        )
        if latest is None:
            raise LookupError(f"the registry holds no saved weight model {description}")
        return _load_trained_model(latest)

    def _highest(self) -> Row:
        """Return the maximum IDs in use and the latest deployment timestamp in microseconds."""
        # A deployment may still reference a deleted endpoint, whose ID must not be reused.
        combined_df = self.deployments().unionByName(
            self.endpoints(), allowMissingColumns=True
        )
        max_ids = [
            zeroifnull(F.max(key)).alias(key)
            for key in ("endpoint_id", "deployed_model_id")
        ]
        return combined_df.agg(
            *max_ids, F.max(unix_micros("deployed_at")).alias("micros")
        ).first()

    def _add_endpoints(self, runs: DataFrame, last_id: int) -> None:
        endpoints = self.endpoints()
        self._merge(
            "endpoints", endpoints, releases.new_endpoints(runs, endpoints, last_id)
        )

    def _replace_splits(self, splits: DataFrame) -> None:
        unchanged_df = self.traffic_splits().join(
            splits, "deployed_model_id", "left_anti"
        )
        self._workspace.replace_table(TRAFFIC_SPLITS, splits.unionByName(unchanged_df))

    def _read(self, table: str) -> DataFrame:
        spark = self._workspace.spark
        qualified_name = f"{NAMESPACE}.{table}"
        if self._workspace.find(qualified_name):
            return self._workspace.read_table(qualified_name)
        empty_df = create_empty_df(spark, _SCHEMAS[table])
        if self._start_from is None:
            return empty_df
        return empty_df.unionByName(self._taken_over(table), allowMissingColumns=True)

    def _merge(self, table: str, existing_df: DataFrame, new_df: DataFrame) -> None:
        qualified_name = f"{NAMESPACE}.{table}"
        if (
            self._workspace.find(qualified_name)
            and (new_df := materialize(new_df)).isEmpty()
        ):
            return
        merged_df = existing_df.unionByName(new_df, allowMissingColumns=True).select(
            *existing_df.columns
        )
        self._workspace.replace_table(qualified_name, merged_df)


def _load_trained_model(version: Row) -> TrainedModel:
    generation = (
        LEGACY if version.metadata.get("generation") == LEGACY.name else CURRENT
    )
    return TrainedModel(
        version.model_id, PipelineModel.load(version.artifact_path), generation
    )
