"""Streaming jobs that prepare birth records, score forms and join explanations to their calls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from heftcast.features import CURRENT, FEATURES
from heftcast.functions.times import HOUR, window_index
from heftcast.models.stored import predict_each
from heftcast.operators import attributions, births, forms, routing
from heftcast.operators.joins import lookup_join
from heftcast.plans.scoring import load_latest_model, load_serving_context
from heftcast.session import run_in_parallel, materialize
from heftcast.sources.tables import SCHEMAS, scan_table
from heftcast.sources.workspace import Output, Workspace
from heftcast.streaming.runtime import StreamJob, StreamSettings
from heftcast.streaming.sinks import AppendOnlyTable, PartitionSpec, ChangelogTable

_REQUEST_COLUMNS = ["request_id", "ts", "endpoint_name", *FEATURES]
_PREDICTION_SCHEMA = "deployed_model_id bigint, model_id string, prediction double"
_ATTRIBUTION_VALUE_SCHEMA = """
    call_id bigint, feature string, call_ts timestamp, value string, contribution double"""
_SERVING_KEYS = {"endpoints": "endpoint_id", "deployments": "deployed_model_id"}


def stream_prepare_births(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    after_year: int = CURRENT.after_year,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append new birth records to the training table, `live.prepared_births`.

    A record's split assignment never changes. This job is stateless.
    """
    job = StreamJob(spark, data_dir, output, stream)
    prepared_df = births.build_training_table(
        births.extract_usable_births(job.read("natality"), after_year)
    )
    table = AppendOnlyTable(
        job, "live.prepared_births", prepared_df, [CURRENT.split_column]
    )
    job.run()
    return table.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score incoming forms with the latest model as of job startup. This job is stateless.

    Args:
        registry: Output directory of a training run whose model is used instead of a stored one.
    """
    job = StreamJob(spark, data_dir, output, stream)
    model = load_latest_model(spark, data_dir, registry)
    scored_df = model.transform(_read_valid_forms(job, "live_scored_forms"))
    results_df = scored_df.select(
        "request_id", "ts", model.id_column(), *forms.result_columns()
    )
    table = AppendOnlyTable(job, "live.scored_forms", results_df)
    job.run()
    return table.read()


def stream_score_across_releases(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score each form once, with the model deployed to its endpoint as of its submission time.

    Appends to `live.released_forms` and quarantines invalid forms. Late forms are also matched to a
    model by event time. The serving tables are loaded once at startup.

    Args:
        registry: Output directory of a training run whose releases are used instead of stored ones.
    """
    job = StreamJob(spark, data_dir, output, stream)
    serving = load_serving_context(spark, data_dir, registry)
    schema = (
        f"request_id bigint, ts timestamp, endpoint_id bigint, {_PREDICTION_SCHEMA}"
    )
    partition_spec = PartitionSpec.by_time("ts")
    results_table = ChangelogTable(
        job.workspace, "live.released_forms", schema, ["request_id"], partition_spec
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = results_table.unseen(batch_df, batch_id)
        routed_df = routing.attach_deployment_as_of(
            new_df, serving.endpoints, serving.deployments
        )
        results_table.append(materialize(serving.predict_each(routed_df)), batch_id)

    valid_df = _read_valid_forms(job, "live_released_forms")
    job.for_each_batch(
        results_table.name, valid_df.select(*_REQUEST_COLUMNS), process_batch
    )
    job.run()
    return results_table.read().drop("ts")


def stream_score_live_rollout(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score forms using the traffic split as of their submission time.

    Endpoints and deployments are also streamed, and model weights are reloaded in every
    micro-batch, so new releases take effect without a restart. A late-arriving release triggers
    rescoring of the forms submitted after it. Upserts one row per valid form into
    `live.rollout_forms` and quarantines invalid forms.
    """
    job = StreamJob(spark, data_dir, output, stream)
    requests_df = _read_valid_forms(job, "live_rollout_forms").select(*_REQUEST_COLUMNS)
    rollout = _RolloutState(job.workspace, data_dir, requests_df.schema.toDDL())
    events_df = _multiplex_streams(
        forms=requests_df, **{table: job.read(table) for table in _SERVING_KEYS}
    )
    job.for_each_batch(rollout.results.name, events_df, rollout.absorb)
    job.run()
    return rollout.results.read().drop(*_REQUEST_COLUMNS[1:])


def stream_attribution_values(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Join each feature's input value to its contribution, regardless of arrival order.

    Appends six rows to `live.attribution_values` for each call that has an explanation. Both sides
    of the join are buffered indefinitely in `live.attribution_halves`. Their timestamps can be far
    apart, so the tables are partitioned by call ID rather than by time.
    """
    job = StreamJob(spark, data_dir, output, stream)
    # Parse instances before buffering, so the state holds six short strings rather than raw text.
    calls_df = job.read("predict_calls").select(
        "call_id", col("ts").alias("call_ts"), "instance"
    )
    explanations_df = attributions.normalize_logged_explanations(
        job.read("explanations")
    )
    explanations_df = explanations_df.select("call_id", "attributions")
    events_df = attributions.with_inputs(calls_df).unionByName(
        explanations_df, allowMissingColumns=True
    )
    events_df = events_df.withColumn("is_call", isnull("attributions"))

    def create_changelog(name: str, schema: str, secondary_key: str) -> ChangelogTable:
        partition_spec = PartitionSpec.by_id("call_id")
        return ChangelogTable(
            job.workspace, name, schema, ["call_id", secondary_key], partition_spec
        )

    buffer_table = create_changelog(
        "live.attribution_halves", events_df.schema.toDDL(), "is_call"
    )
    values_table = create_changelog(
        "live.attribution_values", _ATTRIBUTION_VALUE_SCHEMA, "feature"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = buffer_table.unseen(batch_df, batch_id)
        combined_df = new_df.unionByName(
            buffer_table.matching(new_df, batch_id, ["call_id"])
        )
        inputs_df = combined_df.filter("is_call").drop("attributions")
        matched_df = inputs_df.join(
            combined_df.filter("NOT is_call").select(*explanations_df.columns),
            "call_id",
        )
        values_df = attributions.explode_attributions(
            matched_df, ["call_id", "call_ts"]
        )
        values_table.append(materialize(values_df), batch_id)
        buffer_table.append(new_df, batch_id)

    job.for_each_batch(values_table.name, events_df, process_batch)
    job.run()
    return values_table.read()


class _RolloutState:
    """Persists the endpoints and deployments seen so far and the predictions based on them."""

    def __init__(
        self, workspace: Workspace, data_dir: str, request_schema: str
    ) -> None:
        self._spark = workspace.spark
        self._data_dir = data_dir
        schema = f"{request_schema}, endpoint_id bigint, release_id bigint, {_PREDICTION_SCHEMA}"
        hourly_partitions = PartitionSpec.by_time("ts", HOUR)
        single_partition = PartitionSpec(lit(0).cast("long"), 1)
        self.results = ChangelogTable(
            workspace, "live.rollout_forms", schema, ["request_id"], hourly_partitions
        )
        self._serving = {
            table: ChangelogTable(
                workspace,
                f"live.rollout_{table}",
                SCHEMAS[table],
                [key],
                single_partition,
            )
            for table, key in _SERVING_KEYS.items()
        }

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score new forms and rescore existing ones affected by a new endpoint or deployment."""

        def extract_records(table: str) -> DataFrame:
            return batch_df.filter(isnotnull(table)).select(f"{table}.*")

        def update_serving_table(table: str) -> DataFrame:
            changelog = self._serving[table]
            new_df = extract_records(table).withColumn("new", lit(True))
            existing_df = changelog.before(batch_id, [0]).withColumn("new", lit(False))
            combined_df = materialize(existing_df.unionByName(new_df))
            changelog.append(combined_df.filter("new"), batch_id)
            return combined_df

        endpoints_df, deployments_df = run_in_parallel(
            self._spark, update_serving_table, _SERVING_KEYS, 2
        )
        stale_df = self._stale(endpoints_df, deployments_df, batch_id)
        requests_df = self.results.unseen(extract_records("forms"), batch_id).union(
            stale_df.select(*_REQUEST_COLUMNS)
        )
        routed_df = routing.route_traffic_as_of(
            requests_df, endpoints_df, deployments_df
        )
        predictions_df = predict_each(
            routed_df, scan_table(self._spark, self._data_dir, "model_weights")
        )
        self.results.append(
            materialize(predictions_df.select(*stale_df.columns).subtract(stale_df)),
            batch_id,
        )

    def _stale(
        self, endpoints_df: DataFrame, deployments_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return stored predictions for forms submitted at or after a change to their endpoint."""
        new_deployments_df = deployments_df.filter("new").join(
            endpoints_df, "endpoint_id"
        )
        changes_df = endpoints_df.filter("new").select("display_name", "created_at")
        changes_df = changes_df.union(
            new_deployments_df.select("display_name", "deployed_at")
        )
        # A null timestamp means the change has always applied. Wrapping it in a struct makes it
        # sort first instead of being ignored by min().
        since = F.min(struct("created_at"))["created_at"].alias("since")
        changes_df = changes_df.groupBy(col("display_name").alias("endpoint_name")).agg(
            since
        )
        slots = self.results.filled_slots()
        first_change = (
            slots
            and changes_df.orderBy("since").select(window_index("since", HOUR)).first()
        )
        if not first_change:
            return self.results.before(batch_id, [])
        affected_slots = [
            slot for slot in slots if first_change[0] is None or slot >= first_change[0]
        ]
        is_affected = isnull("since") | (col("since") <= col("ts"))
        existing_df = self.results.before(batch_id, affected_slots)
        return materialize(
            lookup_join(
                existing_df,
                changes_df,
                ["endpoint_name"],
                "left_semi",
                where=is_affected,
            )
        )


def _multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, with one struct column per source, so they share the same micro-batches."""
    wrapped_dfs = [df.select(struct("*").alias(name)) for name, df in streams.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_dfs,
    )


def _read_valid_forms(job: StreamJob, name: str) -> DataFrame:
    """Stream valid forms, appending invalid ones to `quarantine.<name>` with rejection reasons."""
    valid_df, invalid_df = forms.split_by_validity(job.read("form_requests"))
    AppendOnlyTable(job, f"quarantine.{name}", invalid_df)
    return valid_df
