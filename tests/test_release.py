"""Tests for the registry and serving tables under repeated and interrupted releases."""

import pytest
from pyspark.sql.functions import col

from heftcast.models.registry import Registry
from heftcast.operators.routing import extract_model_id
from heftcast.plans import release
from heftcast.plans.release_sql import LIVE_RELEASES, REGISTERED_VERSIONS
from heftcast.plans.scoring_sql import LATEST_ENDPOINTS
from heftcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    timestamp_at,
    query_duckdb,
    collect_as_dicts,
    write_table,
)


def test_model_registration_is_idempotent(spark, awkward_dir, workspace):
    release.register_model_versions(spark, awkward_dir, workspace)
    rerun_df = release.register_model_versions(spark, awkward_dir, workspace)
    assert_same_rows(
        collect_as_dicts(rerun_df), query_duckdb(awkward_dir, REGISTERED_VERSIONS)
    )

    runs = {
        run["run_id"]: run for run in query_duckdb(awkward_dir, "FROM training_runs")
    }
    for version in Registry(workspace).versions().filter("added").collect():
        metadata_keys = ("comparison_metric", "thresholds_json")
        assert version.metadata == {
            name: runs[version.run_id][name] for name in metadata_keys
        }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_each_missing_endpoint_is_created_once(spark, request, workspace, tables):
    data_dir = request.getfixturevalue(tables)
    assigned_df = release.get_or_create_endpoints(spark, data_dir, workspace)
    expected_sql = f"""
        SELECT run_id, endpoint_name, endpoint_id AS existing_endpoint_id,
            if(endpoint_id IS NULL, min(started_at) OVER in_turn, created_at)
                AS endpoint_created_at,
            endpoint_id IS NULL AND row_number() OVER in_turn = 1 AS is_new_endpoint
        FROM training_runs LEFT JOIN {LATEST_ENDPOINTS} USING (endpoint_name)
        WINDOW in_turn AS (PARTITION BY endpoint_name ORDER BY started_at, run_id)"""
    assert_same_rows(
        collect_as_dicts(assigned_df.drop("endpoint_id")),
        query_duckdb(data_dir, expected_sql),
    )

    rows = collect_as_dicts(assigned_df)
    name_id_pairs = {(row["endpoint_name"], row["endpoint_id"]) for row in rows}
    assert (
        len(name_id_pairs)
        == len(dict(name_id_pairs))
        == len({endpoint_id for _, endpoint_id in name_id_pairs} - {None})
    )
    assert all(
        row["existing_endpoint_id"] in (None, row["endpoint_id"]) for row in rows
    )

    created_endpoints = collect_as_dicts(
        assigned_df.filter("is_new_endpoint").selectExpr(
            "endpoint_id",
            "endpoint_name AS display_name",
            "endpoint_created_at AS created_at",
        )
    )
    existing_ids_sql = (
        "SELECT endpoint_id FROM endpoints UNION SELECT endpoint_id FROM deployments"
    )
    existing_ids = {
        row["endpoint_id"] for row in query_duckdb(data_dir, existing_ids_sql)
    }
    assert not existing_ids & {row["endpoint_id"] for row in created_endpoints}

    assert_same_rows(
        collect_as_dicts(release.get_or_create_endpoints(spark, data_dir, workspace)),
        rows,
    )
    stored_endpoints = collect_as_dicts(Registry(workspace).endpoints())
    assert_same_rows(
        stored_endpoints, query_duckdb(data_dir, "FROM endpoints") + created_endpoints
    )


def test_interrupted_release_completes_on_retry_without_duplicates(
    spark, awkward_dir, workspace, monkeypatch
):
    def raise_connection_error(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "heftcast.operators.releases.new_endpoints", raise_connection_error
        )
        release.release_selected_models(spark, awkward_dir, workspace)

    expected = query_duckdb(awkward_dir, LIVE_RELEASES)
    for _ in range(2):
        live_df = release.release_selected_models(spark, awkward_dir, workspace)
        assert_same_rows(collect_as_dicts(live_df), expected)

    registry = Registry(workspace)
    initial_count = len(query_duckdb(awkward_dir, "FROM deployments"))
    deployment_ids = [row.deployed_model_id for row in registry.deployments().collect()]
    assert len(set(deployment_ids)) == len(deployment_ids)
    assert len(deployment_ids) == initial_count + sum(
        row["releases"] for row in expected
    )

    release_traffic_df = registry.releases().join(registry.traffic_splits(), "model_id")
    active_releases = release_traffic_df.filter(col("traffic_percent") > 0).collect()
    assert {row.run_id: row.traffic_percent for row in active_releases} == {
        row["live_run_id"]: 100 for row in expected
    }
    assert all(
        any(value is not None for value in row.metrics.values())
        for row in active_releases
    )


def test_deployments_are_stored_in_release_order(spark, sample_dir, tmp_path):
    first, second = (
        Workspace(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for workspace in (first, second):
        release.release_selected_models(spark, sample_dir, workspace)
    registry = Registry(first)
    assert_same_rows(
        collect_as_dicts(registry.deployments()),
        collect_as_dicts(Registry(second).deployments()),
    )

    deployments_df = registry.deployments().select("*", extract_model_id())
    rows = collect_as_dicts(
        deployments_df.join(registry.releases(), "model_id", "left")
    )
    for endpoint_id in {row["endpoint_id"] for row in rows}:
        endpoint_rows = [
            row
            for row in rows
            if row["endpoint_id"] == endpoint_id and row["deployed_at"]
        ]
        endpoint_rows.sort(
            key=lambda row: (row["deployed_at"], -row["deployed_model_id"])
        )
        release_keys = [
            (row["created_at"], row["run_id"]) if row["run_id"] else ()
            for row in endpoint_rows
        ]
        assert release_keys == sorted(release_keys)


@pytest.fixture
def two_endpoints(tmp_path):
    ids = (10, 11, 12, 20, 21)
    rows = [
        {"endpoint_id": n // 10, "deployed_model_id": n, "deployed_at": timestamp_at(n)}
        for n in ids
    ]
    write_table(tmp_path, "deployments", rows)
    write_table(tmp_path, "endpoints", [])
    write_table(tmp_path, "model_versions", [])
    return str(tmp_path)


def get_traffic_split(workspace):
    splits_df = Registry(workspace).traffic_splits()
    return dict(splits_df.select("deployed_model_id", "traffic_percent").collect())


def test_traffic_shift_affects_only_target_endpoint_and_persists(
    spark, two_endpoints, workspace
):
    release.shift_traffic(
        spark, two_endpoints, workspace, targets={"1": 10}, percent=70
    )
    assert get_traffic_split(workspace) == {10: 70, 11: 15, 12: 15, 20: 0, 21: 100}
    release.shift_traffic(spark, two_endpoints, workspace, targets={2: 20})
    Registry(workspace, two_endpoints).deploy_releases()
    assert get_traffic_split(workspace) == {10: 70, 11: 15, 12: 15, 20: 100, 21: 0}


@pytest.mark.parametrize(
    "settings",
    [
        {"targets": {1: 20}},
        {"targets": {1: 11, 3: 99}},
        {"targets": {1: 10}, "percent": 101},
        {},
    ],
)
def test_rejects_invalid_traffic_shift(spark, two_endpoints, workspace, settings):
    with pytest.raises(ValueError):
        release.shift_traffic(spark, two_endpoints, workspace, **settings)
    assert not workspace.written
