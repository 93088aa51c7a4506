"""Tests for reading input tables and writing results."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from heftcast.plans.preparation import prepare_births
from heftcast.plans.preparation_sql import PREPARED_BIRTHS
from heftcast.session import get_shared_dir
from heftcast.sources.tables import scan_table, compute_table_fingerprint
from heftcast.sources.workspace import Workspace
from heftcast.streaming.scoring import stream_prepare_births
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_as_dicts,
    make_input_df,
    write_table,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_table_overwrites_all_rows(spark, workspace):
    workspace.replace_table("staging.numbers", spark.range(5))
    assert ids(workspace.replace_table("staging.numbers", spark.range(10, 12))) == [
        10,
        11,
    ]
    assert ids(Workspace(spark, workspace.root).read_table("staging.numbers")) == [
        10,
        11,
    ]


def test_interleaved_writes_are_visible_to_both_workspace_instances(spark, workspace):
    other_workspace = Workspace(spark, workspace.root)
    for row_count, writer in enumerate(
        [workspace, other_workspace, other_workspace, workspace]
    ):
        writer.replace_table("numbers", spark.range(row_count))
        assert workspace.get("numbers") == other_workspace.get("numbers")
    assert ids(other_workspace.read_table("numbers")) == [0, 1, 2]


def test_write_after_expiring_old_versions_becomes_latest(spark, workspace):
    other_workspace = Workspace(spark, workspace.root)
    for writer in (workspace, other_workspace, other_workspace):
        writer.replace_table("numbers", spark.range(3))
    for version_dir in other_workspace.superseded("numbers"):
        shutil.rmtree(version_dir.removeprefix("file:"))
    workspace.replace_table("numbers", spark.range(1))
    assert ids(other_workspace.read_table("numbers")) == [0]


def test_replace_table_supports_self_referencing_query(spark, workspace):
    original_df = workspace.replace_table("numbers", spark.range(3))
    assert ids(
        workspace.replace_table("numbers", original_df.union(spark.range(1)))
    ) == [0, 0, 1, 2]


def test_failed_write_preserves_previous_version(spark, workspace):
    workspace.replace_table("numbers", spark.range(2))

    def fail_after_writing(location):
        spark.range(7).write.parquet(location)
        raise OSError("lost the connection")

    with pytest.raises(OSError):
        workspace.store("numbers", fail_after_writing)
    assert ids(workspace.read_table("numbers")) == [0, 1]
    assert ids(workspace.replace_table("numbers", spark.range(1))) == [0]
    assert [Path(path).name for path in workspace.superseded("numbers")] == [
        "v000001",
        "v000002",
    ]


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    empty_df = spark.range(0).selectExpr("'x' AS part", "id")
    stored_df = workspace.replace_table("numbers", empty_df, partition_by=["part"])
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


@pytest.mark.parametrize("name", ["", "../up", "a/b", "a.b.c", "_hidden", "a b"])
def test_workspace_rejects_unsafe_table_names(workspace, name):
    with pytest.raises(ValueError):
        workspace.folder(name)


def test_missing_table_error_includes_table_name(workspace):
    with pytest.raises(LookupError, match="staging.absent"):
        workspace.read_table("staging.absent")


def test_catalog_table_tracks_latest_version_and_is_readable_as_input(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "with space"), catalog=True)
    for name in ("first", "second"):
        endpoints_df = make_input_df(
            spark, "endpoints", [{"endpoint_id": 1, "display_name": name}]
        )
        workspace.replace_table(
            "catalogued.endpoints", endpoints_df, partition_by=["display_name"]
        )
    scanned_df = scan_table(spark, "catalog:catalogued", "endpoints")
    assert [tuple(row) for row in scanned_df.collect()] == [(1, "second", None)]


def test_replace_table_rejects_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed_numbers")
    workspace = Workspace(spark, str(tmp_path), catalog=True)
    with pytest.raises(ValueError, match="external"):
        workspace.replace_table("managed_numbers", spark.range(1))
    assert spark.table("managed_numbers").count() == 3


def test_scan_table_rejects_missing_columns(spark, tmp_path):
    make_input_df(spark, "natality", []).drop("wday", "state").write.parquet(
        f"{tmp_path}/old.parquet"
    )
    with pytest.raises(ValueError, match="table old lacks the columns wday, state"):
        scan_table(spark, str(tmp_path), "natality", stored_as="old")


def test_stream_rejects_files_with_missing_columns(spark, tmp_path):
    make_input_df(spark, "natality", []).drop("month").write.parquet(
        f"{tmp_path}/natality.parquet"
    )
    with pytest.raises(ValueError, match="table natality lacks the columns month"):
        stream_prepare_births(spark, str(tmp_path))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "natality.parquet").mkdir()
    assert stream_prepare_births(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("through_catalog", [False, True])
def test_partitioned_input_supports_batch_and_streaming_reads(
    spark, awkward_dir, tmp_path, through_catalog
):
    writer = scan_table(spark, awkward_dir, "natality").write.partitionBy("year")
    if through_catalog:
        spark.sql("CREATE NAMESPACE filed")
        writer.saveAsTable("filed.natality")
    else:
        writer.parquet(f"{tmp_path}/natality.parquet")
    data_dir = "catalog:filed" if through_catalog else str(tmp_path)
    for job in (prepare_births, stream_prepare_births):
        assert_same_rows(
            collect_as_dicts(job(spark, data_dir)),
            query_duckdb(awkward_dir, PREPARED_BIRTHS),
        )
    assert compute_table_fingerprint(spark, data_dir, "natality")


def test_table_fingerprint_changes_only_when_files_change(spark, tmp_path):
    data_dir = tmp_path / "with space"

    def get_fingerprint():
        return compute_table_fingerprint(spark, str(data_dir), "natality")

    write_table(data_dir, "natality", [{"row_id": 1}])
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    write_table(data_dir, "natality", [{"row_id": 2}])
    assert get_fingerprint() != initial_fingerprint


def test_temporary_workspaces_use_configured_shared_dir(spark):
    first = Workspace.open(spark, None)
    second = Workspace.open(spark, None)
    assert first.root != second.root
    assert spark.conf.get("spark.checkpoint.dir") in first.root


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
