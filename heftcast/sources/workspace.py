"""Versioned storage for named tables and models on any file system that Spark can write to.

The name `staging.prepared` maps to the directories `<root>/staging/prepared/v000001`, `v000002`
and so on. Each write creates a new version directory and finishes by writing a commit marker;
readers use the latest committed version. As a result, a failed job leaves the previous version
intact, a job can overwrite a table it reads from, and nothing is ever deleted. Streaming tables
keep their data files in a single `rows` directory, whose path is recorded in the commit marker.

Concurrent writes to the same name are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from heftcast.session import create_empty_df, get_shared_dir
from heftcast.sources.files import FileSystem

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_finished.json"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_VERSION_DIR_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class CommittedWrite:
    """A committed version of a table or model: its name, location and metadata (`notes`)."""

    name: str
    location: str
    notes: Mapping[str, Any]


def build_table_metadata(
    schema: StructType, file_format: str = "parquet"
) -> dict[str, Any]:
    """Build the commit metadata required to read a write back as a table."""
    return {"schema": schema.jsonValue(), "file_format": file_format}


def build_changelog_schema(schema: StructType) -> StructType:
    """Make a table schema nullable and add the changelog's batch ID and tombstone columns."""
    return schema.toNullable().add("batch_id", "long").add("withdrawn", "boolean")


def changelog_to_snapshot(changelog_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, excluding keys whose latest record is a tombstone."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(desc("batch_id")))
    latest_df = changelog_df.withColumn("_recency", row_num).filter(
        "_recency = 1 AND NOT withdrawn"
    )
    return latest_df.drop("_recency", "batch_id", "withdrawn")


class Workspace:
    """Versioned store for job outputs.

    Args:
        root: Root directory. Namespace and table directories are created on demand.
        catalog: Whether to also register each table by name in the session catalog.

    Attributes:
        written: The latest commit made through this instance for each name.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, catalog: bool = False
    ) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.catalog = catalog
        self.written: dict[str, CommittedWrite] = {}
        self._numbers_used: dict[str, int] = {}
        self._awaiting_view: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, output: Output) -> Workspace:
        """Resolve `output` to a workspace, defaulting to a new one under the shared directory."""
        if isinstance(output, Workspace):
            return output
        return cls(
            spark, output or f"{get_shared_dir(spark)}/workspace-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> str:
        """Return the base directory for a name of the form `table` or `namespace.table`."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a name of the form table or namespace.table"
            )
        return f"{self.root}/{name.replace('.', '/')}"

    def find(self, name: str) -> CommittedWrite | None:
        """Return the latest commit for `name`, or None if there is none."""
        for version in range(self._last_number(name), 0, -1):
            location = self._version_folder(name, version)
            marker_path = f"{location}/{_COMMIT_MARKER}"
            if self.files.exists(marker_path):
                return CommittedWrite(
                    name, location, json.loads(self.files.read_text(marker_path))
                )
        return None

    def get(self, name: str) -> CommittedWrite:
        """Return the latest commit for `name`, raising `LookupError` if there is none."""
        commit = self.find(name)
        if commit is None:
            raise LookupError(f"nothing is stored as {name} in {self.root}")
        return commit

    def store(
        self,
        name: str,
        write_fn: Callable[[str], dict[str, Any] | None] | None,
        **metadata: Any,
    ) -> CommittedWrite:
        """Write and commit a new version of `name`.

        Args:
            write_fn: Writes data to the version directory and may return additional metadata.
                If None, only the metadata is committed.
        """
        version = self._last_number(name) + 1
        location = self._version_folder(name, version)
        if write_fn:
            metadata |= write_fn(location) or {}
        self.files.write_text(f"{location}/{_COMMIT_MARKER}", json.dumps(metadata))
        logger.info("stored %s at %s", name, location)
        self._numbers_used[name] = version
        self.written[name] = CommittedWrite(name, location, metadata)
        return self.written[name]

    def replace_table(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new version, read back from storage."""
        writer = rows.write.format(file_format).partitionBy(*partition_by)
        commit = self.store(
            name,
            writer.save,
            **build_table_metadata(rows.schema, file_format),
            **metadata,
        )
        if self.catalog:
            self._register(commit, partition_by)
        return self._load(commit)

    def growing_table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> str:
        """Declare a streaming table and return the directory to append its Parquet files to.

        Args:
            keys: Primary key columns. If given, the files form a changelog, which is resolved on
                read with `changelog_to_snapshot`.
        """
        data_dir = f"{self.folder(name)}/rows"
        self.store(
            name, None, **build_table_metadata(schema), rows=data_dir, keys=list(keys)
        )
        if self.catalog:
            self._awaiting_view.add(name)
        return data_dir

    def register_growing_tables(self) -> None:
        """Create a view for each pending streaming table that has files, if `catalog` is set."""
        for name in sorted(self._awaiting_view):
            if self.read_table(name).inputFiles():
                self._register_view(self.written[name])
                self._awaiting_view.remove(name)

    def read_table(self, name: str) -> DataFrame:
        """Read the table's current snapshot using the schema it was written with."""
        return self._load(self.get(name))

    def save_model(
        self, name: str, model: PipelineModel, **metadata: Any
    ) -> CommittedWrite:
        """Save a fitted pipeline model, including all its stages."""
        return self.store(name, model.save, **metadata)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest model saved under `name`."""
        return PipelineModel.load(self.get(name).location)

    def superseded(self, table: str) -> list[str]:
        """List version directories older than the latest commit, for a retention job to delete."""
        paths = [
            self._version_folder(table, n) for n in sorted(self._version_numbers(table))
        ]
        return paths[: paths.index(self.get(table).location)]

    def _last_number(self, name: str) -> int:
        """Return the highest version, probing from the last one written here to avoid a listing."""
        version = self._numbers_used.get(name)
        if version is None or not self.files.exists(
            self._version_folder(name, version)
        ):
            return max(self._version_numbers(name), default=0)
        while self.files.exists(self._version_folder(name, version + 1)):
            version += 1
        return version

    def _version_numbers(self, name: str) -> list[int]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, self.files.children(self.folder(name))
        )
        return [int(match[1]) for match in matches if match]

    def _version_folder(self, name: str, version: int) -> str:
        return f"{self.folder(name)}/v{version:06d}"

    def _load(self, commit: CommittedWrite) -> DataFrame:
        schema = StructType.fromJson(commit.notes["schema"])
        data_dir = commit.notes.get("rows", commit.location)
        keys = commit.notes.get("keys")
        if not self.files.exists(data_dir):
            return create_empty_df(self.spark, schema)
        file_schema = build_changelog_schema(schema) if keys else schema
        df = self.spark.read.load(data_dir, commit.notes["file_format"], file_schema)
        return (changelog_to_snapshot(df, keys) if keys else df).select(*schema.names)

    def _create_namespace(self, name: str) -> None:
        namespace, _, _ = name.rpartition(".")
        if namespace:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")

    def _register_view(self, commit: CommittedWrite) -> None:
        name, metadata = commit.name, commit.notes
        source = f"parquet.`{metadata['rows'].replace('`', '``')}`"
        if metadata["keys"]:
            window_spec = (
                f"PARTITION BY {', '.join(metadata['keys'])} ORDER BY batch_id DESC"
            )
            source = f"(SELECT *, row_number() OVER ({window_spec}) AS recency FROM {source})"
            source += " WHERE recency = 1 AND NOT withdrawn"
        columns = ", ".join(StructType.fromJson(metadata["schema"]).names)
        self._create_namespace(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {source}"
        )

    def _register(self, commit: CommittedWrite, partition_by: Sequence[str]) -> None:
        """Create or recreate the external catalog table at the commit's location."""
        name, catalog = commit.name, self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could delete data"
            )
        self._create_namespace(name)
        columns_ddl = StructType.fromJson(commit.notes["schema"]).toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING {commit.notes['file_format']} "
            f"{partition_clause} LOCATION :location",
            args={"location": commit.location},
        )
        if partition_by:
            catalog.recoverPartitions(name)


Output = Workspace | str | None
