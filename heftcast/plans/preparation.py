"""Jobs that build the training table from raw birth records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heftcast.features import CURRENT, LABEL, LEGACY, ServiceGeneration
from heftcast.functions.fingerprint import farm_fingerprint
from heftcast.operators import births
from heftcast.operators.sampling import sample_up_to
from heftcast.session import create_local_df
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace

STAGING = "staging"
EXTRACTED = f"{STAGING}.extracted"
PREPARED = f"{STAGING}.prepared"
EXTRACTED_LEGACY = f"{STAGING}.extracted_legacy"
PREPARED_LEGACY = f"{STAGING}.prepared_legacy"


def read_valid_births(
    spark: SparkSession,
    data_dir: str,
    after_year: int = CURRENT.after_year,
    source: str = "natality",
) -> DataFrame:
    """Read valid births directly from the source table."""
    return births.extract_usable_births(
        scan_table(spark, data_dir, "natality", stored_as=source), after_year
    )


def training_rows(
    extracted_df: DataFrame,
    generation: ServiceGeneration,
    cap: int | None,
    split_hash: str,
) -> DataFrame:
    """Build the training table from extracted births, sampling at most `cap` rows if it is set."""
    sampled_df = extracted_df if cap is None else sample_up_to(extracted_df, cap)
    return births.build_training_table(sampled_df, generation, split_hash)


def extract_births(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    source: str = "natality",
    target: str = EXTRACTED,
    after_year: int = CURRENT.after_year,
) -> DataFrame:
    """Overwrite the staging table of valid births.

    A birth is valid if it is later than `after_year`, has at least 20 gestation weeks, and has a
    positive, finite weight, mother's age and plurality. The source must have all required columns.
    The target namespace is created if it does not exist, and the written table's name and path are
    logged and recorded in `Workspace.written`. Returns the table as read back from storage.
    """
    valid_df = read_valid_births(spark, data_dir, after_year, source)
    return Workspace.open(spark, output).replace_table(target, valid_df)


def prepare_births(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    source: str = "natality",
    target: str = PREPARED,
    after_year: int = CURRENT.after_year,
    cap: int | None = None,
    split_hash: str = "md5",
) -> DataFrame:
    """Extract the births, then overwrite the training table: label, features and 80/10/10 split.

    Writes one row per birth, partitioned by split so that trainers read only the partitions they
    need. A birth's split depends only on its own date and location columns.
    """
    workspace = Workspace.open(spark, output)
    extracted_df = extract_births(
        spark, data_dir, workspace, source=source, after_year=after_year
    )
    prepared_df = training_rows(extracted_df, CURRENT, cap, split_hash)
    return workspace.replace_table(
        target, prepared_df, partition_by=[CURRENT.split_column]
    )


def prepare_births_legacy(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    source: str = "natality",
    target: str = PREPARED_LEGACY,
    after_year: int = LEGACY.after_year,
    cap: int | None = None,
    split_hash: str = "md5",
) -> DataFrame:
    """Overwrite the legacy training table, using its year cutoff, column names and categories.

    Pluralities above five have no legacy category, so they become null.
    """
    workspace = Workspace.open(spark, output)
    extracted_df = extract_births(
        spark,
        data_dir,
        workspace,
        source=source,
        target=EXTRACTED_LEGACY,
        after_year=after_year,
    )
    prepared_df = training_rows(extracted_df, LEGACY, cap, split_hash)
    return workspace.replace_table(
        target, prepared_df, partition_by=[LEGACY.split_column]
    )


def audit_tables(
    workspace: Workspace, namespace: str, tables: Sequence[str]
) -> DataFrame:
    """Report whether each of the given tables exists in the namespace, and its row count."""
    audit_rows = []
    for table in tables:
        qualified_name = f"{namespace}.{table}"
        exists = workspace.find(qualified_name) is not None
        audit_rows.append(
            (
                table,
                exists,
                workspace.read_table(qualified_name).count() if exists else None,
            )
        )
    return create_local_df(
        workspace.spark,
        audit_rows,
        "table_name string, table_exists boolean, row_count bigint",
    )


def audit_staging_tables(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    tables: Sequence[str] = ("extracted", "prepared", "prepared_legacy"),
    prepare_first: bool = True,
) -> DataFrame:
    """Optionally prepare the births, then report which staging tables exist and their row counts.

    A missing table is reported with a null count instead of raising an error.
    """
    workspace = Workspace.open(spark, output)
    if prepare_first:
        prepare_births(spark, data_dir, workspace)
    return audit_tables(workspace, STAGING, tables)


def cap_births(spark: SparkSession, data_dir: str, *, cap: int = 100_000) -> DataFrame:
    """Take an unbiased sample of at most `cap` births, deterministic across runs and engines.

    Sampling happens after filtering and does not affect split assignment. A smaller cap returns a
    subset of a larger cap's sample.
    """
    valid_df = read_valid_births(spark, data_dir).select(
        "row_id", LABEL, *births.SPLIT_KEY_COLUMNS
    )
    return births.with_split(sample_up_to(valid_df, cap)).select(
        "row_id", "year", LABEL, "data_split"
    )


def split_births_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits by FarmHash fingerprint, matching the holdout sets of a SQL warehouse.

    Returns one row per birth, with its split key, so that a migration can be reconciled key by key.
    """
    return (
        read_valid_births(spark, data_dir)
        .select("row_id", births.split_key().alias("split_key"))
        .withColumn("fingerprint", farm_fingerprint(col("split_key")))
        .withColumn("data_split", births.assign_split(col("fingerprint")))
    )


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with a `custom_splits` column that relabels VALIDATE as EVAL."""
    return births.training_view(
        births.build_training_table(read_valid_births(spark, data_dir))
    )
