"""Jobs that validate and encode prediction requests and decode model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from heftcast.features import CURRENT, ServiceGeneration
from heftcast.operators import births, forms, instances, responses
from heftcast.plans.preparation import read_valid_births
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace


def quarantine_invalid_forms(
    workspace: Workspace,
    requests_df: DataFrame,
    job_name: str,
    generation: ServiceGeneration = CURRENT,
) -> DataFrame:
    """Return the valid requests and write the invalid ones to `quarantine.<job_name>`."""
    valid_df, invalid_df = forms.split_by_validity(requests_df, generation)
    workspace.replace_table(f"quarantine.{job_name}", invalid_df)
    return valid_df


def validate_form_requests(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Validate each request against its app's limits and quarantine invalid ones, with reasons.

    Writes `serving.accepted_forms` and `quarantine.forms`, and returns the validation results for
    both.
    """
    workspace = Workspace.open(spark, output)
    validated_df = forms.validate_requests(scan_table(spark, data_dir, "form_requests"))
    is_valid = col("is_valid")
    valid_df = workspace.replace_table(
        "serving.accepted_forms", validated_df.filter(is_valid)
    )
    invalid_df = workspace.replace_table(
        "quarantine.forms", validated_df.filter(~is_valid)
    )
    return valid_df.unionByName(invalid_df).select(
        "request_id", "limits", "is_valid", "reasons"
    )


def encode_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode form inputs as prediction instances whose values match the training table's format.

    Returns one row per submitted form, with six string features and their JSON `instance`. Inputs
    are not validated against the form's limits.
    """
    return forms.encode_requests(scan_table(spark, data_dir, "form_requests"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's inputs as the labels its app displays next to the prediction."""
    return forms.display_labels(scan_table(spark, data_dir, "form_requests"))


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's risk factors, using the app's order and wording.

    Returns one row per distinct request and risk factor. Requests with no risk factors are omitted.
    """
    return forms.explode_risk_factors(scan_table(spark, data_dir, "form_requests"))


def encode_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the clients' JSON instances and normalize them into one set of typed features.

    Returns one row per logged call. Unparseable values become null, or `Unknown` for cigarette and
    alcohol use.
    """
    return instances.normalize_instances(scan_table(spark, data_dir, "predict_calls"))


def instance_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categorical values sent by clients that are missing from the training vocabulary.

    A model silently treats `single(1)` as an unseen category rather than as `Single(1)`, and still
    returns a prediction. Returns one row per feature and distinct value in the logged calls.
    """
    calls_df = scan_table(spark, data_dir, "predict_calls")
    return instances.find_vocabulary_gaps(
        calls_df, births.build_training_table(read_valid_births(spark, data_dir))
    )


def decode_responses(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Extract the numeric prediction from every logged response.

    The output table is partitioned by `failed` and keeps the raw text of failed responses.
    """
    decoded_df = responses.decode_responses(
        scan_table(spark, data_dir, "predict_calls")
    )
    failed_response = when(col("failed"), col("response")).alias("response")
    written_df = Workspace.open(spark, output).replace_table(
        "serving.decoded_responses",
        decoded_df.select("call_id", "prediction", "failed", failed_response),
        partition_by=["failed"],
    )
    return written_df.drop("response")
