"""Profiling reports that check data quality, split balance and feature drift before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heftcast.features import CURRENT, TRAIN
from heftcast.functions.times import DAY
from heftcast.operators import births, forms, profiling
from heftcast.plans.preparation import read_valid_births
from heftcast.sources.tables import scan_table


def split_plurality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the birth count and mean weight per split and plurality."""
    prepared_df = births.build_training_table(read_valid_births(spark, data_dir))
    return profiling.summarize_weights(prepared_df, "data_split", "plurality_category")


def extract_rejection_report(
    spark: SparkSession, data_dir: str, *, after_year: int = CURRENT.after_year
) -> DataFrame:
    """Count, per year, the source rows that pass extraction and those rejected by each rule.

    A row is counted under every validation rule it fails, and a null value counts as a failure.
    """
    return profiling.count_rejections_by_year(
        scan_table(spark, data_dir, "natality"), after_year
    )


def split_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close the split is to 80/10/10, and how skewed or null keys distort it.

    Births with the same key always share a split, and all births with a null month go to TEST.
    """
    return profiling.compute_split_balance(read_valid_births(spark, data_dir))


def feature_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature value's frequency and mean birth weight per split."""
    return profiling.compute_feature_distribution(
        births.with_split(read_valid_births(spark, data_dir))
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the app's risk factors against actual birth weight bands.

    Returns one row per observed combination of smoking, drinking, premature and multiple birth.
    """
    return profiling.count_bands_by_risk(read_valid_births(spark, data_dir))


def request_feature_drift(
    spark: SparkSession, data_dir: str, *, period: int = DAY
) -> DataFrame:
    """Measure feature drift between form requests and the TRAIN split.

    Returns one row per endpoint, window (daily by default) and feature. `distance` is the total
    variation distance, from 0 for identical distributions to 1 for disjoint ones. Only requests
    that pass their own app's form validation are included.
    """
    validated_df = forms.validate_requests(scan_table(spark, data_dir, "form_requests"))
    train_df = read_valid_births(spark, data_dir).filter(births.data_split() == TRAIN)
    return profiling.compute_feature_drift(
        validated_df.filter("is_valid"), train_df, period
    )
