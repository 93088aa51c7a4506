"""Profiling reports on the births and their data splits. Each uses map-side aggregation first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from heftcast.features import FEATURES, LABEL, SUBSTANCE_USE_FEATURES
from heftcast.functions.categories import fill_unknown
from heftcast.functions.hashing import md5_draw
from heftcast.functions.risks import risk_flags
from heftcast.functions.times import window_start
from heftcast.functions.weights import band_counts
from heftcast.operators.births import (
    assign_split,
    extraction_rules,
    is_usable,
    split_key,
)
from heftcast.operators.joins import lookup_join
from heftcast.session import materialize


def summarize_weights(births_df: DataFrame, *by: str) -> DataFrame:
    """Compute the birth count and mean weight per group."""
    return births_df.groupBy(*by).agg(*_count_and_mean_aggs())


def count_rejections_by_year(source_df: DataFrame, after_year: int) -> DataFrame:
    """Count the source rows per year that pass all extraction rules and that fail each rule."""
    row_count = count("*")
    return source_df.groupBy("year").agg(
        row_count.alias("source_rows"),
        count_if(is_usable(after_year)).alias("kept_rows"),
        *(
            (row_count - count_if(condition)).alias(f"bad_{rule}")
            for rule, condition in extraction_rules(after_year).items()
        ),
    )


def compute_split_balance(births_df: DataFrame) -> DataFrame:
    """Compute each split's share of the extracted births and its split key statistics."""
    key, birth_count = col("key"), col("count")
    split_stats_df = (
        births_df.groupBy(split_key().alias("key"))
        .count()
        .groupBy(assign_split(md5_draw(key)).alias("data_split"))
        .agg(
            F.sum(birth_count).alias("births"),
            count(key).alias("distinct_keys"),
            F.max(when(key.isNotNull(), birth_count).otherwise(0)).alias(
                "largest_key_births"
            ),
            F.sum(when(key.isNull(), birth_count).otherwise(0)).alias("keyless_births"),
        )
    )
    # collect_list is safe here: there are at most three rows, one per split.
    summary_df = split_stats_df.agg(
        collect_list(struct("*")).alias("splits"), F.sum("births").alias("total")
    )
    return summary_df.select(inline("splits"), "total").select(
        "data_split",
        "births",
        (col("births") / col("total")).alias("share"),
        "distinct_keys",
        "largest_key_births",
        "keyless_births",
    )


def compute_feature_distribution(births_df: DataFrame) -> DataFrame:
    """Compute the frequency and mean weight of each feature value per `data_split`."""
    # Pre-aggregate by feature combination, since the unpivot multiplies the row count by six.
    combinations_df = births_df.groupBy("data_split", *FEATURES).agg(
        count("*").alias("births"), F.sum(LABEL).alias("pounds")
    )
    string_features = {feature: col(feature).cast("string") for feature in FEATURES}
    string_features |= {
        feature: fill_unknown(string_features[feature])
        for feature in SUBSTANCE_USE_FEATURES
    }
    value_stats_df = (
        combinations_df.withColumns(string_features)
        .unpivot(["data_split", "births", "pounds"], list(FEATURES), "feature", "value")
        .groupBy("data_split", "feature", "value")
        .agg(F.sum("births").alias("births"), F.sum("pounds").alias("pounds"))
    )
    split_total = F.sum("births").over(Window.partitionBy("data_split", "feature"))
    return value_stats_df.withColumns(
        {
            "share": col("births") / split_total,
            "mean_weight": col("pounds") / col("births"),
        }
    ).drop("pounds")


def compute_feature_drift(
    requests_df: DataFrame, births_df: DataFrame, period: int
) -> DataFrame:
    """Measure drift of deduplicated requests from the births per endpoint name, window and feature.

    `distance` is the total variation distance between the two distributions, or null if there are
    no births. `unseen_requests` counts requests whose value does not occur in the births.
    """
    group_cols = ["endpoint_name", "window_start"]
    baseline_df = materialize(_value_counts(births_df, [], "births"))
    total_births = (
        baseline_df.filter(col("feature") == FEATURES[0])
        .agg(F.sum("births"))
        .first()[0]
    )
    windowed_df = requests_df.withColumn("window_start", window_start("ts", period))
    deduplicated_df = windowed_df.select(
        "request_id", *group_cols, *FEATURES
    ).distinct()
    counts_df = lookup_join(
        _value_counts(deduplicated_df, group_cols, "requests"),
        baseline_df,
        ["feature", "value"],
    )

    request_count = col("requests")
    request_share = request_count / F.sum(request_count).over(
        Window.partitionBy(*group_cols, "feature")
    )
    # Both distributions sum to 1, so the positive differences sum to half the L1 distance.
    positive_diff = greatest(
        request_share - zeroifnull("births") / total_births, lit(0.0)
    )
    return (
        counts_df.withColumn(
            "surplus", positive_diff if total_births else lit(None).cast("double")
        )
        .groupBy(*group_cols, "feature")
        .agg(
            F.sum(request_count).alias("requests"),
            F.sum(when(isnull("births"), request_count).otherwise(0)).alias(
                "unseen_requests"
            ),
            F.sum("surplus").alias("distance"),
        )
    )


def count_bands_by_risk(births_df: DataFrame) -> DataFrame:
    """Count births per actual weight band for each combination of risk factors."""
    return (
        births_df.groupBy(*(flag.alias(risk) for risk, flag in risk_flags().items()))
        .agg(*_count_and_mean_aggs(), *band_counts(col(LABEL), "births"))
        .withColumn("low_share", col("low_births") / col("births"))
    )


def _value_counts(df: DataFrame, by: list[str], count_col: str) -> DataFrame:
    numeric_df = df.select(*by, *(col(feature).cast("long") for feature in FEATURES))
    unpivoted_df = numeric_df.unpivot(by, list(FEATURES), "feature", "value")
    return unpivoted_df.groupBy(*by, "feature", "value").agg(
        count("*").alias(count_col)
    )


def _count_and_mean_aggs() -> list[Column]:
    return [count("*").alias("births"), avg(LABEL).alias("mean_weight")]
