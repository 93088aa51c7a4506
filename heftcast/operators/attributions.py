"""Reports on per-feature contributions, whether they were logged or computed here.

An *explained* table has one row per instance, with the model's `baseline_output` and
`prediction` and the struct `attributions`, which has a field for each feature. Some reports also
take the struct `inputs` with each feature's value as text.

An instance's six contributions stay in one row until the end. Ranking them and adding them up is
array work within that row, and needs neither a window nor a shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from heftcast.features import FEATURES
from heftcast.functions.categories import fill_unknown, map_codes_to_labels
from heftcast.functions.numbers import comparable, finite
from heftcast.operators.instances import parse_instances

# Labels used in the report.
BASELINE_ROW = "Baseline_Score"
FINAL_ROW = "Final_Prediction"
VALUE_PLACEHOLDER = "--"
NEGATIVE = "Negative Contribution"
POSITIVE = "Positive Contribution"
FEATURE_SECTION = "feature"
SUMMARY_SECTION = "summary"

# Half a unit in the last decimal place that the app displays.
ADDITIVITY_TOLERANCE = 0.005


def build_feature_struct(columns: Mapping[str, Column]) -> Column:
    """Build a struct with one field per feature."""
    return struct(*(column.alias(name) for name, column in columns.items()))


def baseline_value(baseline: Mapping[str, int]) -> Column:
    """Look up the `baseline_value` for each row's `feature`."""
    return (
        map_codes_to_labels(col("feature"), baseline)
        .cast("long")
        .alias("baseline_value")
    )


def format_for_display(explained_forms: DataFrame) -> DataFrame:
    """Add the feature values as `inputs`, and round the outputs so equal contributions tie."""
    inputs = {name: fill_unknown(col(name).cast("string")) for name in FEATURES}
    rounded = dict(zip(FEATURES, map(comparable, _contribution_columns()), strict=True))
    return explained_forms.withColumns(
        {
            "inputs": build_feature_struct(inputs),
            "baseline_output": comparable(col("baseline_output")),
            "prediction": comparable(col("prediction")),
            "attributions": build_feature_struct(rounded),
        }
    )


def normalize_logged_explanations(explanations: DataFrame) -> DataFrame:
    """Convert logged explanations to an explained table, replacing non-finite values with null."""
    attributions = col("feature_attributions")
    return explanations.select(
        "call_id",
        "ts",
        finite(col("baseline_output_value")).alias("baseline_output"),
        finite(col("instance_output_value")).alias("prediction"),
        build_feature_struct(
            {name: finite(attributions[name]) for name in FEATURES}
        ).alias("attributions"),
    )


def deduplicate_explanations(explained: DataFrame) -> DataFrame:
    """Deduplicate by `call_id`. The result is partitioned by that key, ready to join with calls."""
    # Flatten the struct to doubles so Spark uses a hash aggregate instead of a sort aggregate.
    flattened_df = explained.select(
        "call_id", "baseline_output", "prediction", "attributions.*"
    )
    return (
        flattened_df.dropDuplicates(["call_id"])
        .withColumn("attributions", struct(*FEATURES))
        .drop(*FEATURES)
    )


def with_inputs(calls: DataFrame) -> DataFrame:
    """Replace `instance` with `inputs`, the strings whose keys exactly match the feature names."""
    return (
        parse_instances(calls, other_keys="ignore")
        .withColumn("inputs", struct(*FEATURES))
        .drop("instance", "parsed", *FEATURES)
    )


def join_call_column(
    explained: DataFrame, calls: DataFrame, column: str, how: str
) -> DataFrame:
    """Join one column from `calls` onto the explanations by `call_id`."""
    # Most calls have no explanation, so filter them out with a semi join before deduplicating.
    matched_calls = calls.select("call_id", column).join(
        explained, "call_id", "left_semi"
    )
    return explained.join(matched_calls.distinct(), "call_id", how)


def attributed_total() -> Column:
    """Sum the baseline and all six contributions. The result is null if any of them is null."""
    return reduce(operator.add, _contribution_columns(), col("baseline_output"))


def split_by_completeness(explained: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into complete and incomplete explanations, listing missing fields in `reasons`."""
    required = dict(zip(FEATURES, _contribution_columns(), strict=True))
    required = {"baseline_output": col("baseline_output")} | required
    reasons = concat_ws(
        ",", *(when(value.isNull(), name) for name, value in required.items())
    )
    is_incomplete = attributed_total().isNull()
    return explained.filter(~is_incomplete), explained.filter(is_incomplete).withColumn(
        "reasons", reasons
    )


def explode_attributions(
    explained: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode to one row per instance and `feature`, with `contribution` and any input `value`."""
    has_inputs = "inputs" in explained.columns
    return explained.select(
        *keep_columns, inline(array(*_build_feature_entries(has_inputs)))
    )


def attribution_report(explained: DataFrame, key: str) -> DataFrame:
    """Build eight rows per instance: the baseline, the ranked features and the prediction."""

    def build_summary_entry(label: str, column_name: str) -> Column:
        return _build_entry(label, lit(VALUE_PLACEHOLDER), col(column_name))

    entries = concat(
        array(build_summary_entry(BASELINE_ROW, "baseline_output")),
        _sort_by_contribution(_build_feature_entries(with_values=True)),
        array(build_summary_entry(FINAL_ROW, "prediction")),
    )
    exploded_df = explained.select(key, posexplode(entries).alias("position", "line"))
    return exploded_df.select(key, "position", "line.*")


def tag_contributions(report: DataFrame) -> DataFrame:
    """Add the `direction` and `section` columns that charts use to colour and group report rows."""
    is_summary = col("feature").isin(BASELINE_ROW, FINAL_ROW)
    return report.withColumns(
        {
            "direction": when(col("contribution") < 0, NEGATIVE).otherwise(POSITIVE),
            "section": when(is_summary, SUMMARY_SECTION).otherwise(FEATURE_SECTION),
        }
    )


def filter_report_section(report: DataFrame, section: str) -> DataFrame:
    """Filter a tagged report to its `feature` rows or its `summary` rows."""
    if section not in (FEATURE_SECTION, SUMMARY_SECTION):
        raise ValueError(
            f"section must be {FEATURE_SECTION} or {SUMMARY_SECTION}, not {section!r}"
        )
    return report.filter(col("section") == section)


def attribution_waterfall(explained: DataFrame, key: str) -> DataFrame:
    """Build waterfall chart bars from 0: the baseline, the ranked features, then their total."""
    baseline = _build_entry(BASELINE_ROW, None, col("baseline_output"))
    steps = array_prepend(
        _sort_by_contribution(_build_feature_entries(with_values=False)), baseline
    )
    num_steps = 1 + len(FEATURES)
    contributions = col("steps.contribution")
    levels = col("levels")
    position = col("position")
    running_totals = accumulate(
        (contributions[index] for index in range(num_steps)), initial=lit(0.0)
    )
    labels = array_append("steps.feature", lit(FINAL_ROW))
    is_step = position < num_steps
    total = levels[num_steps]
    return (
        explained.select(key, steps.alias("steps"))
        .withColumn("levels", array(*running_totals))
        .select("*", posexplode(labels).alias("position", "feature"))
        .select(
            key,
            position,
            "feature",
            when(is_step, "relative").otherwise("total").alias("measure"),
            when(is_step, contributions[position])
            .otherwise(total)
            .alias("contribution"),
            when(is_step, levels[position]).otherwise(0.0).alias("start_value"),
            when(is_step, levels[position + 1]).otherwise(total).alias("end_value"),
        )
    )


def rank_attributions(explained: DataFrame, key: str) -> DataFrame:
    """Rank the non-null contributions within each instance, both descending and ascending."""
    names = [lit(name) for name in FEATURES]
    rankings = {
        "rank_desc": _sort_by_contribution(names),
        "rank_asc": _sort_by_contribution(names, ascending=True),
    }
    return (
        explode_attributions(explained.withColumns(rankings), [key, *rankings])
        .filter(isnotnull("contribution"))
        .select(
            key,
            "feature",
            "contribution",
            *(
                array_position(rank, col("feature")).cast("int").alias(rank)
                for rank in rankings
            ),
        )
    )


def check_additivity(explained: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Check that baseline and contributions sum to the prediction: ok, mismatch or incomplete."""
    gap = col("gap")
    status = (
        when(gap.isNull(), "incomplete")
        .when(F.abs(gap) <= tolerance, "ok")
        .otherwise("mismatch")
    )
    return (
        explained.withColumn("total", attributed_total())
        .select(key, "total", comparable(col("total") - col("prediction")).alias("gap"))
        .withColumn("status", status)
    )


def feature_importance(explained: DataFrame, group_column: str) -> DataFrame:
    """Rank the features within each group by mean absolute contribution, ignoring nulls."""
    contribution = col("contribution")
    rank_window = Window.partitionBy(group_column).orderBy(
        desc("mean_abs_contribution"),
        array_position(lit(list(FEATURES)), col("feature")),
    )
    return (
        explode_attributions(explained, [group_column])
        .filter(contribution.isNotNull())
        .groupBy(group_column, "feature")
        .agg(
            count("*").alias("calls"),
            count_if(contribution < 0).alias("negative_calls"),
            avg(contribution).alias("mean_contribution"),
            comparable(avg(F.abs(contribution))).alias("mean_abs_contribution"),
        )
        .withColumn("importance_rank", row_number().over(rank_window))
    )


def contribution_by_value(explained: DataFrame) -> DataFrame:
    """Compute the call count and mean, min and max contribution per feature and input value."""
    return (
        explode_attributions(explained, [])
        .filter(isnotnull("contribution"))
        .groupBy("feature", "value")
        .agg(
            count("*").alias("calls"),
            avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def mean_contributions(explained: DataFrame, weight_column: str) -> DataFrame:
    """Compute the weighted mean of each feature's signed and absolute contributions."""
    weighted_contribution = col(weight_column) * col("contribution")
    return (
        explode_attributions(explained, [weight_column])
        .groupBy("feature")
        .agg(
            (F.sum(weighted_contribution) / F.sum(weight_column)).alias(
                "mean_contribution"
            ),
            (F.sum(F.abs(weighted_contribution)) / F.sum(weight_column)).alias(
                "mean_abs_contribution"
            ),
        )
    )


def _contribution_columns() -> list[Column]:
    return [col(f"attributions.{name}") for name in FEATURES]


def _build_entry(feature: str, value: Column | None, contribution: Column) -> Column:
    value_fields = [] if value is None else [value.alias("value")]
    return struct(
        lit(feature).alias("feature"), *value_fields, contribution.alias("contribution")
    )


def _build_feature_entries(with_values: bool) -> list[Column]:
    return [
        _build_entry(name, col(f"inputs.{name}") if with_values else None, contribution)
        for name, contribution in zip(FEATURES, _contribution_columns(), strict=True)
    ]


def _sort_by_contribution(
    items: Sequence[Column], *, ascending: bool = False
) -> Column:
    """Sort one item per feature by signed contribution, nulls last. Ties keep feature order."""
    keyed_items = [
        struct(
            coalesce(contribution if ascending else -contribution, lit(math.inf)).alias(
                "by"
            ),
            lit(index).alias("index"),
            item.alias("item"),
        )
        for index, (item, contribution) in enumerate(
            zip(items, _contribution_columns(), strict=True)
        )
    ]
    return sort_array(array(*keyed_items))["item"]
