"""Tests for query plan scalability and for code paths that only large tables trigger."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from heftcast.features import FEATURES
from heftcast.models.stored import MAX_INLINED_UNITS, StoredModel
from heftcast.operators import forms, instances, joins
from heftcast.operators.shapley import sampled_shapley
from heftcast.plans import (
    evaluation,
    explanation,
    monitoring,
    preparation,
    release,
    requests,
    scoring,
)
from heftcast.plans.explanation import FORM_BASELINE
from heftcast.sources.tables import scan_table
from heftcast.streaming.scoring import stream_score_across_releases
from tests.support import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_physical_plan(df)))


def test_extraction_pushes_down_filters_and_prunes_columns(spark, sample_dir, capsys):
    preparation.read_valid_births(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    for pushed_filter in (
        "GreaterThan(year,2000)",
        "GreaterThan(gestation_weeks,19)",
        "LessThan(weight_",
    ):
        assert pushed_filter in plan
    assert "apgar_5min" not in plan


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (preparation.training_view, 0),
        (preparation.split_births_fingerprint, 0),
        (requests.encode_instances, 0),
        (evaluation.band_predictions, 0),
        (evaluation.band_confusion, 1),
        (evaluation.regression_metrics, 1),
        (explanation.rank_attributions, 1),
        (explanation.attribution_waterfall, 1),
        (explanation.sampled_shapley, 1),
        (monitoring.revision_health, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, sample_dir, job, expected):
    assert count_shuffles(job(spark, sample_dir)) == expected


def test_expensive_expressions_are_evaluated_once_per_row(spark, sample_dir):
    assert (
        get_physical_plan(requests.encode_instances(spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )
    plan = get_physical_plan(preparation.split_births_fingerprint(spark, sample_dir))
    assert plan.count("_fingerprint_batch(") == 1


def test_form_scoring_has_no_shuffle_python_udf_or_join(spark, sample_dir):
    valid_df, _ = forms.split_by_validity(
        scan_table(spark, sample_dir, "form_requests")
    )
    scored_df = scoring.load_latest_model(spark, sample_dir).transform(
        valid_df.select(*FEATURES)
    )
    assert not re.search("Exchange|Python|Join", get_physical_plan(scored_df))


def test_codegen_methods_fit_jit_size_limit(spark, sample_dir):
    weights_df = scan_table(spark, sample_dir, "model_weights").limit(MAX_INLINED_UNITS)
    largest_model = StoredModel.load(
        weights_df.withColumn("model_id", lit("largest")), "largest"
    )
    assert largest_model.formula
    valid_df, _ = forms.split_by_validity(
        scan_table(spark, sample_dir, "form_requests")
    )
    instances_df = instances.validate_instances(
        scan_table(spark, sample_dir, "predict_calls")
    )
    distinct_df = valid_df.select("request_id", *FEATURES).distinct()
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    for df in (
        largest_model.transform(valid_df).select(*forms.result_columns()),
        largest_model.transform(instances_df),
        sampled_shapley(
            distinct_df,
            largest_model.transform,
            FORM_BASELINE,
            key="request_id",
            paths=1,
        ),
        explanation.attribution_waterfall(spark, sample_dir),
    ):
        df.collect()
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        method_sizes = [
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        ]
        assert max(method_sizes) <= 8_000


def test_lookup_join_salts_skewed_keys_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 2)
    )
    lookup_df = spark.range(1).selectExpr(
        "CAST(NULL AS LONG) AS key", "'unknown' AS label"
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], small=False)
    assert re.search(r"SortMergeJoin \[.*_salt", get_physical_plan(joined_df))
    assert dict(joined_df.groupBy("label").count().collect()) == {
        "unknown": 1_000,
        None: 2_000,
    }
