"""Tests for stored models and for serving with missing endpoints or models."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from heftcast.features import FEATURES
from heftcast.models.stored import WEIGHT_COLUMNS, StoredModel, predict_each
from heftcast.operators import joins, routing
from heftcast.plans import explanation
from heftcast.sources.tables import scan_table
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_as_dicts,
    make_input_df,
    write_table,
)


def test_small_model_matches_hand_computed_predictions(spark):
    defaults = dict.fromkeys(WEIGHT_COLUMNS, 0.0) | {"model_id": "m"}
    linear_unit = {
        "unit_id": 1,
        "rectified": False,
        "out_weight": 1.0,
        "bias": 7.0,
        "w_cigarette": -0.5,
    }
    relu_unit = {
        "unit_id": 2,
        "rectified": True,
        "out_weight": -0.25,
        "bias": 37.0,
        "w_weeks": -1.0,
    }
    model = StoredModel.load(
        make_input_df(
            spark, "model_weights", [defaults | linear_unit, defaults | relu_unit]
        ),
        "m",
    )
    feature_rows = [
        (1, 28, 1, 40, None, 0),
        (1, 28, 1, 33, 1, 0),
        (1, 28, 1, None, 1, 0),
    ]
    forms_df = make_input_df(
        spark, "form_requests", [dict(zip(FEATURES, row)) for row in feature_rows]
    )
    assert [row.prediction for row in model.transform(forms_df).collect()] == [
        7.0,
        5.5,
        None,
    ]


def test_all_scoring_paths_produce_identical_predictions(
    spark, awkward_dir, monkeypatch
):
    weights_df = scan_table(spark, awkward_dir, "model_weights")
    forms_df = scan_table(spark, awkward_dir, "form_requests").withColumn(
        "model_id", lit("m5")
    )
    model = StoredModel.load(weights_df, "m5")
    inlined_rows = collect_as_dicts(model.transform(forms_df))
    assert_same_rows(
        collect_as_dicts(predict_each(forms_df, weights_df)), inlined_rows, tolerance=0
    )
    monkeypatch.setattr("heftcast.models.stored.MAX_INLINED_UNITS", 0)
    reloaded_model = StoredModel.load(weights_df, "m5")
    assert model.formula and not reloaded_model.formula
    assert_same_rows(
        collect_as_dicts(reloaded_model.transform(forms_df)), inlined_rows, tolerance=0
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        collect_as_dicts(predict_each(forms_df, weights_df)), inlined_rows, tolerance=0
    )


@pytest.fixture(scope="module")
def no_model_dir(spark, tmp_path_factory):
    """Return a data directory with requests, no endpoints and one model with non-finite weights."""
    data_dir = tmp_path_factory.mktemp("no_model")
    tables = awkward_tables.build_tables(seed=2)
    tables["endpoints"] = []
    tables["model_versions"] = [
        row for row in tables["model_versions"] if row["model_id"] == "m3"
    ]
    for table, rows in tables.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def test_sampled_shapley_is_empty_without_valid_model(spark, no_model_dir):
    assert explanation.sampled_shapley(spark, no_model_dir).isEmpty()


@pytest.mark.parametrize(
    ("asked", "shares"),
    [(70, [0.15, 0.15, 0.7]), (100, [0, 0, 1]), (0, [0.5, 0.5, 0])],
)
def test_requests_are_routed_by_traffic_split(spark, asked, shares):
    endpoints_df = make_input_df(
        spark, "endpoints", [{"endpoint_id": 1, "display_name": "weight"}]
    )
    deployment = {"endpoint_id": 1, "traffic_percentage": asked}
    deployments_df = make_input_df(
        spark,
        "deployments",
        [
            deployment
            | {"deployed_model_id": index, "deployed_at": timestamp_at(index)}
            for index in range(3)
        ],
    )
    total = 20_000
    requests_df = spark.range(total).selectExpr(
        "id AS request_id", "'weight' AS endpoint_name"
    )
    routed_df = routing.route_traffic(
        requests_df, endpoints_df, routing.traffic_splits(deployments_df)
    )
    counts = Counter(row.deployed_model_id for row in routed_df.collect())
    assert counts.total() == total
    for deployed_model_id, share in enumerate(shares):
        tolerance = 5 * math.sqrt(total * share * (1 - share))
        assert abs(counts[deployed_model_id] - total * share) <= tolerance
