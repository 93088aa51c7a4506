"""Tests for exact quantiles (sort and histogram paths) and approximate quantile error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count

from heftcast.operators import joins, quantiles
from heftcast.plans import evaluation, monitoring
from heftcast.plans.monitoring_sql import requests_in_windows
from heftcast.session import create_local_df
from tests.support import query_duckdb, get_quantile_bounds, collect_as_dicts


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    return {
        "spread": [rng.lognormvariate(5, 1) for _ in range(3_000)],
        "narrow": [1_000 + rng.random() * 1e-9 for _ in range(500)],
        "signed": [rng.gauss(0, 1) for _ in range(400)] + [0.0, -0.0] * 50,
        "tied": [float(rng.randint(1, 3)) for _ in range(600)] + [None] * 300,
        "equal": [2.5] * 200,
        "gap in the middle": [1e-300] * 100 + [1e300] * 100,
        "only nulls": [None] * 100,
        "few": [3.0, None, 1.0],
        "one": [4.0],
        None: [float(number) for number in range(101)],
    }


@pytest.mark.parametrize(
    ("fraction", "group_limit", "broadcast_limit"),
    [
        (0.99, 10_000, 10**6),
        (0.99, 50, 10**6),
        (0.5, 50, 10**6),
        (0.5, 50, 0),
        (1, 0, 10**6),
    ],
    ids=["sorted", "histograms-p99", "histograms-median", "salted", "maximum"],
)
def test_exact_quantile(
    spark, monkeypatch, groups, fraction, group_limit, broadcast_limit
):
    monkeypatch.setattr(quantiles, "SORTED_GROUP_LIMIT", group_limit)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    with_duplicates_df = create_local_df(
        spark, rows + rows[::3], "key string, id int, value double"
    )
    result = quantiles.aggregate_with_quantile(
        with_duplicates_df.repartition(3),
        ["key"],
        [count("*").alias("size")],
        value="value",
        fraction=fraction,
        name="quantile",
        distinct=True,
    ).collect()

    assert len(result) == len(groups)
    for key, size, quantile in result:
        non_null_values = [value for value in groups[key] if value is not None]
        assert size == len(groups[key])
        if non_null_values:
            assert quantile == pytest.approx(
                np.quantile(non_null_values, fraction), rel=1e-15, abs=0
            )
        else:
            assert quantile is None


@pytest.mark.parametrize("group_limit", [10_000, 2], ids=["sorted", "histograms"])
def test_exact_quantile_from_top_k_values(spark, monkeypatch, groups, group_limit):
    monkeypatch.setattr(quantiles, "SORTED_GROUP_LIMIT", group_limit)
    values = sorted(groups["spread"])
    rows = [
        (top_k, len(values), value)
        for top_k in (30, 31, 400)
        for value in values[-top_k:]
    ]
    df = create_local_df(spark, rows, "kept int, size long, value double")
    quantile_kwargs = {
        "value": "value",
        "fraction": 0.99,
        "name": "p99",
        "total": "size",
    }
    result_df = quantiles.aggregate_with_quantile(
        df, ["kept", "size"], [], **quantile_kwargs
    )
    expected = pytest.approx(np.quantile(values, 0.99), rel=1e-15)
    assert dict(result_df.drop("size").collect()) == {
        30: None,
        31: expected,
        400: expected,
    }


def test_lower_medians_return_lower_middle_value(spark):
    counts_df = create_local_df(
        spark, [(1, 9, 2), (2, 8, 1), (3, 8, 1)], "a long, b long, weight long"
    )
    assert quantiles.compute_lower_medians(counts_df, ["a", "b"], "weight") == {
        "a": 1,
        "b": 8,
    }
    assert (
        quantiles.compute_lower_medians(counts_df.limit(0), ["a", "b"], "weight") == {}
    )


def test_approx_quantile_of_large_group_is_within_rank_error_bound(spark):
    size = 400_009
    range_df = spark.range(size, numPartitions=40)
    permuted_df = range_df.selectExpr(f"double(id * 7919 % {size}) AS value")
    for fraction in (0.5, 0.99):
        estimate = permuted_df.agg(
            quantiles.approx_quantile("value", fraction)
        ).first()[0]
        assert abs(estimate - fraction * size) <= size / quantiles.SKETCH_ACCURACY + 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_median_error_is_between_adjacent_ranks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors = defaultdict(list)
    sql = "SELECT run_id, model, abs(weight_pounds - prediction) AS miss FROM eval_predictions"
    for row in query_duckdb(data_dir, sql):
        is_valid = row["miss"] is not None and math.isfinite(row["miss"])
        errors[row["run_id"], row["model"]] += [row["miss"]] if is_valid else []

    result = evaluation.approx_median_error(spark, data_dir).collect()
    assert len(result) == len(errors)
    for run_id, model, valid_count, estimate in result:
        assert valid_count == len(errors[run_id, model])
        if valid_count:
            low, high = get_quantile_bounds(errors[run_id, model], 0.5)
            assert low <= estimate <= high
        else:
            assert estimate is None


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_p99_is_between_adjacent_ranks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT service_name, revision, response_code_class, window_start, list(latency_ms)
        FROM {requests_in_windows(3600)} WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    latencies = {
        tuple(key): values
        for *key, values in map(dict.values, query_duckdb(data_dir, sql))
    }

    result = collect_as_dicts(monitoring.approx_latency_p99(spark, data_dir))
    assert len(result) == len(latencies)
    for *key, request_count, estimate in map(dict.values, result):
        low, high = get_quantile_bounds(latencies[tuple(key)], 0.99)
        assert request_count == len(latencies[tuple(key)])
        assert low <= estimate <= high
