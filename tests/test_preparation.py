"""Tests for extracting, downsampling and splitting birth records."""

import hashlib

import pytest
from pyspark.sql import functions as F

from heftcast.operators import sampling
from heftcast.plans import preparation
from heftcast.plans.preparation_sql import BIRTHS
from tests.support import assert_same_rows, query_duckdb, collect_as_dicts


def sample_ids_by_hash(ids, cap):
    return set(
        sorted(ids, key=lambda row_id: hashlib.md5(f"cap:{row_id}".encode()).digest())[
            :cap
        ]
    )


@pytest.mark.parametrize("cap", [1, 137, 1_999, 2_000, 5_000])
def test_sample_keeps_rows_with_smallest_hashes(spark, cap):
    sampled_df = sampling.sample_up_to(
        spark.range(-1_000, 1_000, numPartitions=5), cap, "id"
    )
    assert sampled_df.columns == ["id"]
    expected = sample_ids_by_hash(range(-1_000, 1_000), cap)
    assert sorted(row.id for row in sampled_df.collect()) == sorted(expected)


def test_sample_widens_hash_threshold_when_too_few_rows_pass(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SAFETY_MARGIN", -8)
    sampled_df = sampling.sample_up_to(spark.range(2_000), 100, "id")
    assert {row.id for row in sampled_df.collect()} == sample_ids_by_hash(
        range(2_000), 100
    )


def test_cap_applies_after_filter_and_preserves_splits(spark, awkward_dir):
    births = query_duckdb(
        awkward_dir, f"SELECT row_id, year, weight_pounds, data_split FROM {BIRTHS}"
    )
    sampled_ids = sample_ids_by_hash([birth["row_id"] for birth in births], 50)
    assert_same_rows(
        collect_as_dicts(preparation.cap_births(spark, awkward_dir, cap=50)),
        [birth for birth in births if birth["row_id"] in sampled_ids],
    )


def test_fingerprint_split_covers_every_birth(spark, awkward_dir):
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = query_duckdb(awkward_dir, f"SELECT row_id, split_key FROM {BIRTHS}")
    for birth in expected:
        key = birth["split_key"]
        birth["fingerprint"] = key and guava.hashBytes(key.encode()).asLong()
        bucket = abs(birth["fingerprint"]) % 10 if key else 9
        birth["data_split"] = {8: "VALIDATE", 9: "TEST"}.get(bucket, "TRAIN")
    assert_same_rows(
        collect_as_dicts(preparation.split_births_fingerprint(spark, awkward_dir)),
        expected,
    )

    prepared_df = preparation.prepare_births(
        spark, awkward_dir, split_hash="fingerprint"
    )
    assert dict(prepared_df.select("row_id", "data_split").collect()) == {
        birth["row_id"]: birth["data_split"] for birth in expected
    }


def test_rerun_overwrites_both_staging_tables(spark, awkward_dir, workspace):
    preparation.prepare_births(spark, awkward_dir, workspace)
    rerun_count = preparation.prepare_births(
        spark, awkward_dir, workspace, after_year=2004
    ).count()
    assert (
        workspace.read_table("staging.extracted").agg(F.min("year")).first()[0] == 2005
    )
    audit_df = preparation.audit_staging_tables(
        spark, awkward_dir, workspace, prepare_first=False
    )
    assert [tuple(row) for row in audit_df.collect()] == [
        ("extracted", True, rerun_count),
        ("prepared", True, rerun_count),
        ("prepared_legacy", False, None),
    ]
