"""Tests for column functions against hand-computed values."""

import hashlib
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import timestamp_micros, unix_seconds

from heftcast.functions import categories, numbers, times, weights
from heftcast.functions.fingerprint import farm_fingerprint
from heftcast.functions.hashing import sampling_hash
from heftcast.operators.births import assign_split
from tests.support import apply_column_function


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid = {"0.8": 0.8, " -1.5e1 ": -15.0, "+.5": 0.5, "5.": 5.0}
    invalid = [
        None,
        "",
        "nan",
        "Infinity",
        "1e999",
        "0,81",
        "0.75f",
        "0x1p3",
        "1\n",
        "٣",
    ]
    parsed = apply_column_function(
        spark, numbers.parse_decimal, [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_normal_band_bounds_are_inclusive(spark):
    bands = apply_column_function(
        spark, weights.prediction_band, [5.49, 5.5, 8.5, 8.51, None], "double"
    )
    assert bands == ["Low", "Normal", "Normal", "High", None]


def test_range_position_is_clamped_and_preserves_null(spark):
    positions = apply_column_function(
        spark, weights.range_position, [4.0, 7.0, 10.0, None], "double"
    )
    assert positions == [0.0, 0.5, 1.0, None]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(("keep_rare", "sextuplets"), [(True, "6"), (False, None)])
def test_plurality_label_respects_keep_rare(spark, keep_rare, sextuplets):
    labels = apply_column_function(
        spark,
        lambda count: categories.plurality_label(count, keep_rare=keep_rare),
        [2, 6],
        "long",
    )
    assert labels == ["Twins(2)", sextuplets]


def test_assign_split_uses_last_digit_of_signed_hash(spark):
    splits = apply_column_function(
        spark, assign_split, [17, 18, 19, None, -17, -19, -(2**63)], "long"
    )
    assert splits == ["TRAIN", "VALIDATE", "TEST", "TEST", "TRAIN", "TEST", "VALIDATE"]


def test_sampling_hash_matches_hashlib_md5(spark):
    ids = [-1, 0, 5_000_000_001]
    expected = [
        int(hashlib.md5(f"cap:{row_id}".encode()).hexdigest()[:15], 16)
        for row_id in ids
    ]
    assert (
        apply_column_function(
            spark, lambda column: sampling_hash("cap", column), ids, "long"
        )
        == expected
    )


def test_windows_are_epoch_aligned_including_negative_timestamps(spark):
    def window_start_seconds(micros):
        return unix_seconds(times.window_start(timestamp_micros(micros), 300))

    assert apply_column_function(
        spark, window_start_seconds, [-1, 0, 299_999_999, 300_000_000], "long"
    ) == [-300, 0, 0, 300]


def test_utc_stamp_ignores_dst_in_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 999_999, tzinfo=UTC),
        datetime(2026, 11, 1, 4, 0, tzinfo=UTC),
        datetime(2026, 11, 1, 5, 0, tzinfo=UTC),
    ]
    formatted = apply_column_function(spark, times.utc_stamp, timestamps, "timestamp")
    assert formatted == ["20260308023000", "20261101040000", "20261101050000"]


def test_fingerprint_of_known_keys(spark):
    keys = ["200570UnknownQA", None, "2005127UnknownUnknown", "200570UnknownQA"]
    assert apply_column_function(spark, farm_fingerprint, keys, "string") == [
        8002715634218725043,
        None,
        7646920587595872612,
        8002715634218725043,
    ]


def test_fingerprint_matches_guava_across_key_lengths(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices("abcXYZ019 \0", k=length))
        for length in [*range(200), 256, 1_000]
    ]
    keys += ["".join(rng.choices("aéØ漢🙂", k=length)) for length in range(40)]
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = [guava.hashBytes(key.encode()).asLong() for key in keys]
    assert apply_column_function(spark, farm_fingerprint, keys, "string") == expected
