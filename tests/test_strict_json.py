"""Test strict JSON parsing and response decoding against Python's json module.

The inputs are synthetic, and most of them are deliberately corrupted.
"""

import json
import math
import random
import re

import pytest
from pyspark.sql.functions import struct, transform_values

from heftcast.functions import strict_json
from heftcast.operators.responses import decode_responses
from tests.awkward_tables import RESPONSES
from tests.support import apply_column_function, collect_as_dicts, make_input_df

INVALID_JSON = object()


@pytest.fixture(scope="module")
def texts():
    """Return the edge-case responses plus thousands of copies with one or two characters fuzzed."""
    rng = random.Random(0)
    originals = [text for text in RESPONSES if text]
    fuzzed_texts = []
    for text in originals * 80:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted_char = rng.choice(["", *'"\\{}[],: \n\t.-e0u/'])
            text = (
                text[:position] + inserted_char + text[position + rng.randint(0, 1) :]
            )
        fuzzed_texts.append(text)
    return originals + fuzzed_texts


def parse_reference_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return INVALID_JSON


def decode_finite_number(text):
    prediction = document = parse_reference_json(text)
    if isinstance(document, str):
        return None
    if isinstance(document, list):
        prediction = next(iter(document), None)
    if isinstance(document, dict):
        preferred_keys = ("value", "prediction", "result", "weight", "output")
        candidates = list(document.values()) if len(document) == 1 else []
        candidates += [document[key] for key in preferred_keys if key in document]
        candidates += [value for value in document.values() if is_float(value)]
        prediction = next(iter(candidates), None)
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if isinstance(prediction, str) and re.fullmatch(decimal_pattern, prediction):
        prediction = float(prediction)
    return (
        prediction
        if isinstance(prediction, float) and math.isfinite(prediction)
        else None
    )


def is_float(value):
    if isinstance(value, str):
        return value.isascii() and value.replace(".", "", 1).isdigit()
    return isinstance(value, float)


def test_parse_map_matches_python_json_parser(spark, texts):
    def parse_members(text):
        return transform_values(
            strict_json.parse_map(text),
            lambda _, token: struct(
                strict_json.string_of(token), strict_json.parse_number(token)
            ),
        )

    def value_if_type(value, expected_type):
        return value if isinstance(value, expected_type) else None

    for text, members in zip(
        texts, apply_column_function(spark, parse_members, texts, "string"), strict=True
    ):
        document = parse_reference_json(text)
        if isinstance(document, dict):
            expected = [
                (k, value_if_type(v, str), value_if_type(v, float))
                for k, v in document.items()
            ]
            assert [(key, *token.values()) for key, token in members] == expected, text
        else:
            assert members is None, text


def test_decode_responses_matches_reference_decoder(spark, texts):
    calls = [
        {"call_id": call_id, "response": text} for call_id, text in enumerate(texts)
    ]
    rows = collect_as_dicts(
        decode_responses(make_input_df(spark, "predict_calls", calls).repartition(2))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["prediction"] == decode_finite_number(row["response"]), row[
            "response"
        ]
        assert row["failed"] == (row["prediction"] is None)


def test_parse_fields_matches_keys_exactly_and_keeps_last_duplicate(spark):
    def extract_age(text):
        return strict_json.string_of(strict_json.parse_fields(text, ["age"])["age"])

    cases = {
        '{"age": "39"}': "39",
        '{"age": 39}': None,
        '{"age": " 39"}': " 39",
        '{"age": ""}': "",
        '{"Age": "39"}': None,
        '{"age": "1", "age": "2"}': "2",
        '{"age": "1", "age": null}': None,
        '{"other": {"age": "39"}}': None,
        '{"age": "39", "other": [1,]}': None,
        '[{"age": "39"}]': None,
        '{"age": "39"} trailing': None,
    }
    assert apply_column_function(spark, extract_age, list(cases), "string") == list(
        cases.values()
    )


def test_parse_map_parses_and_validates_entire_long_input(spark):
    long_json = json.dumps({"note": 'say "hi" \\ ' * 50_000, "value": 7.5})

    def extract_value(text):
        return strict_json.parse_number(strict_json.parse_map(text)["value"])

    assert apply_column_function(
        spark, extract_value, [long_json, long_json + "x"], "string"
    ) == [7.5, None]
