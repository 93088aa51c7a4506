"""Test repeated span removal by prefix doubling against a brute-force reference."""

import random

import pytest

from heftcast.llm.repeated_spans import PrefixDoublingConfig, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    by_id,
    documents,
    replace_random_words,
    generate_text,
    build_corpus_with_edge_cases,
)


def collect_span_removals(docs, config):
    return {
        doc_id: ([(span["start"], span["stop"]) for span in row["spans"]], row["kept"])
        for doc_id, row in by_id(remove_repeated_spans(docs, config)).items()
    }


def test_handles_duplicates_shared_passages_document_boundaries_and_edge_cases(spark):
    passage = "".join(random.Random(0).choices("ABCDEFGH", k=100))
    original = generate_text(1, 300)
    texts = {
        1: original,
        2: original,
        3: replace_random_words(original, 3, 6),
        4: f"<{passage}>",
        5: f"[{passage}]",
        6: f"({passage[:99]})",
        # Documents 7 and 8 would match the passage if spans could cross document boundaries.
        7: generate_text(7, 30) + passage[:50],
        8: passage[50:] + generate_text(8, 30),
        9: "abc" * 50,
    }
    docs, texts = build_corpus_with_edge_cases(spark, texts)
    result = collect_span_removals(docs, PrefixDoublingConfig())
    assert result == brute_force.repeated_spans(texts, 100)
    assert (result[2][1], result[5], result[9][1]) == (b"", ([(1, 101)], b"[]"), b"abc")
    assert [result[doc_id][0] for doc_id in (1, 4, 6, 7, 8)] == [[]] * 5


@pytest.mark.parametrize(
    "plan",
    [
        PrefixDoublingConfig(13, 2, 64, waves=2),
        PrefixDoublingConfig(40, 15, 97, waves=1),
    ],
    ids=["three doublings", "uneven last offset"],
)
def test_overlapping_repeats_across_blocks_match_brute_force(
    spark, nothing_broadcast, plan
):
    rng = random.Random(plan.min_length)
    fragments = [
        "".join(rng.choices("aäb", k=rng.randint(1, plan.min_length)))
        for _ in range(25)
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        for doc_id in range(60)
    }
    expected = brute_force.repeated_spans(texts, plan.min_length)
    assert sum(len(spans) for spans, _ in expected.values()) > 30
    assert collect_span_removals(documents(spark, texts), plan) == expected


def test_empty_corpus_returns_no_rows(spark):
    assert collect_span_removals(documents(spark, []), PrefixDoublingConfig()) == {}


def test_config_rejects_seed_longer_than_min_length():
    with pytest.raises(ValueError):
        PrefixDoublingConfig(min_length=10)
