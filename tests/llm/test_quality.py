"""Test forward-backward against brute-force enumeration, and the classifier on held-out documents."""

from itertools import product

import numpy as np
import pytest

from heftcast.llm.quality import fit_quality_model, forward_backward, score_quality
from heftcast.session import create_local_df
from tests.llm.corpus import (
    by_id,
    documents,
    generate_text,
    build_corpus_with_edge_cases,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_high_quality_text(seed):
    lines = (generate_text(f"{seed} {n}", 8 + 7 * n) for n in range(1 + seed % 4))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_low_quality_text(seed):
    """Generate deliberately corrupted text to use as a negative example."""
    text = make_high_quality_text(seed)
    return [text.upper().replace(" ", "!! "), text.replace(" ", "### "), "buy " * 60][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs, _ = build_corpus_with_edge_cases(
        spark,
        {
            n: make_high_quality_text(n) if n % 5 else make_low_quality_text(n)
            for n in range(200)
        },
    )
    edge_case_labels = [(None, 1), (9_000, None), (9_003, 7), (1, 1), (777_777, 0)]
    labels = [(n, int(n % 5 > 0)) for n in range(200)] + edge_case_labels
    return fit_quality_model(
        docs, create_local_df(spark, labels, LABELS_SCHEMA), max_documents=190
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([5, 1, 3])
    emissions = 3 * rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    states = np.array(list(product((0, 1), repeat=9)))
    successor_indices = np.array([1, 2, 3, 4, 7, 8])
    transition_counts = np.eye(4)[
        2 * states[:, successor_indices - 1] + states[:, successor_indices]
    ].sum(axis=1)
    weights = np.exp(states @ emissions + transition_counts @ transitions.ravel())

    marginals, expected_transition_counts, log_partition = forward_backward(
        emissions, transitions, chain_lengths
    )
    assert marginals == pytest.approx(weights @ states / weights.sum())
    assert expected_transition_counts.ravel() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_chain_with_extreme_emissions():
    emissions = np.tile([1e4, -1e4], 20_000)
    marginals, _, _ = forward_backward(
        emissions, 5 * np.eye(2), np.array([len(emissions)])
    )
    assert marginals == pytest.approx((emissions > 0) * 1.0)


def test_scores_held_out_documents_and_edge_case_rows(spark, model):
    docs, texts = build_corpus_with_edge_cases(
        spark,
        {
            n: make_high_quality_text(n) if n % 2 else make_low_quality_text(n)
            for n in range(300, 360)
        },
    )
    scores = by_id(score_quality(docs, model))
    assert scores.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in scores.values()
    )
    assert [scores[n]["score"] > 0.5 for n in range(300, 360)] == [False, True] * 30
    assert scores[9_000]["score"] == pytest.approx(scores[9_001]["score"])


def test_mixed_document_is_scored_per_line_and_weighted_by_length(spark, model):
    lines = f"{make_high_quality_text(403)}\n{make_low_quality_text(403)}\n{make_high_quality_text(407)}".split(
        "\n"
    )
    (row,) = score_quality(documents(spark, {1: "\n".join(lines)}), model).collect()
    assert [probability > 0.5 for probability in row.line_scores] == [
        "#" not in line for line in lines
    ]
    lengths = [len(line.encode()) + 1 for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_model_fit_without_labels_returns_neutral_score(spark):
    docs = documents(spark, {1: make_high_quality_text(1)})
    untrained_model = fit_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, untrained_model).first().score == 0.5
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
