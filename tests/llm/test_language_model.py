"""Test language model token counts, normalization, gradients and held-out performance."""

import random

import numpy as np
import pytest

from heftcast.llm.language_model import fit_language_model, score_documents
from heftcast.llm.log_bilinear import PADDING, Architecture, LogBilinear
from tests.llm import brute_force
from tests.llm.corpus import (
    by_id,
    documents,
    generate_text,
    build_corpus_with_edge_cases,
)

SMALL_ARCHITECTURE = Architecture(
    classes=6, context=2, dimensions=8, batch_tokens=128, passes=2
)


def make_random_network(seed=0):
    rng = np.random.default_rng(seed)
    prior = rng.random(SMALL_ARCHITECTURE.symbols)
    prior[PADDING] = 0
    weights = rng.normal(0, 0.5, SMALL_ARCHITECTURE.initial_weights().shape)
    return LogBilinear(SMALL_ARCHITECTURE, prior / prior.sum(), weights)


def test_counts_and_unigram_scores_match_brute_force_with_edge_cases(spark):
    train_texts = {
        n: f"The end. {generate_text(n % 7, 40)} THE solo" for n in range(30)
    }
    docs, texts = build_corpus_with_edge_cases(spark, train_texts)
    results = []
    for broadcast_threshold in (0, 10_000):
        model = fit_language_model(
            documents(spark, train_texts),
            SMALL_ARCHITECTURE,
            broadcast_words=broadcast_threshold,
        )
        results.append(by_id(score_documents(docs, model)))
    assert model.tokens == 30 * 45 and results[0].keys() == texts.keys()
    for doc_id, expected in brute_force.unigram_scores(
        train_texts.values(), texts
    ).items():
        join_row, broadcast_row = (result[doc_id] for result in results)
        actual = join_row["n_tokens"], join_row["n_known"], join_row["base_score"]
        assert actual == pytest.approx(expected)
        assert join_row == pytest.approx(broadcast_row) and join_row["score"] < 0


def test_model_learns_word_order(spark):
    words = generate_text(0, 12).split()
    rng = random.Random(0)
    sentences = {n: " ".join((words * 5)[n % 12 :][:40]) for n in range(400)}
    model = fit_language_model(documents(spark, sentences), SMALL_ARCHITECTURE)
    held_out = {1: " ".join(words * 3), 2: " ".join(rng.sample(words * 3, 36))}
    ordered, shuffled = map(
        by_id(score_documents(documents(spark, held_out), model)).get, (1, 2)
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < ordered["base_score"] < ordered["score"]
    assert ordered["perplexity"] < 3


def test_symbol_probabilities_sum_to_one():
    network = make_random_network()
    symbols = range(1, SMALL_ARCHITECTURE.symbols)
    sequences = (np.array([PADDING, PADDING, 9, 4, symbol]) for symbol in symbols)
    total = sum(
        np.exp(network.log_probabilities(sequence)[-1]) for sequence in sequences
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_difference_of_nce_loss():
    network = make_random_network()
    rng = np.random.default_rng(1)
    sequences = rng.integers(0, SMALL_ARCHITECTURE.symbols, (3, 9))
    noise = rng.integers(
        1, SMALL_ARCHITECTURE.symbols, (3, SMALL_ARCHITECTURE.noise_samples)
    )

    def compute_nce_loss(weights):
        total = 0.0
        noise_log_odds = np.log(SMALL_ARCHITECTURE.noise_samples)
        for sequence, samples in zip(sequences, noise):
            for pos in np.flatnonzero(sequence[2:] != PADDING):
                predicted = (weights[sequence[pos : pos + 2]] * weights[-2:]).sum(
                    axis=0
                )
                predicted[-1] = 1
                for offset, group_size in (
                    (SMALL_ARCHITECTURE.symbols, 1),
                    (2 * SMALL_ARCHITECTURE.symbols, SMALL_ARCHITECTURE.classes),
                ):
                    row_indices = (
                        offset + np.append(sequence[pos + 2], samples) // group_size
                    )
                    target_logit, *noise_logits = (
                        weights[row_indices] @ predicted - noise_log_odds
                    )
                    total += (
                        np.logaddexp(0, -target_logit)
                        + np.logaddexp(0, noise_logits).sum()
                    )
        return total

    perturbation = 1e-6 * rng.normal(size=network.weights.shape)
    central_difference = (
        compute_nce_loss(network.weights + perturbation)
        - compute_nce_loss(network.weights - perturbation)
    ) / 2
    assert (network.gradient(sequences, noise) * perturbation).sum() == pytest.approx(
        central_difference, rel=1e-4
    )


def test_empty_training_set_makes_all_tokens_out_of_vocabulary(spark):
    model = fit_language_model(documents(spark, []), SMALL_ARCHITECTURE)
    (row,) = score_documents(documents(spark, {1: "two words"}), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert (
        -20 < row.score < 0 and score_documents(documents(spark, []), model).isEmpty()
    )
