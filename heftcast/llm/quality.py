"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Emission scores come from surface features of the line and its
neighbours, and transition scores encourage adjacent lines to share a label. A document's score is
the length-weighted mean of its lines' forward-backward probabilities of being good.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from heftcast.llm.batches import (
    Batches,
    split_batches_by_size,
    build_list_array,
    counts_to_offsets,
    reduce_sliding_windows,
    find_run_boundaries,
    split_words,
)
from heftcast.llm.descent import minimize
from heftcast.llm.frames import join_on_doc_id, deduplicate_by_key, select_clean_texts
from heftcast.operators.ordering import with_cumulative_offset
from heftcast.operators.sampling import sample_up_to

# Byte classes whose proportions are line features. All other bytes count as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 16
_TELLING_LINE_BYTES = 40
_WORD_COUNT_THRESHOLDS = (8, 40)
_NUM_FEATURES = 7 + len(_WORD_COUNT_THRESHOLDS) + len(_BYTE_CLASSES)
_NUM_FEATURE_VIEWS = 4
_DOCUMENTS_PER_CHAIN = 4
_MAX_LOG_POTENTIAL = 200.0


class _LineFeatures(NamedTuple):
    """Features and length per line, and the number of lines per document."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF: emission weights for the good state, then the 2 x 2 transition weights."""

    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the CRF to `labels` (`doc_id`, `quality` 0 or 1) by regularized conditional likelihood.

    Each line inherits its document's label. Several documents are concatenated into one chain,
    because the model could not otherwise learn transitions between good and bad lines.

    Other label values are ignored, and duplicate labels for a document resolve to the maximum. With
    no labelled documents, the model assigns every line a probability of 0.5.

    Args:
        max_documents: Maximum number of labelled documents to sample by hash.
        max_lines: Maximum number of lines in the sample. Documents are never truncated to fit.
    """
    texts_df = select_clean_texts(docs)
    labels_df = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    labels_df = deduplicate_by_key(labels_df, "doc_id", "quality").join(
        texts_df, "doc_id", "left_semi"
    )
    sampled_df = sample_up_to(labels_df, max_documents, "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )
    features_df = join_on_doc_id(texts_df, sampled_df).mapInArrow(
        _featurize_examples, "draw long, quality int, lines long, features array<float>"
    )
    offsets_df = with_cumulative_offset(
        features_df.filter(col("lines") <= max_lines), ["draw"], col("lines")
    )
    sample = (
        offsets_df.filter(col("position") + col("lines") <= max_lines)
        .toArrow()
        .sort_by("draw")
    )
    return _fit_crf(sample, penalty)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1] and `line_scores`, each line's probability of being good.

    Lines are split on line feeds and weighted by byte length plus one. An empty text counts as one
    empty line. Scores depend only on the text, and no shuffle is needed.
    """
    emission_weights = model.weights[:-4].reshape(_NUM_FEATURE_VIEWS, -1)
    transitions = model.weights[-4:].reshape(2, 2)

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, size=2**19):
            lines = _featurize_lines(batch["text"])
            views = _build_feature_views(lines.features, lines.counts)
            emissions = sum(
                view @ weights
                for view, weights in zip(views, emission_weights, strict=True)
            )
            line_scores, _, _ = forward_backward(emissions, transitions, lines.counts)
            starts = counts_to_offsets(lines.counts)[:-1]
            line_weights = lines.lengths + 1.0
            doc_scores = np.add.reduceat(
                line_scores * line_weights, starts
            ) / np.add.reduceat(line_weights, starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": doc_scores.clip(0, 1),
                    "line_scores": build_list_array(line_scores, lines.counts),
                }
            )

    return select_clean_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double, line_scores array<double>"
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run exact inference on concatenated two-state chains of the given lengths.

    Args:
        emissions: Log potential of the good state for each line; the bad state's is 0.
        transitions: Log potentials from the state of one line to that of the next.

    Returns:
        Each line's marginal probability of being good, the expected count of each transition, and
        the sum of the chains' log partition functions.
    """
    is_first = _first_line_mask(chain_lengths)
    log_scale = np.maximum(emissions, 0)
    potentials = np.exp(
        np.maximum(np.stack([-log_scale, emissions - log_scale]), -_MAX_LOG_POTENTIAL)
    )
    # The transition into a chain's first line ignores the previous state, so chains are independent.
    steps = np.where(is_first, 1.0, np.exp(transitions)[:, :, None]) * potentials
    forward = _scan_state_distributions(steps, chain_lengths.max())
    backward = _scan_state_distributions(
        steps.transpose(1, 0, 2)[:, :, ::-1], chain_lengths.max()
    )[:, ::-1]
    uniform = np.full((2, 1), 0.5)
    forward_joint = np.hstack([uniform, forward[:, :-1]])[:, None] * steps
    joint = forward_joint * np.hstack([backward[:, 1:], uniform])
    joint /= joint.sum(axis=(0, 1))
    log_partition = np.log(forward_joint.sum(axis=(0, 1))).sum() + log_scale.sum()
    return joint[:, 1].sum(axis=0), joint @ ~is_first, log_partition


def _fit_crf(sample: pa.Table, penalty: float) -> QualityModel:
    num_weights = _NUM_FEATURE_VIEWS * _NUM_FEATURES + 4
    if not sample.num_rows:
        return QualityModel(np.zeros(num_weights))
    line_counts = sample["lines"].to_numpy()
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    design_matrix = np.hstack(
        list(_build_feature_views(features, line_counts)), dtype=np.float64
    )
    labels = np.repeat(sample["quality"].to_numpy(), line_counts)
    chain_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), _DOCUMENTS_PER_CHAIN)
    )
    non_first_idx = np.flatnonzero(~_first_line_mask(chain_lengths))
    observed_transitions = np.bincount(
        2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
    )
    observed = np.concatenate([labels @ design_matrix, observed_transitions])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, expected_transitions, log_partition = forward_backward(
            design_matrix @ weights[:-4], weights[-4:].reshape(2, 2), chain_lengths
        )
        expected = np.concatenate(
            [marginals @ design_matrix, expected_transitions.ravel()]
        )
        loss = log_partition - observed @ weights + penalty * (weights @ weights) / 2
        return loss, expected - observed + penalty * weights

    return QualityModel(
        minimize(objective, num_weights, evaluations=120, tolerance=1e-5)
    )


def _scan_state_distributions(steps: np.ndarray, max_chain_length: int) -> np.ndarray:
    """Compute the state distribution after each 2 x 2 step with a span-doubling prefix scan."""
    products, span = steps.copy(), 1
    while span < max_chain_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        merged = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = merged / merged.sum(axis=(0, 1))
        span *= 2
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _first_line_mask(line_counts: np.ndarray) -> np.ndarray:
    is_first = np.zeros(line_counts.sum(), bool)
    is_first[counts_to_offsets(line_counts)[:-1]] = True
    return is_first


def _build_feature_views(features: np.ndarray, line_counts: np.ndarray):
    """Yield each line's features, a length-scaled copy, and the previous and next lines' features."""
    is_first = _first_line_mask(line_counts)
    yield features
    yield features * features[:, 1:2]
    yield np.roll(features, 1, axis=0) * ~is_first[:, None]
    yield np.roll(features, -1, axis=0) * ~np.roll(is_first, -1)[:, None]


def _featurize_examples(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        lines = _featurize_lines(batch["text"])
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "quality": batch["quality"],
                "lines": lines.counts,
                "features": build_list_array(
                    lines.features.ravel(), lines.counts * _NUM_FEATURES
                ),
            }
        )


def _featurize_lines(texts: pa.Array) -> _LineFeatures:
    """Extract line features that need no word list, so one model works for all languages.

    All features are bounded, so a line longer than any seen in training is scored like other long
    lines.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = pc.list_value_length(line_lists).to_numpy().astype(np.int64)
    lengths = pc.binary_length(lines).to_numpy()
    doc_idx = np.repeat(np.arange(len(texts)), line_counts)

    words = split_words(lines)
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    is_short = (
        pc.binary_length(words.vocabulary).to_numpy()[words.codes] <= _SHORT_WORD_BYTES
    )
    doc_word_keys = doc_idx[words.owners] << 32 | words.codes
    repetition_masks = [
        _in_repeated_bigram(doc_word_keys),
        np.diff(doc_word_keys, prepend=-1) == 0,
    ]
    last_byte = pc.binary_slice(
        pc.ascii_rtrim_whitespace(lines).cast(pa.binary()), -1, 2**30
    )
    doc_word_counts = np.bincount(doc_idx, words.counts)[doc_idx]

    features = [
        np.ones(len(lines)),
        lengths / (lengths + _TELLING_LINE_BYTES),
        np.tanh(lengths * inv_word_counts / _LONG_WORD_BYTES),
        np.bincount(words.owners, is_short, len(lines)) * inv_word_counts,
        *(
            2 * np.bincount(words.owners, mask, len(lines)) * inv_word_counts
            for mask in repetition_masks
        ),
        pc.is_in(last_byte, pa.array([b".", b"?", b'"'])).to_numpy(
            zero_copy_only=False
        ),
        *(
            2 * np.exp(-doc_word_counts / threshold)
            for threshold in _WORD_COUNT_THRESHOLDS
        ),
        *(2 * np.sqrt(_count_byte_classes(lines, lengths) / np.maximum(lengths, 1))),
    ]
    return _LineFeatures(
        np.stack(features, axis=1, dtype=np.float32), lengths, line_counts
    )


def _in_repeated_bigram(doc_word_keys: np.ndarray) -> np.ndarray:
    """Flag each word that starts a bigram occurring more than once in its document."""
    bigram_hashes = reduce_sliding_windows(doc_word_keys.view(np.uint64), 2)
    order = np.argsort(bigram_hashes)
    is_repeated = np.zeros(len(doc_word_keys), bool)
    bigram_counts = np.diff(find_run_boundaries(bigram_hashes[order]))
    is_repeated[order] = np.repeat(bigram_counts > 1, bigram_counts)
    return is_repeated


def _count_byte_classes(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    data = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), np.uint8)
    bins = np.repeat(np.arange(len(lines)) * num_classes, lengths) + byte_to_class[data]
    return (
        np.bincount(bins, minlength=len(lines) * num_classes)
        .reshape(-1, num_classes)
        .T[1:]
    )
