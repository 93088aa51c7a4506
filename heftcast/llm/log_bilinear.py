"""NumPy implementation of a log-bilinear language model over a fixed-size symbol vocabulary.

The predicted vector is a position-weighted sum of the context embeddings, and a symbol's score is
the dot product of its output embedding with that vector (Mnih and Teh, 2012). Symbols are split
into equal-sized classes. A probability is a softmax over the classes times a softmax within the
class, which gives exact normalization at the cost of two small matrix multiplications.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from heftcast.llm.batches import iter_equal_runs

PADDING, END = 0, 1

# Number of consecutive tokens that share noise samples, so scoring them is one matrix product.
_RUN_LENGTH = 32
_NOISE_POOL_SIZE = 2**17
_SCORING_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Architecture:
    """Model size and training hyperparameters.

    Attributes:
        classes: The number of classes, which is also the number of symbols per class.
        context: The number of preceding tokens in the context window.
        dimensions: The embedding size. The last component serves as the bias.
        noise_samples: The number of noise samples per token, drawn from the unigram distribution.
    """

    classes: int = 64
    context: int = 5
    dimensions: int = 16
    noise_samples: int = 12
    batch_tokens: int = 4_096
    step_size: float = 0.15
    passes: int = 1
    seed: int = 0

    @property
    def symbols(self) -> int:
        """The number of symbols, including the padding and end-of-text symbols."""
        return self.classes**2

    def initial_weights(self) -> np.ndarray:
        """Initialize the rows for input symbols, output symbols, classes and context positions."""
        shape = (2 * self.symbols + self.classes + self.context, self.dimensions)
        weights = np.zeros(shape, np.float32)
        rng = np.random.default_rng(self.seed)
        weights[: self.symbols] = rng.normal(0, 0.1, (self.symbols, self.dimensions))
        weights[-self.context :] = 1 / self.context
        return weights


class LogBilinear:
    """A task-local replica of the model.

    A *stream* is a concatenation of texts, each preceded by `context` padding symbols. Scores are
    offsets from the log of the unigram distribution `prior`, so an untrained model is equivalent to
    the unigram model.
    """

    def __init__(
        self, architecture: Architecture, prior: np.ndarray, weights: np.ndarray
    ) -> None:
        self.shape = architecture
        self.prior = prior
        self.weights = weights.copy()
        self._squared_gradients = np.full_like(weights, 1.0)

    def learn(self, stream: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one pass over the stream using noise-contrastive estimation and Adagrad."""
        architecture = self.shape
        padded = np.pad(
            stream, (0, -(len(stream) - architecture.context) % _RUN_LENGTH)
        )
        runs = rng.permutation(
            sliding_window_view(padded, architecture.context + _RUN_LENGTH)[
                ::_RUN_LENGTH
            ]
        )
        noise_pool = np.repeat(
            np.arange(architecture.symbols),
            rng.multinomial(_NOISE_POOL_SIZE, self.prior),
        )
        runs_per_batch = max(1, architecture.batch_tokens // _RUN_LENGTH)
        for start in range(0, len(runs), runs_per_batch):
            batch = runs[start : start + runs_per_batch]
            gradient = self.gradient(
                batch, rng.choice(noise_pool, (len(batch), architecture.noise_samples))
            )
            self._squared_gradients += gradient * gradient
            self.weights -= (
                architecture.step_size * gradient / np.sqrt(self._squared_gradients)
            )

    def gradient(self, runs: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying each run's tokens vs. noise.

        Symbols and classes have separate loss terms that share the same predicted vector.
        """
        architecture = self.shape
        gradient = np.zeros_like(self.weights)
        inputs = self.weights.take(runs, axis=0)
        predicted = self._predict(inputs)
        targets = runs[:, architecture.context :]
        target_mask = (targets != PADDING).astype(np.float32)[:, :, None]

        grad_predicted = np.zeros_like(predicted)
        for row_offset, symbols_per_row in (
            (architecture.symbols, 1),
            (2 * architecture.symbols, architecture.classes),
        ):
            target_rows, noise_rows = (
                row_offset + targets // symbols_per_row,
                row_offset + noise // symbols_per_row,
            )
            target_vectors, noise_vectors = (
                self.weights.take(rows, axis=0) for rows in (target_rows, noise_rows)
            )
            target_scores = np.einsum("rtd,rtd->rt", predicted, target_vectors)[
                :, :, None
            ]
            target_error = (self._chance_of_data(target_scores) - 1) * target_mask
            noise_error = (
                self._chance_of_data(predicted @ noise_vectors.transpose(0, 2, 1))
                * target_mask
            )
            grad_predicted += (
                target_error * target_vectors + noise_error @ noise_vectors
            )
            _scatter_add_rows(gradient, target_rows, target_error * predicted)
            _scatter_add_rows(
                gradient, noise_rows, noise_error.transpose(0, 2, 1) @ predicted
            )

        grad_predicted[:, :, -1] = 0
        grad_inputs = np.zeros_like(inputs)
        length = targets.shape[1]
        for position, scale in enumerate(self.weights[-architecture.context :]):
            window = slice(position, position + length)
            grad_inputs[:, window] += grad_predicted * np.tile(scale, (length, 1))
            gradient[position - architecture.context] = (
                (grad_predicted * inputs[:, window]).sum(0).sum(0)
            )
        _scatter_add_rows(gradient, runs, grad_inputs)
        return gradient

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the normalized natural log probability of each non-padding token."""
        context_size = self.shape.context
        starts = range(0, len(stream) - context_size, _SCORING_BATCH_SIZE)
        batch_scores = [
            self._score(stream[start : start + context_size + _SCORING_BATCH_SIZE])
            for start in starts
        ]
        return np.concatenate(batch_scores)[stream[context_size:] != PADDING]

    def _score(self, stream: np.ndarray) -> np.ndarray:
        class_size = self.shape.classes
        num_symbols = self.shape.symbols
        class_ids, member_ids = np.divmod(stream[self.shape.context :], class_size)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        class_ids = class_ids[order]
        member_ids = member_ids[order]
        predicted = self._predict(self.weights.take(stream, axis=0)[None])[0].take(
            order, axis=0
        )
        priors = self.prior.reshape(class_size, class_size)
        vectors = self.weights[num_symbols : 2 * num_symbols + class_size].reshape(
            class_size + 1, class_size, -1
        )

        scores = _log_softmax(
            vectors[class_size], priors.sum(axis=1), predicted, class_ids
        )
        for start, stop in iter_equal_runs(class_ids):
            class_id = class_ids[start]
            span = slice(start, stop)
            scores[span] += _log_softmax(
                vectors[class_id], priors[class_id], predicted[span], member_ids[span]
            )
        unsorted_scores = np.empty(len(scores))
        unsorted_scores[order] = scores
        return unsorted_scores

    def _predict(self, inputs: np.ndarray) -> np.ndarray:
        length = inputs.shape[1] - self.shape.context
        predicted = np.zeros_like(inputs[:, :length])
        for position, scale in enumerate(self.weights[-self.shape.context :]):
            predicted += inputs[:, position : position + length] * np.tile(
                scale, (length, 1)
            )
        predicted[:, :, -1] = 1
        return predicted

    def _chance_of_data(self, scores: np.ndarray) -> np.ndarray:
        odds = np.exp(np.minimum(scores, 30))
        return odds / (odds + self.shape.noise_samples)


def _log_softmax(
    vectors: np.ndarray, prior: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    logits = vectors @ predicted.T
    logits += np.log(np.maximum(prior, 1e-30)).astype(np.float32)[:, None]
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `matrix[rows] += values`, accumulating duplicates. Flattens because 1-D is faster."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
