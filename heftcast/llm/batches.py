"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20

Batches = Iterable[pa.RecordBatch]

# Odd 64-bit multipliers: the golden ratio, and the first constant of the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedWords(NamedTuple):
    """The words of several texts, in order.

    Attributes:
        vocabulary: The distinct words, so that work on spelling is done once for each.
        codes: For every word, its place in the vocabulary.
        owners: For every word, the number of its text.
        counts: For every text, its number of words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_batches_by_size(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Cut batches so that a text or binary column holds about `size` bytes, or one longer value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, stop in iter_equal_runs(np.cumsum(lengths) // size):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split at spaces and at the control characters from tab to carriage return."""
    parts = pc.ascii_split_whitespace(texts)
    filled = pc.greater(pc.binary_length(parts.flatten()), 0)
    words = parts.flatten().filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(parts).filter(filled).to_numpy()
    counts = np.bincount(owners, minlength=len(texts))
    return TokenizedWords(words.dictionary, words.indices.to_numpy(), owners, counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _GOLDEN_RATIO_64
    mixed += right
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine=hash_pairs
) -> np.ndarray:
    """Combine every `width` consecutive values, by default to a hash, in log(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows that are equal in all columns start, and where the last one ends."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def iter_equal_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of each run of rows that are equal in all columns."""
    return pairwise(find_run_boundaries(*columns).tolist())


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of values as an array column."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
