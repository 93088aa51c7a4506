"""FarmHash Fingerprint64, the open-source hash commonly used to split data in SQL warehouses.

Spark has no built-in equivalent, and its integer arithmetic raises on overflow where this hash
must wrap around. It is therefore implemented in NumPy, vectorized over the equal-length keys in
each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from heftcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Primes and seed defined by the FarmHash algorithm.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F
_SEED = 81


def farm_fingerprint(text: Column) -> Column:
    """Hash the UTF-8 bytes of `text` to a signed 64-bit fingerprint, preserving nulls."""
    return arrow_udf(_fingerprint_batch, "long")(text.cast("binary"))


def _fingerprint_batch(batch: pa.Array) -> pa.Array:
    encoded = batch.dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, distinct_keys), np.int64, len(distinct_keys))
    hashes = np.empty(len(distinct_keys), np.uint64)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        keys = np.frombuffer(b"".join(distinct_keys[indices]), np.uint8).reshape(
            len(indices), length
        )
        hashes[indices] = _hash_short(keys) if length <= 64 else _hash_long(keys)
    return pa.array(hashes.view(np.int64)).take(encoded.indices)


def _fetch_word(keys: np.ndarray, offset: int, width: int = 8) -> np.ndarray:
    """Read a little-endian word from each key at `offset`. Negative offsets count from the end."""
    word_bytes = np.ascontiguousarray(keys[:, offset:][:, :width])
    return word_bytes.view(f"<u{width}")[:, 0].astype(np.uint64)


def _rotate_right(value: np.ndarray, bits: int) -> np.ndarray:
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value: np.ndarray) -> np.ndarray:
    return value ^ (value >> 47)


def _hash_len_16(
    left: np.ndarray, right: np.ndarray, mul: int | np.ndarray
) -> np.ndarray:
    return _shift_mix((right ^ _shift_mix((left ^ right) * mul)) * mul) * mul


def _hash_short(keys: np.ndarray) -> np.ndarray:
    """Hash keys of up to 64 bytes, given as a byte matrix with one key per row."""
    num_keys, length = keys.shape
    mul = _K2 + 2 * length
    if length == 0:
        return np.full(num_keys, _K2, np.uint64)
    if length < 4:
        head = _fetch_word(keys, 0, 1) + (_fetch_word(keys, length // 2, 1) << 8)
        tail = length + (_fetch_word(keys, -1, 1) << 2)
        return _shift_mix((head * _K2) ^ (tail * _K0)) * _K2
    if length < 8:
        return _hash_len_16(
            length + (_fetch_word(keys, 0, 4) << 3), _fetch_word(keys, -4, 4), mul
        )
    if length <= 16:
        head = _fetch_word(keys, 0) + _K2
        tail = _fetch_word(keys, -8)
        left = _rotate_right(tail, 37) * mul + head
        return _hash_len_16(left, (_rotate_right(head, 25) + tail) * mul, mul)

    def mix_words(a, b, c, d, addend):
        left = _rotate_right(a + b, 43) + _rotate_right(c, 30) + d
        return left, _hash_len_16(left, a + _rotate_right(b + addend, 18) + c, mul)

    head = _fetch_word(keys, 0) * (_K1 if length <= 32 else _K2)
    carry, outer_hash = mix_words(
        head,
        _fetch_word(keys, 8),
        _fetch_word(keys, -8) * mul,
        _fetch_word(keys, -16) * _K2,
        _K2,
    )
    if length <= 32:
        return outer_hash
    third = (carry + _fetch_word(keys, -32)) * mul
    fourth = (outer_hash + _fetch_word(keys, -24)) * mul
    return mix_words(
        _fetch_word(keys, 16) * mul, _fetch_word(keys, 24), third, fourth, head
    )[1]


def _hash_long(keys: np.ndarray) -> np.ndarray:
    """Hash keys over 64 bytes in 64-byte blocks. The last block may overlap the previous one."""

    def weak_hash_len_32(words, seed_a, seed_b):
        initial = seed_a + words[0]
        total = initial + words[1] + words[2]
        return (
            total + words[3],
            _rotate_right(seed_b + initial + words[3], 21)
            + _rotate_right(total, 44)
            + initial,
        )

    num_keys, length = keys.shape
    zeros = np.zeros(num_keys, np.uint64)
    x = (zeros + _SEED) * _K2 + _fetch_word(keys, 0)
    y = (zeros + _SEED) * _K1 + 113
    z = _shift_mix(y * _K2 + 113) * _K2
    v = w = (zeros, zeros)
    mul, state_mul = _K1, 1
    for offset in (*range(0, length - 64, 64), -64):
        if offset < 0:
            mul, state_mul = _K1 + ((z & 0xFF) << 1), 9
            adjusted_w0 = w[0] + (length - 1) % 64
            v = (v[0] + adjusted_w0, v[1])
            w = (v[0] + adjusted_w0, w[1])
        words = [_fetch_word(keys, offset + 8 * index) for index in range(8)]
        x = (_rotate_right(x + y + v[0] + words[1], 37) * mul) ^ (w[1] * state_mul)
        y = _rotate_right(y + v[1] + words[6], 42) * mul + v[0] * state_mul + words[5]
        z = _rotate_right(z + w[0], 33) * mul
        v = weak_hash_len_32(words[:4], v[1] * mul, x + w[0])
        w = weak_hash_len_32(words[4:], z + w[1], y + words[2])
        x, z = z, x
    left = _hash_len_16(v[0], w[0], mul) + _shift_mix(y) * _K0 + z
    return _hash_len_16(left, _hash_len_16(v[1], w[1], mul) + x, mul)
