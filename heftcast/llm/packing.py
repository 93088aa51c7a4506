"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed word counts are projected to a low-dimensional point, and the corpus is
range-sorted by that point's Hilbert key. Token ids are concatenated in this order and split into
sequences, so only the final sequence needs padding.
"""

from __future__ import annotations

from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from heftcast.functions.strict_json import evaluate_once
from heftcast.llm.batches import (
    Batches,
    TokenizedWords,
    split_batches_by_size,
    hash_strings,
    build_list_array,
    counts_to_offsets,
    find_run_boundaries,
    split_words,
)
from heftcast.llm.frames import (
    ScratchStorage,
    join_on_doc_id,
    integer_divide,
    select_clean_texts,
)
from heftcast.operators.ordering import with_cumulative_offset

ID_TYPE = np.dtype("<u4")

_HASH_BUCKETS = 2**16
_MAX_CACHE_BYTES = 48 * 2**20
# Small enough for the tokenizer's working set to fit in the CPU cache.
_WORDS_PER_CALL = 96
_WHITESPACE_PROBE_TEXT = " It's  one\tline,\nand 23 more. "


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 4_096,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per non-overlapping document segment.

    Each document's token ids are followed by `end_id`, so an empty document has a single token.
    Ties on the sort key are broken by `doc_id`. The result does not depend on partitioning.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file. Only the driver needs to read it.

    Returns:
        `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian uint32),
        `doc_tokens`, `sequence_id`, `offset` (token offset in the sequence) and `curve_key`.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions from 2 to 16"
        )
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, size=2**22):
            # Workers reuse broadcast values across tasks, so the encoder and its cache persist too.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = _CachingEncoder(
                    Tokenizer.from_str(tokenizer_bc.value["definition"])
                )
            words = split_words(batch["text"])
            hashes = hash_strings(words.vocabulary)
            encoded = tokenizer_bc.value["encoder"].encode(batch["text"], words, hashes)
            token_ids = [np.append(ids, end_id).astype(ID_TYPE) for ids in encoded]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _compute_locality_keys(words, hashes, dimensions),
                    "doc_tokens": [len(ids) for ids in token_ids],
                    "ids": [ids.tobytes() for ids in token_ids],
                }
            )

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    tokens_df = ScratchStorage(spark).keep(
        select_clean_texts(docs).mapInArrow(encode_batches, schema)
    )
    positions_df = with_cumulative_offset(
        tokens_df.drop("ids"), ["curve_key", "doc_id"], col("doc_tokens")
    )
    return _split_at_sequence_boundaries(
        join_on_doc_id(tokens_df, positions_df.select("doc_id", "position")),
        sequence_length,
    )


def assemble_sequences(
    segments_df: DataFrame, *, pad_id: int, sequence_length: int = 4_096
) -> DataFrame:
    """Merge segments into rows of `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and padded `ids`.

    A sequence whose length is a power of two fits a smaller batch shape and is left unpadded.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(concatenated_ids, padding).alias("ids"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell. `coordinates` has one row per axis.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _compute_locality_keys(
    words: TokenizedWords, hashes: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return Hilbert keys for a random projection of L2-normalized square-root word counts."""
    buckets = (hashes % _HASH_BUCKETS).astype(np.int64)
    doc_bucket_keys = np.sort(words.owners * _HASH_BUCKETS + buckets[words.codes])
    boundaries = find_run_boundaries(doc_bucket_keys)
    doc_indices, bucket_indices = np.divmod(
        doc_bucket_keys[boundaries[:-1]], _HASH_BUCKETS
    )
    weights = np.sqrt(np.diff(boundaries) / words.counts[doc_indices])
    projection = np.random.RandomState(0).standard_normal((dimensions, _HASH_BUCKETS))
    points = [
        np.bincount(doc_indices, weights * row[bucket_indices], len(words.counts))
        for row in projection
    ]
    bits = 62 // dimensions
    # Coordinates are roughly standard normal, so this logistic CDF makes them roughly uniform.
    quantiles = 1 / (1 + np.exp(-1.7 * np.stack(points)))
    return hilbert_keys(np.minimum(quantiles * 2**bits, 2**bits - 1), bits)


def _split_at_sequence_boundaries(
    positioned_df: DataFrame, sequence_length: int
) -> DataFrame:
    """Split each document into one segment per sequence that it overlaps."""
    position = col("position")
    bytes_per_id = ID_TYPE.itemsize
    doc_end = position + col("doc_tokens")

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        segment_start = greatest(position, sequence_id * sequence_length)
        length = least(doc_end, (sequence_id + 1) * sequence_length) - segment_start
        return struct(
            (segment_start - position).alias("start"),
            length.alias("length"),
            substring(
                ids,
                (segment_start - position) * bytes_per_id + 1,
                length * bytes_per_id,
            ).alias("ids"),
            "doc_tokens",
            sequence_id.alias("sequence_id"),
            (segment_start % sequence_length).alias("offset"),
        )

    sequence_ids = sequence(
        integer_divide(position, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    # Reading a binary column copies it, so read it once per document rather than once per segment.
    segments = evaluate_once(
        col("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_segment(ids, sequence_id)
        ),
    )
    return positioned_df.select("doc_id", inline(segments), "curve_key")


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        per_word_ids = (
            self._encode_words(pa.array(_WHITESPACE_PROBE_TEXT.split()))
            .flatten()
            .to_pylist()
        )
        self._by_word = (
            per_word_ids
            == tokenizer.encode(_WHITESPACE_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(
        self, texts: pa.Array, words: TokenizedWords, hashes: np.ndarray
    ) -> list[np.ndarray]:
        """Return the token ids of each text, given its words and their vocabulary hashes."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        ids = self._look_up(words.vocabulary.cast(pa.string()), hashes).take(
            words.codes
        )
        doc_offsets = ids.offsets.to_numpy()[counts_to_offsets(words.counts)]
        return np.split(ids.flatten().to_numpy(), doc_offsets[1:-1])

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel whose maximal hash keeps searches in bounds."""
        self._words, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.uint32()))
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.array([0])

    def _look_up(self, vocabulary: pa.Array, hashes: np.ndarray) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        order = np.argsort(hashes)
        words = vocabulary.take(order)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
        self._places = np.insert(self._places, slots[is_miss], cache_indices[is_miss])
        self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.filter(is_miss))]
        )
        return self._ids.take(cache_indices[np.argsort(order)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in space-joined lines, then map tokens back to words by character offset."""
        word_array = words.to_numpy(zero_copy_only=False)
        ids = []
        token_starts = []
        tokens_per_line = []
        for start in range(0, len(word_array), _WORDS_PER_CALL):
            line = " ".join(word_array[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids += encoding.ids
            token_starts += map(itemgetter(0), encoding.offsets)
            tokens_per_line.append(len(encoding))
        word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        line_starts = np.repeat(word_offsets[:-1:_WORDS_PER_CALL], tokens_per_line)
        word_indices = (
            np.searchsorted(
                word_offsets, line_starts + np.array(token_starts, np.int64), "right"
            )
            - 1
        )
        return build_list_array(
            np.array(ids, np.uint32), np.bincount(word_indices, minlength=len(words))
        )
