"""Score documents with a log-bilinear language model trained on the corpus itself.

A text is tokenized into its words, with A-Z lowercased, plus one end token. The most frequent words
get dedicated symbols in the neural model. All other words are bucketed by prefix into shared
symbols, and each gets a share of its symbol's probability proportional to its corpus count plus
0.5. Each shared symbol also reserves 0.5 for unseen words, so the probabilities sum to one.

Words are identified by 64-bit hashes. Their counts are stored in a DataFrame; a bounded number of
the most frequent ones are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    log,
    log10,
    zeroifnull,
)

from heftcast.llm.batches import (
    Batches,
    TokenizedWords,
    split_batches_by_size,
    hash_strings,
    build_list_array,
    counts_to_offsets,
    split_words,
    expand_ranges,
)
from heftcast.llm.frames import ScratchStorage, select_clean_texts
from heftcast.llm.log_bilinear import END, PADDING, Architecture, LogBilinear
from heftcast.session import materialize

SMOOTHING = 0.5

_PREFIX_BYTES = 3
_HISTOGRAM_BINS_PER_LOG = 64
_FIRST_SHARED_SYMBOL = END + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: `word` and `count` for every distinct training word.
        frequent: Broadcast hashes, counts and symbols of the most frequent words, sorted by hash.
        masses: The smoothed count of each symbol.
        documents: The number of training texts, which is also the count of the end token.
        tokens: The total number of training tokens.
        distinct_tokens: The number of distinct training tokens.
    """

    shape: Architecture
    weights: np.ndarray
    counts: DataFrame
    frequent: Broadcast
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


class _EncodedTexts(NamedTuple):
    """Texts encoded as a symbol stream, with the hash, count and symbol of each distinct word."""

    stream: np.ndarray
    words: TokenizedWords
    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    *,
    broadcast_words: int = 2**19,
) -> LanguageModel:
    """Count all tokens, then train on the full corpus with noise-contrastive estimation.

    In each epoch, every partition trains its own replica and the weights are averaged, weighted by
    token count. An empty corpus yields a uniform model with no known words.

    Args:
        broadcast_words: Limit on the number of word counts to broadcast. Does not affect scores.
    """
    texts_df = select_clean_texts(docs)
    num_shared_symbols = _num_shared_symbols(architecture)
    dedicated_symbols = np.arange(
        _FIRST_SHARED_SYMBOL + num_shared_symbols, architecture.symbols
    )

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {
                    "word": hash_strings(words.vocabulary).view(np.int64),
                    "symbol": _assign_prefix_symbols(words.vocabulary, architecture),
                    "count": np.bincount(words.codes),
                }
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_words, "word long, symbol long, count long"
    )
    counts_df = partial_counts_df.groupBy("word", "symbol").agg(
        F.sum("count").alias("count")
    )
    counts_df = ScratchStorage(docs.sparkSession).keep(counts_df)
    histogram = counts_df.groupBy(
        floor(log("count") * _HISTOGRAM_BINS_PER_LOG).alias("level")
    )
    histogram = histogram.agg(
        count("*").alias("words"), F.min("count").alias("least")
    ).collect()
    min_count = _find_count_threshold(
        histogram, max(broadcast_words, len(dedicated_symbols))
    )
    top_words = counts_df.filter(col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    hashes, symbols, frequencies = (
        column.to_numpy().copy() for column in top_words.columns
    )
    symbol_totals = (
        counts_df.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    )
    num_docs = texts_df.count()

    smoothed_counts = np.zeros(architecture.symbols)
    smoothed_counts[END : _FIRST_SHARED_SYMBOL + num_shared_symbols] = SMOOTHING
    smoothed_counts[END] += num_docs
    for symbol, num_tokens, num_words in symbol_totals:
        smoothed_counts[symbol] += num_tokens + SMOOTHING * num_words
    num_dedicated = np.count_nonzero(
        frequencies >= _find_count_threshold(histogram, len(dedicated_symbols))
    )
    np.subtract.at(
        smoothed_counts,
        symbols[:num_dedicated],
        frequencies[:num_dedicated] + SMOOTHING,
    )
    symbols[:num_dedicated] = dedicated_symbols[:num_dedicated]
    smoothed_counts[symbols[:num_dedicated]] = frequencies[:num_dedicated] + SMOOTHING

    order = np.argsort(hashes)
    sc = docs.sparkSession.sparkContext
    vocab_bc = sc.broadcast((hashes[order], frequencies[order], symbols[order]))
    num_tokens = num_docs + sum(row[1] for row in symbol_totals)
    num_distinct = min(num_docs, 1) + sum(row[2] for row in symbol_totals)
    weights = architecture.initial_weights()
    for epoch in range(architecture.passes if num_docs else 0):
        weights = _train_averaged_epoch(
            texts_df,
            architecture,
            vocab_bc,
            smoothed_counts / smoothed_counts.sum(),
            weights,
            epoch,
        )
    counts_df = counts_df.select("word", "count")
    return LanguageModel(
        architecture,
        weights,
        counts_df,
        vocab_bc,
        smoothed_counts,
        num_docs,
        num_tokens,
        num_distinct,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document. An empty text consists of just the end token.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability
        under the smoothed unigram model), `score` (the same under this model) and `perplexity`.
    """
    architecture = model.shape
    weights = model.weights
    vocab_bc = model.frequent
    smoothed_counts = model.masses
    end_count = model.documents

    def score_batches(batches: Batches) -> Batches:
        network = LogBilinear(
            architecture, smoothed_counts / smoothed_counts.sum(), weights
        )
        for batch in split_batches_by_size(batches):
            encoded = _encode(batch["text"], architecture, vocab_bc.value)
            words, num_rows = encoded.words, batch.num_rows
            token_log_probs = network.log_probabilities(encoded.stream) / math.log(10)
            doc_log_probs = np.add.reduceat(
                token_log_probs, counts_to_offsets(words.counts + 1)[:-1]
            )
            log_symbol_counts = np.log10(smoothed_counts[encoded.symbols])[words.codes]
            log_counts = np.where(
                encoded.counts > 0, np.log10(encoded.counts + SMOOTHING), 0
            )
            is_rare = (encoded.counts == 0)[words.codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "per_count": doc_log_probs
                    - np.bincount(words.owners, log_symbol_counts, num_rows),
                    "log_counts": np.bincount(
                        words.owners, log_counts[words.codes], num_rows
                    )
                    + 0.0,
                    "rare": build_list_array(
                        encoded.hashes[words.codes[is_rare]],
                        np.bincount(words.owners[is_rare], minlength=num_rows),
                    ),
                }
            )

    schema = "doc_id long, n_words long, per_count double, log_counts double, rare array<long>"
    scored_df = materialize(select_clean_texts(docs).mapInArrow(score_batches, schema))
    rare_words_df = scored_df.select("doc_id", explode("rare").alias("word"))
    rare_stats_df = rare_words_df.join(
        model.counts.hint("merge"), "word", "left"
    ).groupBy("doc_id")
    rare_stats_df = rare_stats_df.agg(
        count_if(isnull("count")).alias("unknown"),
        F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
    )

    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    log_probability = log_counts + col("per_count")
    return scored_df.join(rare_stats_df, "doc_id", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_words") - zeroifnull("unknown") + min(end_count, 1)).alias("n_known"),
        (log_counts + math.log10(end_count + SMOOTHING) - n_tokens * log_total).alias(
            "base_score"
        ),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / n_tokens).alias("perplexity"),
    )


def _train_averaged_epoch(
    texts_df: DataFrame,
    architecture: Architecture,
    vocab_bc: Broadcast,
    prior: np.ndarray,
    weights: np.ndarray,
    epoch: int,
) -> np.ndarray:
    def train_partition(batches: Batches) -> Batches:
        network = LogBilinear(architecture, prior, weights)
        num_tokens = 0
        for batch in split_batches_by_size(batches):
            stream = _encode(batch["text"], architecture, vocab_bc.value).stream
            # Derive the seed from the data so that a retried task draws the same noise samples.
            seed = [architecture.seed, epoch, abs(batch["doc_id"][0].as_py())]
            network.learn(stream, np.random.default_rng(seed))
            num_tokens += np.count_nonzero(stream != PADDING)
        if num_tokens:
            yield pa.record_batch(
                {
                    "place": np.arange(weights.size),
                    "weight": network.weights.ravel(),
                    "tokens": np.full(weights.size, float(num_tokens)),
                }
            )

    replicas_df = texts_df.mapInArrow(
        train_partition, "place long, weight float, tokens double"
    )
    weighted_mean = F.sum(col("weight") * col("tokens")) / F.sum("tokens")
    averaged = (
        replicas_df.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return averaged["weight"].to_numpy().astype(np.float32).reshape(weights.shape)


def _find_count_threshold(histogram: list[Row], limit: int) -> float:
    """Return a count that at most `limit` words reach, using a histogram to avoid a global sort."""
    threshold = math.inf
    for bucket in sorted(histogram, reverse=True):
        limit -= bucket.words
        if limit < 0:
            break
        threshold = bucket.least
    return threshold


def _num_shared_symbols(architecture: Architecture) -> int:
    return architecture.symbols // 4


def _assign_prefix_symbols(
    vocabulary: pa.Array, architecture: Architecture
) -> np.ndarray:
    prefixes = pc.binary_slice(vocabulary.cast(pa.binary()), 0, _PREFIX_BYTES)
    prefixes = prefixes.dictionary_encode()
    buckets = hash_strings(prefixes.dictionary) % _num_shared_symbols(architecture)
    return _FIRST_SHARED_SYMBOL + buckets.astype(np.int64)[prefixes.indices.to_numpy()]


def _encode(
    texts: pa.Array, architecture: Architecture, frequent_words: tuple[np.ndarray, ...]
) -> _EncodedTexts:
    """Encode texts as symbols. Words missing from `frequent_words` get a count of 0."""
    known_hashes, known_counts, known_symbols = frequent_words
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary).view(np.int64)
    counts = np.zeros_like(hashes)
    symbols = _assign_prefix_symbols(words.vocabulary, architecture)
    if len(known_hashes):
        order = np.argsort(hashes)
        indices = np.searchsorted(known_hashes, hashes[order]) % len(known_hashes)
        found = known_hashes[indices] == hashes[order]
        counts[order[found]] = known_counts[indices[found]]
        symbols[order[found]] = known_symbols[indices[found]]

    offsets = counts_to_offsets(architecture.context + words.counts + 1)
    stream = np.full(offsets[-1], PADDING)
    stream[expand_ranges(offsets[:-1] + architecture.context, words.counts)] = symbols[
        words.codes
    ]
    stream[offsets[1:] - 1] = END
    return _EncodedTexts(stream, words, hashes, counts, symbols)
