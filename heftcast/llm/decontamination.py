"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are tokenized, lower-cased, stripped of punctuation, and canonicalised to
templates in which typed placeholders mask the variable slots. Sliding windows over the templates are
hash-joined. Matching windows that put an item at the same offset in a document form an *alignment*,
which counts only if its slots are filled consistently: each value in the item must map to a single
value in the document, and distinct names must stay distinct.

Capitalisation identifies a name only if case was preserved, so every text is matched in three masking
variants: literal, with numbers, units and pronouns masked, and with names masked as well.
A substitution can also change the token count ("$5" to "two hundred euros"), which shifts all later
tokens. The templates are therefore matched again with each quantity and name *merged* into one token
(flagged by the `joined` column). This also detects short questions whose tokens are mostly slots.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    max_by,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from heftcast.llm.batches import (
    Batches,
    split_batches_by_size,
    hash_strings,
    build_list_array,
    counts_to_offsets,
    reduce_sliding_windows,
    find_run_boundaries,
    split_words,
    expand_ranges,
)
from heftcast.llm.frames import select_clean_texts
from heftcast.operators.joins import can_broadcast
from heftcast.session import materialize

WORD, NUMBER, UNIT, PRONOUN, NAME = range(5)

# English slot vocabulary, keyed by slot type.
_SLOT_WORDS = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion half twice dozen""",
    UNIT: """
        $ € £ ¥ % ° percent dollar dollars cent cents euro euros pound pounds yen
        mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
        inch inches foot feet ft yard yards mile miles mph
        mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons
        ml liter liters litre litres gallon gallons cup cups
        second seconds minute minutes hour hours day days week weeks month months year years
        degree degrees celsius fahrenheit watt watts volt volts joule joules""",
    PRONOUN: "he she him his her hers himself herself",
}
# Words that often start an English sentence or question. Not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a an the this that these those i it we you they there if when while after before then how what
    which who why where in on at for from to of by with and but or each every all some no is are was
    were do does did can find given let suppose calculate compute"""
_NUMBER_PATTERN = r"\p{N}+(?:[.,]\p{N}+)*"
_TOKEN_PATTERN = rf"({_NUMBER_PATTERN}|[\p{{L}}\p{{M}}]+|[$€£¥%°])|."
# Scripts written without spaces between words. Each letter and its combining marks form one token.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー]"
)
_STANDALONE_TOKEN_PATTERN = rf"({_NUMBER_PATTERN}|{_UNSPACED_SCRIPT_PATTERN}\p{{M}}*)"
_OUTER_PUNCTUATION = string.punctuation.replace("$", "").replace("%", "")
_BLOOM_FILTER_BITS = 2**26


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Number of tokens per window. A shorter item is matched as a single window.
        shortest_item: Minimum token count for an item shorter than `window` to be matched.
        enough_tokens: Number of matched tokens at which a leak is reported.
        enough_share: Item coverage at which a leak is reported even below `enough_tokens`.
        conflict_share: Maximum fraction of an alignment's slots that may be filled inconsistently.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.8
    conflict_share: float = 0.1


class _Tokens(NamedTuple):
    """Flattened tokens for a batch of texts, in order.

    Attributes:
        values: Hash of each token.
        kinds: Slot type of each token.
        lengths: Number of original tokens merged into each token.
        phrases: Phrase index of each token, incremented at each punctuation mark.
        owners: Index of the text that each token belongs to.
        counts: Number of tokens in each text.
    """

    values: np.ndarray
    kinds: np.ndarray
    lengths: np.ndarray
    phrases: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and `benchmark` item (`item_id`, `text`) found in it.

    Items are deduplicated by text, keeping the smallest id. Null, empty and very short items are
    indistinguishable from ordinary text and never match. An item with a null id can still match.

    Returns:
        `doc_id`, `item_id`, `matched_tokens`, the item's `coverage`, and `reparameterized`,
        which is true if any slot value differs from the item. If the merged-token match has
        the highest coverage, each quantity and name counts as one token.
    """
    items = benchmark.groupBy(make_valid_utf8("text").alias("text"))
    items = items.agg(F.min(col("item_id").cast("long")).alias("item_id"))
    items = items.filter(isnotnull("text")).withColumn("item", xxhash64("text"))
    widths = range(min(config.shortest_item, config.window), config.window + 1)
    item_windows = _extract_windows(items, widths).withColumn("width", size("tokens"))
    item_windows = item_windows.filter(
        col("width") == least("n_tokens", lit(config.window))
    )
    # Drop windows that contain only placeholders, as they cannot locate an item.
    item_windows = materialize(item_windows.filter(col("placeholders") < col("width")))

    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    doc_windows = _extract_windows(
        select_clean_texts(docs), widths, _build_bloom_filter(item_windows)
    )
    join_keys = ["hash", "joined"]
    doc_windows = doc_windows.selectExpr(
        "doc_id", *join_keys, "place AS at", "origin AS found_at", "tokens AS found"
    )
    matches = doc_windows.join(
        broadcast(item_windows) if can_broadcast(item_windows) else item_windows,
        join_keys,
    )
    pair_keys = ["doc_id", "item", "item_id", "joined", "n_tokens"]
    doc_token = col("found")[col("step")]
    aligned_tokens = matches.select(
        "*", posexplode("tokens").alias("step", "token")
    ).select(
        *pair_keys,
        (col("at") - col("place")).alias("alignment"),
        (col("found_at") - col("origin")).alias("shift"),
        (2 * col("placeholders") > col("width")).alias("dense"),
        (col("place") + col("step")).alias("place"),
        "token.kind",
        col("token.value").alias("expected"),
        doc_token["value"].alias("filled"),
        (doc_token["length"] != col("token.length")).alias("resized"),
    )

    alignments = _filter_consistent_alignments(
        _aggregate_alignments(aligned_tokens, pair_keys), config
    )
    match_stats = alignments.select(
        *pair_keys, "changed", explode("places").alias("place")
    ).groupBy(*pair_keys)
    match_stats = match_stats.agg(
        size(collect_set("place")).cast("long").alias("matched_tokens"),
        bool_or("changed").alias("reparameterized"),
    )
    # Verbatim copies are measured in unmerged tokens only.
    match_stats = match_stats.filter(~col("joined") | col("reparameterized"))
    n_matched = col("matched_tokens")
    coverage = col("matched_tokens") / col("n_tokens")
    leaks = match_stats.filter(
        (n_matched >= config.enough_tokens) | (coverage >= config.enough_share)
    )
    details = struct(n_matched, coverage.alias("coverage"), "reparameterized")
    best_match = max_by(details, struct(coverage, ~col("joined"))).alias("fullest")
    leaks = leaks.groupBy("doc_id", "item", "item_id").agg(best_match)
    return leaks.select("doc_id", "item_id", "fullest.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document with `contaminated`, `n_items` and details of its longest leak."""
    longest_leak = F.max(
        struct("matched_tokens", "coverage", "item_id", "reparameterized")
    )
    leaks = find_leaks(docs, benchmark, config).groupBy("doc_id")
    leaks = leaks.agg(count("*").alias("n_items"), longest_leak.alias("longest"))
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "longest.item_id",
        zeroifnull("longest.matched_tokens").alias("matched_tokens"),
        zeroifnull("longest.coverage").alias("coverage"),
        coalesce("longest.reparameterized", lit(False)).alias("reparameterized"),
    )


def _aggregate_alignments(
    aligned_tokens: DataFrame, pair_keys: Sequence[str]
) -> DataFrame:
    """Count the slots and conflicts in each alignment.

    Each alignment is aggregated twice: over all windows (`whole`), and excluding dense windows,
    which are mostly placeholders. The collected sets are bounded by the item's length.
    """
    is_slot = col("kind").isin(NUMBER, UNIT, NAME)
    is_name = col("kind") == NAME

    def count_distinct_if(condition, *columns):
        return size(collect_set(when(condition, xxhash64(*columns))))

    value_conflicts = count_distinct_if(
        is_slot, "expected", "filled"
    ) - count_distinct_if(is_slot, "expected")
    name_collisions = count_distinct_if(
        is_name, "expected", "filled"
    ) - count_distinct_if(is_name, "filled")
    whole_flags = when(col("dense"), lit([True])).otherwise(lit([True, False]))
    alignments = aligned_tokens.withColumn("whole", explode(whole_flags))
    return alignments.groupBy(*pair_keys, "alignment", "whole").agg(
        collect_set("place").alias("places"),
        F.min("shift").alias("shift"),
        count_distinct_if(col("expected") == col("filled"), "place").alias("unchanged"),
        count_distinct_if(is_slot, "place").alias("slots"),
        (value_conflicts + name_collisions).alias("conflicts"),
        bool_or(col("expected") != col("filled")).alias("changed"),
        bool_or("resized").alias("resized"),
    )


def _filter_consistent_alignments(
    alignments: DataFrame, config: MatchConfig
) -> DataFrame:
    """Keep alignments that have enough unchanged tokens and stay within the conflict threshold."""
    is_conflicting = col("conflicts") > config.conflict_share * col("slots")
    # If no slot changed length, merged and unmerged tokens each expose conflicts that the other
    # misses. A match that relies on merged tokens or dense windows must be consistent in both.
    needs_cross_check = (col("joined") | col("whole")) & ~col("resized")
    offset_window = Window.partitionBy("doc_id", "item", "shift")
    fails_cross_check = bool_or(needs_cross_check & col("whole") & is_conflicting).over(
        offset_window
    )
    alignments = alignments.withColumn("refuted", needs_cross_check & fails_cross_check)
    # Dense windows alone would match any table of names and numbers.
    is_specific = ~col("whole") | (2 * col("unchanged") >= size("places"))
    return alignments.filter(is_specific & ~is_conflicting & ~col("refuted"))


def _build_bloom_filter(windows: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter over the window hashes."""
    bit_index = col("hash").bitwiseAND(_BLOOM_FILTER_BITS - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    nonzero_words = (
        windows.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(_BLOOM_FILTER_BITS // 64, "<i8")
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return one row per text, masking variant and window, passing through all columns but `text`."""
    passthrough_schema = texts.drop("text").schema

    def generate_windows(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            unmerged_tokens = _tokenize(batch["text"])
            token_streams = [
                (False, unmerged_tokens),
                (True, _merge_slot_tokens(unmerged_tokens)),
            ]
            for (is_merged, tokens), width in product(token_streams, widths):
                for starts, hashes, is_masked in _iter_masking_variants(
                    tokens, width, literal=not is_merged
                ):
                    if bloom_filter is not None:
                        bit_indices = hashes.astype(np.uint32) % _BLOOM_FILTER_BITS
                        may_match = (
                            bloom_filter.value[bit_indices >> 3] >> (bit_indices & 7)
                            & 1
                            == 1
                        )
                        starts, hashes = starts[may_match], hashes[may_match]
                    columns = {
                        name: batch[name].take(tokens.owners[starts])
                        for name in passthrough_schema.names
                    }
                    columns |= {
                        "hash": hashes.view(np.int64),
                        "joined": np.full(len(starts), is_merged),
                    }
                    yield pa.record_batch(
                        columns
                        | _build_window_columns(tokens, starts, width, is_masked)
                    )

    return texts.mapInArrow(
        generate_windows,
        f"""{passthrough_schema.toDDL()}, hash long, joined boolean, n_tokens long, place long, origin long,
        placeholders long, tokens array<struct<kind: byte, value: long, length: int>>""",
    )


def _iter_masking_variants(
    tokens: _Tokens, width: int, *, literal: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield window starts, hashes and the token mask per variant, skipping unchanged windows."""
    end_text_indices = tokens.owners[width - 1 :]
    within_text = end_text_indices == tokens.owners[: len(end_text_indices)]
    prev_hashes = None
    for max_masked_kind in (WORD, PRONOUN, NAME) if literal else (PRONOUN, NAME):
        is_masked = (tokens.kinds != WORD) & (tokens.kinds <= max_masked_kind)
        hashes = reduce_sliding_windows(
            np.where(is_masked, tokens.kinds, tokens.values), width
        )
        starts = np.flatnonzero(
            within_text
            if prev_hashes is None
            else within_text & (hashes != prev_hashes)
        )
        yield starts, hashes[starts], is_masked
        prev_hashes = hashes


def _build_window_columns(
    tokens: _Tokens, starts: np.ndarray, width: int, is_masked: np.ndarray
) -> dict:
    text_indices = tokens.owners[starts]
    token_indices = starts[:, None] + np.arange(width)
    fields = tokens.kinds.view(np.int8), tokens.values.view(np.int64), tokens.lengths
    token_structs = pa.StructArray.from_arrays(
        [field[token_indices].ravel() for field in fields], ["kind", "value", "length"]
    )
    text_starts = counts_to_offsets(tokens.counts)[text_indices]
    unmerged_offsets = counts_to_offsets(tokens.lengths)
    return {
        "n_tokens": tokens.counts[text_indices],
        "place": starts - text_starts,
        # Position in unmerged tokens, so that merged and unmerged matches can be compared.
        "origin": unmerged_offsets[starts] - unmerged_offsets[text_starts],
        "placeholders": is_masked[token_indices].sum(axis=1),
        "tokens": build_list_array(token_structs, np.full(len(starts), width)),
    }


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split texts into letter runs, numbers and unit symbols, and assign each token a slot type.

    In scripts without spaces, a run of letters can span a whole clause, so each letter is a token.
    """
    words = split_words(texts)
    normalized = pc.ascii_trim(words.vocabulary, _OUTER_PUNCTUATION)
    normalized = pc.replace_substring_regex(
        normalized, _STANDALONE_TOKEN_PATTERN, r" \1 "
    )
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    space_delimited = pc.replace_substring_regex(
        normalized.filter(has_non_alpha), _TOKEN_PATTERN, r"\1 "
    )
    subwords = split_words(
        pc.replace_with_mask(normalized, has_non_alpha, space_delimited)
    )
    lowercase_vocab = pc.utf8_lower(subwords.vocabulary)

    def match_word_list(word_list: str) -> np.ndarray:
        return pc.is_in(lowercase_vocab, pa.array(word_list.split())).to_numpy(
            zero_copy_only=False
        )

    kinds = np.full(len(lowercase_vocab), WORD, np.uint8)
    is_capitalised = pc.utf8_is_title(subwords.vocabulary).to_numpy(
        zero_copy_only=False
    )
    kinds[is_capitalised & ~match_word_list(_SENTENCE_STARTERS)] = NAME
    for kind, word_list in _SLOT_WORDS.items():
        kinds[match_word_list(word_list)] = kind
    is_numeric = pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercase_vocab, 0, 1))
    kinds[is_numeric.to_numpy(zero_copy_only=False)] = NUMBER

    tokens_per_word = subwords.counts[words.codes]
    codes = subwords.codes[
        expand_ranges(counts_to_offsets(subwords.counts)[words.codes], tokens_per_word)
    ]
    text_indices = np.repeat(words.owners, tokens_per_word)
    counts = np.bincount(text_indices, minlength=len(texts))
    has_trailing_punct = pc.not_equal(
        pc.ascii_rtrim(words.vocabulary, _OUTER_PUNCTUATION), words.vocabulary
    )
    ends_phrase = has_trailing_punct.to_numpy(zero_copy_only=False)[words.codes]
    phrase_ids = np.repeat(np.cumsum(ends_phrase) - ends_phrase, tokens_per_word)
    lengths = np.ones(len(codes), np.int32)
    return _Tokens(
        hash_strings(lowercase_vocab)[codes],
        kinds[codes],
        lengths,
        phrase_ids,
        text_indices,
        counts,
    )


def _merge_slot_tokens(tokens: _Tokens) -> _Tokens:
    """Merge each run of numbers and units, or of names, into one token. Punctuation ends a run."""
    kinds = np.where(tokens.kinds == UNIT, NUMBER, tokens.kinds)
    boundaries = find_run_boundaries(
        tokens.owners, tokens.phrases, kinds, np.cumsum(kinds == WORD)
    )
    starts = boundaries[:-1]
    lengths = np.diff(boundaries).astype(np.int32)
    # Use a distinct odd multiplier for each position in a run, so that the hash is order-sensitive.
    multipliers = (
        2 * expand_ranges(np.zeros_like(starts), lengths).astype(np.uint64) + 1
    )
    hashes = np.add.reduceat(tokens.values * multipliers, starts)
    text_indices = tokens.owners[starts]
    counts = np.bincount(text_indices, minlength=len(tokens.counts))
    return _Tokens(
        hashes, kinds[starts], lengths, tokens.phrases[starts], text_indices, counts
    )
