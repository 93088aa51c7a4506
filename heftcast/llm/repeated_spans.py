"""Deduplicate repeated substrings by ranking corpus suffixes with distributed prefix doubling.

Documents are concatenated in `doc_id` order. The *rank* of a position at length h is the first
position at which the same h bytes start. Each iteration pairs the ranks at p and p + h, sorts the
pairs in Spark, and assigns equal pairs the same rank for length 2h. Iteration stops when all
suffixes are unique or `min_length` is reached. A position whose rank differs from the position
itself then starts a repeated substring.

One row per byte would shuffle many times the corpus size in every iteration. Three optimizations
avoid this without changing the result:

- Identical documents are ranked once, and segments known to be unique are skipped.
- The initial doublings, up to `seed_length`, identify pairs by 64-bit hashes within a task. Only
  the resulting seeds are sorted across the cluster.
- Within a repeat, rank and position increase together, so ranks are run-length encoded: `length`
  positions from `start` have rank `position - shift`. Elsewhere, rank equals position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from heftcast.llm.batches import (
    Batches,
    split_batches_by_size,
    iter_equal_runs,
    build_list_array,
    counts_to_offsets,
    reduce_sliding_windows,
    find_run_boundaries,
    expand_ranges,
)
from heftcast.llm.frames import (
    ScratchStorage,
    join_on_doc_id,
    integer_divide,
    select_clean_texts,
)
from heftcast.operators.joins import join_with_aggregate
from heftcast.operators.ordering import with_cumulative_offset

# Rank pairs are grouped into tiles of this many ranks, which bounds the distinct runs per group.
_TILE_SIZE = 128
_SEEDS_PER_BUCKET = 2**20
_HASH_BATCH_SIZE = 2**17
_POSITION_BITS = np.uint64(32)


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Match threshold and partitioning settings. Only `min_length` affects the result.

    Attributes:
        min_length: Minimum length in bytes of a repeated substring.
        seed_length: Prefix length at which ranks are first compared across the cluster.
        block_bytes: Size of the corpus block that a task holds in memory at once.
        waves: Maximum number of passes used to sort the seeds. More passes lower peak disk usage.
    """

    min_length: int = 100
    seed_length: int = 25
    block_bytes: int = 2**21
    waves: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.seed_length <= self.min_length <= self.block_bytes <= 2**30:
            raise ValueError(
                "need 1 <= seed_length <= min_length <= block_bytes <= 2**30"
            )


def remove_repeated_spans(
    docs: DataFrame, config: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Remove every `min_length`-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by offset. Matches may overlap, never cross document
    boundaries, and are evaluated against the original input. Texts shorter than `min_length` are
    left unchanged.

    Returns:
        `doc_id`, `n_bytes`, `spans` (maximal removed ranges, as `[start, stop)`) and `kept` (the
        remaining bytes). A span may split a multi-byte character; `make_valid_utf8` repairs this.
    """
    corpus = select_clean_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    n_bytes = F.length("data").cast("long")
    digest = unhex(sha2("data", 256))
    doc_stats = corpus.select(
        "doc_id", n_bytes.alias("n_bytes"), digest.alias("digest")
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        doc_stats = scratch.keep(doc_stats.filter(col("n_bytes") >= config.min_length))
        distinct_docs = doc_stats.groupBy("digest", "n_bytes").agg(
            F.min("doc_id").alias("doc_id")
        )
        # A separator position after each document has a unique rank, so matches cannot cross it.
        doc_offsets = with_cumulative_offset(
            distinct_docs.drop("digest"), ["doc_id"], col("n_bytes") + 1
        )
        doc_offsets = scratch.keep(doc_offsets)
        chunks = _split_into_blocks(
            join_on_doc_id(corpus, doc_offsets.drop("n_bytes")), config
        )
        ranks = _compute_seed_ranks(
            scratch.keep(_discard_unique_windows(chunks, config, scratch)),
            config,
            scratch,
        )
        prefix_length = config.seed_length
        while prefix_length < config.min_length and not ranks.isEmpty():
            offset = min(prefix_length, config.min_length - prefix_length)
            ranks = scratch.keep(
                _rerank(scratch.keep(_build_rank_pairs(ranks, offset, config)), offset)
            )
            prefix_length += offset
        full_span = array(struct(lit(0).alias("start"), col("n_bytes").alias("stop")))
        duplicates = doc_stats.join(doc_offsets, "doc_id", "left_anti").select(
            "doc_id", full_span
        )
        annotated = join_on_doc_id(
            corpus,
            _find_repeated_spans(ranks, doc_offsets, config).union(duplicates),
            "left",
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return annotated.mapInArrow(_remove_spans, schema)


def _explode_blocks(first: Column, last: Column, block_size: int) -> Column:
    """Explode an inclusive position range into one row per block it overlaps."""
    return explode(
        sequence(
            integer_divide(greatest(first, lit(0)), block_size),
            integer_divide(last, block_size),
        )
    )


def _split_into_blocks(docs: DataFrame, config: PrefixDoublingConfig) -> DataFrame:
    """Split documents at block boundaries; each chunk holds every window starting in its block."""
    position = col("position")
    block_size = config.block_bytes
    last_window = position + F.length("data") - config.min_length

    def build_chunk(block: Column) -> Column:
        start = greatest(position, block * block_size)
        length = (
            least(last_window, (block + 1) * block_size - 1) - start + config.min_length
        )
        data = substring("data", start - position + 1, length)
        return struct(block.alias("block"), start.alias("start"), data.alias("data"))

    blocks = sequence(
        integer_divide(position, block_size), integer_divide(last_window, block_size)
    )
    return docs.select(inline(transform(blocks, build_chunk)))


def _discard_unique_windows(
    chunks: DataFrame, config: PrefixDoublingConfig, scratch: ScratchStorage
) -> DataFrame:
    """Return one row per block with the segments that may still contain repeated windows.

    Each window is anchored at its minimizer: the lowest-hash substring of two fifths its length.
    Equal windows have equal anchors, so windows whose anchor occurs only once are unique.
    """
    window_size = config.min_length
    block_size = config.block_bytes
    anchor_length = (2 * window_size + 4) // 5

    def compute_anchors(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "data", _HASH_BATCH_SIZE):
            lengths = pc.binary_length(batch["data"]).to_numpy()
            offsets = counts_to_offsets(lengths)
            hashes = reduce_sliding_windows(
                _concat_binary_column(batch["data"]).astype(np.uint64), anchor_length
            )
            sort_keys = hashes << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchor_indices = reduce_sliding_windows(
                sort_keys, window_size - anchor_length + 1, np.minimum
            ).astype(np.uint32)
            window_starts = expand_ranges(offsets[:-1], lengths - window_size + 1)
            run_bounds = find_run_boundaries(anchor_indices[window_starts])
            run_starts = window_starts[run_bounds[:-1]]
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            starts = (
                batch["start"].to_numpy()[row_indices]
                + run_starts
                - offsets[row_indices]
            )
            # Pack the start and the window count into one integer to halve the shuffle size.
            spans = starts * window_size + np.diff(run_bounds) - 1
            yield pa.record_batch(
                {
                    "anchor": hashes[anchor_indices[run_starts]].view(np.int64),
                    "span": spans,
                }
            )

    def extract_segments(block_chunks: pa.Table, unique_spans: pa.Table) -> pa.Table:
        block_chunks = block_chunks.sort_by("start")
        block = block_chunks["block"][0].as_py()
        starts = block_chunks["start"].to_numpy() - block * block_size
        lengths = pc.binary_length(block_chunks["data"]).to_numpy()
        run_starts, extra_windows = np.divmod(
            unique_spans["span"].to_numpy(), window_size
        )
        candidate_mask = _coverage_mask(starts, lengths - window_size + 1, block_size)
        candidate_mask &= ~_coverage_mask(
            run_starts - block * block_size, extra_windows + 1, block_size
        )
        run_starts, run_lengths = _find_true_runs(candidate_mask)
        byte_mask = _coverage_mask(
            run_starts, run_lengths + window_size - 1, block_size + window_size
        )
        data = _concat_binary_column(block_chunks["data"])[
            byte_mask[_coverage_mask(starts, lengths, block_size + window_size)]
        ]
        run_starts, run_lengths = _find_true_runs(byte_mask)
        row = {
            "block": [block],
            "starts": [run_starts],
            "lengths": [run_lengths],
            "size": [len(data)],
        }
        return pa.table(row | {"data": [data.tobytes()]})

    anchor_counts = chunks.mapInArrow(
        compute_anchors, "anchor long, span long"
    ).groupBy("anchor")
    anchor_counts = anchor_counts.agg(
        count("*").alias("uses"), F.min("span").alias("span")
    )
    unique_spans = scratch.keep(anchor_counts.filter(col("uses") == 1).select("span"))
    unique_spans = unique_spans.withColumn(
        "block", integer_divide(col("span"), window_size * block_size)
    )
    schema = (
        "block long, starts array<long>, lengths array<long>, size long, data binary"
    )
    cogrouped = chunks.groupBy("block").cogroup(unique_spans.groupBy("block"))
    return cogrouped.applyInArrow(extract_segments, schema).filter(col("size") > 0)


def _compute_seed_ranks(
    segments: DataFrame, config: PrefixDoublingConfig, scratch: ScratchStorage
) -> DataFrame:
    """Compute run-length encoded ranks at `seed_length`.

    Seeds are deduplicated within each block to avoid hot keys. They are shuffled to hash buckets
    as packed arrays, and their first positions are shuffled back to the source blocks.
    """
    block_size = config.block_bytes
    total_bytes = segments.agg(F.sum("size")).first()[0] or 0
    num_waves = min(config.waves, total_bytes // (8 * block_size) + 1)
    num_buckets = total_bytes // (num_waves * _SEEDS_PER_BUCKET) + 1

    def bucket_seeds(wave: int):
        def emit_distinct_seeds(batches: Batches) -> Batches:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                seeds, positions = _hash_seeds(row, config)
                in_wave = seeds % num_waves == wave
                seeds, positions, first_positions = _sort_with_first_positions(
                    seeds[in_wave], positions[in_wave]
                )
                seeds = seeds[positions == first_positions]
                positions = positions[positions == first_positions]
                bucket_ids = (
                    (seeds >> _POSITION_BITS) * np.uint64(num_buckets)
                ) >> _POSITION_BITS
                packed = _pack_by_target(
                    "bucket", bucket_ids, seeds=seeds, places=positions.astype(np.int32)
                )
                block = pa.repeat(row["block"][0], packed.num_rows)
                yield from packed.append_column("block", block).to_batches()

        schema = "bucket long, seeds binary, places binary, block long"
        return segments.mapInArrow(emit_distinct_seeds, schema)

    def rank_bucket(packed: pa.Table) -> pa.Table:
        counts = pc.binary_length(packed["seeds"]).to_numpy() // 8
        # Use a stride of two blocks: seeds can start past their block's end but must map back to it.
        addresses = np.repeat(packed["block"].to_numpy() * 2 * block_size, counts)
        addresses += _concat_binary_column(packed["places"]).view(np.int32)
        _, addresses, first_addresses = _sort_with_first_positions(
            _concat_binary_column(packed["seeds"]).view(np.uint64), addresses
        )
        repeat_indices = np.flatnonzero(addresses != first_addresses)
        repeat_indices = repeat_indices[np.argsort(addresses[repeat_indices])]
        blocks, positions = np.divmod(addresses[repeat_indices], 2 * block_size)
        first_blocks, first_positions = np.divmod(
            first_addresses[repeat_indices], 2 * block_size
        )
        shifts = (blocks - first_blocks) * block_size + positions - first_positions
        return _pack_by_target(
            "block", blocks, places=positions.astype(np.int32), shifts=shifts
        )

    def build_rank_runs(row: pa.Table, matches: pa.Table) -> pa.Table:
        _, positions, first_positions = _sort_with_first_positions(
            *_hash_seeds(row, config)
        )
        shifts = np.zeros(block_size + config.min_length, np.int64)
        matched_positions = _concat_binary_column(matches["places"]).view(np.int32)
        shifts[matched_positions] = _concat_binary_column(matches["shifts"]).view(
            np.int64
        )
        shifts[positions] = positions - first_positions + shifts[first_positions]
        run_bounds = find_run_boundaries(shifts)
        starts = row["block"][0].as_py() * block_size + run_bounds[:-1]
        ranks = pa.table(
            {
                "start": starts,
                "length": np.diff(run_bounds),
                "shift": shifts[run_bounds[:-1]],
            }
        )
        return ranks.filter(pc.field("shift") != 0)

    schema = "block long, places binary, shifts binary"
    wave_results = (
        bucket_seeds(wave).groupBy("bucket").applyInArrow(rank_bucket, schema)
        for wave in range(num_waves)
    )
    matches = reduce(DataFrame.union, map(scratch.keep, wave_results))
    cogrouped = segments.groupBy("block").cogroup(matches.groupBy("block"))
    return scratch.keep(
        cogrouped.applyInArrow(build_rank_runs, "start long, length long, shift long")
    )


def _build_rank_pairs(
    ranks: DataFrame, offset: int, config: PrefixDoublingConfig
) -> DataFrame:
    """Build runs of (rank at p, rank at p + offset) pairs, encoded as `rank` and `rank + gap`.

    Positions where both halves are first occurrences keep their rank and are omitted.
    """
    block_size = config.block_bytes

    def pair_ranks(runs: pa.Table) -> pa.Table:
        block_start = runs["block"][0].as_py() * block_size
        starts = runs["start"].to_numpy() - block_start
        stops = np.minimum(starts + runs["length"].to_numpy(), block_size + offset)
        starts = np.maximum(starts, 0)
        shifts = np.zeros(block_size + offset, np.int64)
        positions = expand_ranges(starts, stops - starts)
        shifts[positions] = np.repeat(runs["shift"].to_numpy(), stops - starts)
        run_bounds = find_run_boundaries(shifts[:block_size], shifts[offset:])
        run_starts = run_bounds[:-1]
        left_shifts = shifts[run_starts]
        right_shifts = shifts[run_starts + offset]
        pairs = {
            "start": block_start + run_starts,
            "length": np.diff(run_bounds),
            "rank": block_start + run_starts - left_shifts,
            "gap": offset + left_shifts - right_shifts,
        }
        return pa.table(pairs).filter((left_shifts != 0) | (right_shifts != 0))

    last_position = col("start") + col("length") - 1
    block_runs = ranks.withColumn(
        "block", _explode_blocks(col("start") - offset, last_position, block_size)
    )
    schema = "start long, length long, rank long, gap long"
    return block_runs.groupBy("block").applyInArrow(pair_ranks, schema)


def _rerank(pairs: DataFrame, offset: int) -> DataFrame:
    """Rank each pair by the position of its first occurrence.

    Two runs contain equal pairs where their gaps match and their rank ranges overlap. Within the
    overlap, the run with the smallest `lead` (position minus rank) occurs first. Duplicate runs are
    pre-aggregated, so group size is bounded by the tile however many documents share a passage.
    """
    pairs = pairs.withColumn("lead", col("start") - col("rank"))
    # If the halves' first occurrences are `offset` apart, the pair also first occurs there.
    resolved = pairs.filter(col("gap") == offset).select("start", "length", "lead")

    rank = col("rank")
    rank_end = col("rank") + col("length")
    tile = col("tile")
    tiled = pairs.filter(col("gap") != offset).withColumn(
        "tile", _explode_blocks(rank, rank_end - 1, _TILE_SIZE)
    )
    tiled = tiled.select(
        "gap",
        "tile",
        greatest(rank, tile * _TILE_SIZE).alias("low"),
        least(rank_end, (tile + 1) * _TILE_SIZE).alias("high"),
        "lead",
    )
    distinct_runs = tiled.groupBy("gap", "tile", "low", "high")
    distinct_runs = distinct_runs.agg(
        F.min("lead").alias("lead"), count("*").alias("uses")
    )
    groups = distinct_runs.groupBy("gap", "tile").agg(
        collect_list(struct("low", "high", "lead")).alias("runs"),
        F.sum("uses").alias("uses"),
    )
    boundaries = sort_array(array_union("runs.low", "runs.high"))
    groups = groups.filter(col("uses") > 1).withColumn("cuts", boundaries)

    def build_interval(boundary: Column, index: Column) -> Column:
        covering_runs = F.filter(
            "runs", lambda run: (run["low"] <= boundary) & (boundary < run["high"])
        )
        min_lead = array_min(covering_runs["lead"]).alias("least")
        return struct(
            boundary.alias("since"), get("cuts", index + 1).alias("until"), min_lead
        )

    intervals = groups.select("gap", "tile", inline(transform("cuts", build_interval)))
    low = greatest("low", "since")
    high = least("high", "until")
    joined = join_with_aggregate(tiled, intervals.hint("merge"), ["gap", "tile"])
    repeats = joined.filter((low < high) & (col("lead") > col("least")))
    reranked = repeats.select(low + col("lead"), high - low, col("lead") - col("least"))
    return resolved.union(reranked).toDF("start", "length", "shift")


def _find_repeated_spans(
    ranks: DataFrame, doc_offsets: DataFrame, config: PrefixDoublingConfig
) -> DataFrame:
    """Return the byte ranges of each document's repeated windows. Ranges may still overlap."""
    block_size = config.block_bytes

    def map_runs_to_docs(runs: pa.Table, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("position")
        starts = runs["start"].to_numpy()
        starts, stops = _merge_ranges(
            starts, starts + runs["length"].to_numpy() + config.min_length - 1
        )
        doc_starts = docs["position"].to_numpy()
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        spans = {
            "start": starts - doc_starts[doc_indices],
            "stop": stops - doc_starts[doc_indices],
        }
        return pa.table({"doc_id": docs["doc_id"].take(doc_indices)} | spans)

    position = col("position")
    runs = ranks.withColumn("block", integer_divide(col("start"), block_size)).groupBy(
        "block"
    )
    docs = doc_offsets.withColumn(
        "block", _explode_blocks(position, position + col("n_bytes"), block_size)
    )
    spans = runs.cogroup(docs.groupBy("block"))
    spans = spans.applyInArrow(map_runs_to_docs, "doc_id long, start long, stop long")
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "data"):
        lengths = pc.binary_length(batch["data"]).to_numpy().astype(np.int64)
        doc_starts, spans = counts_to_offsets(lengths + 1), batch["spans"].flatten()
        span_offsets = np.repeat(
            doc_starts[:-1], pc.list_value_length(batch["spans"]).fill_null(0)
        )
        starts, stops = _merge_ranges(
            *(spans.field(name).to_numpy() + span_offsets for name in ("start", "stop"))
        )
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        data = _concat_binary_column(batch["data"])
        retained_bytes = data[
            ~_coverage_mask(starts - doc_indices, stops - starts, len(data))
        ]
        removed_counts = np.bincount(doc_indices, stops - starts, len(lengths)).astype(
            np.int64
        )
        split_points = np.cumsum(lengths - removed_counts)[:-1]
        span_bounds = [
            starts - doc_starts[doc_indices],
            stops - doc_starts[doc_indices],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": lengths,
                "spans": build_list_array(
                    pa.StructArray.from_arrays(span_bounds, ["start", "stop"]),
                    np.bincount(doc_indices, minlength=len(lengths)),
                ),
                "kept": [
                    doc_bytes.tobytes()
                    for doc_bytes in np.split(retained_bytes, split_points)
                ],
            }
        )


def _hash_seeds(
    row: pa.RecordBatch | pa.Table, config: PrefixDoublingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and block-relative position of every seed in one row of segments."""
    starts, lengths = (row[name][0].values.to_numpy() for name in ("starts", "lengths"))
    hashes = reduce_sliding_windows(
        _concat_binary_column(row["data"]).astype(np.uint64), config.seed_length
    )
    counts = lengths - config.seed_length + 1
    return hashes[
        expand_ranges(counts_to_offsets(lengths)[:-1], counts)
    ], expand_ranges(starts, counts)


def _sort_with_first_positions(
    seeds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted seeds, their positions, and the position of each one's first occurrence."""
    order = np.argsort(seeds)
    seeds, positions = seeds[order], positions[order]
    run_bounds = find_run_boundaries(seeds)
    return (
        seeds,
        positions,
        np.repeat(np.minimum.reduceat(positions, run_bounds[:-1]), np.diff(run_bounds)),
    )


def _pack_by_target(
    target_column: str, targets: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Build one row per run of equal targets, with its slice of each array packed as bytes."""
    runs = list(iter_equal_runs(targets))
    columns = {
        target_column: pa.array([int(targets[start]) for start, _ in runs], pa.int64())
    }
    for name, values in arrays.items():
        columns[name] = pa.array(
            [values[start:stop].tobytes() for start, stop in runs], pa.binary()
        )
    return pa.table(columns)


def _concat_binary_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        stops[:-1][has_gap], stops[-1:]
    )


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    edges = np.stack(_merge_ranges(starts, starts + lengths), axis=1).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_bounds = find_run_boundaries(mask)
    is_true_run = mask[run_bounds[:-1]]
    return run_bounds[:-1][is_true_run], np.diff(run_bounds)[is_true_run]
