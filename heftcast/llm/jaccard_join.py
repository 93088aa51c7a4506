"""Exact similarity self-join of documents by Jaccard distance between their shingle sets.

Pivots partition each region into Voronoi cells. By the triangle inequality, a document can have a
match in another cell only if that cell's pivot is at most twice the join radius farther away than its
own pivot, so it is replicated to such cells. Cells are split recursively until each fits in one task.

Pivots cannot separate unrelated documents, whose pairwise distances are all close to 1 and which
therefore all lie on cell boundaries. The initial regions are instead built by *prefix filtering* on
each document's rarest shingles, which guarantees that no matching pair spans two regions.

Shingles are identified by 64-bit hashes. Identical shingle sets are deduplicated before the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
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
from heftcast.llm.components import connected_components
from heftcast.llm.frames import (
    ScratchStorage,
    join_on_doc_id,
    integer_divide,
    select_clean_texts,
)
from heftcast.operators.joins import join_with_aggregate
from heftcast.session import materialize

# A split must leave at most this fraction of a region's pairs to justify the replication cost.
_SPLIT_SHARE_THRESHOLD = 0.8
# Each level uses one bit of the `visits` bitmask, and tiling uses the next two bits.
_MAX_LEVELS = 60
# The fraction of shingles sampled for the uniqueness check is the join radius plus this margin.
_PROBE_MARGIN = 0.12
_MAX_MATRIX_CELLS = 2**22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold above 0, up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparison at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's `size` shingles that a matching set can be missing."""
        numerator, denominator = self.ratio
        return integer_divide(
            size.cast("long") * (denominator - numerator), denominator
        )


@dataclass(frozen=True)
class RegionConfig:
    """Tuning parameters for region partitioning. They do not affect the result.

    Attributes:
        pivots: Number of pivots sampled per region and level.
        max_documents: Maximum number of documents in a region joined by a single task.
        max_shingles: Maximum number of shingles in a region joined by a single task.
    """

    pivots: int = 4
    max_documents: int = 1_024
    max_shingles: int = 2**20

    def tasks(self) -> Column:
        """Return an aggregate expression for a region's size as a multiple of one task's capacity."""
        load = greatest(
            count("*") / self.max_documents, F.sum("size") / self.max_shingles
        )
        return least(ceil(load), ceil(count("*") / 2))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and compute its exact number of matches.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
    length produces a single shingle of all its words. A text without words matches nothing.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the smallest id in the document's connected
        component) and `n_links` (the number of direct matches, including exact duplicates).
    """
    texts = select_clean_texts(docs)
    with ScratchStorage(docs.sparkSession) as scratch:
        doc_digests, distinct_sets, candidates = _prefilter_candidates(
            texts, similarity, scratch
        )
        members = scratch.keep(
            _compute_shingles(join_on_doc_id(texts, candidates), similarity, "copies")
        )
        members = join_on_doc_id(
            members, _assign_initial_regions(members, similarity, scratch)
        )
        members = _partition_by_pivots(members, similarity, regions, scratch)
        matches = scratch.keep(_join_regions(members, similarity))
        roots = connected_components(matches.select("doc_id", "root"), scratch).toDF(
            "doc_id", "root"
        )
        link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
        clusters = (
            distinct_sets.join(roots, "doc_id", "left")
            .join(link_counts, "doc_id", "left")
            .select(
                "digest",
                coalesce("root", "doc_id").alias("root"),
                (zeroifnull("links") + col("copies") - 1).alias("links"),
            )
        )
        return materialize(
            doc_digests.join(clusters, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("root", "doc_id").alias("component_id"),
                zeroifnull("links").alias("n_links"),
            )
        )


def _compute_shingles(
    texts: DataFrame,
    similarity: SimilarityConfig,
    *passthrough_cols: str,
    share: float = 1,
) -> DataFrame:
    """Compute each shingle set's `size` and `digest`, and its `shingles` in the lowest `share` of hash space."""
    width = similarity.shingle_words
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    passthrough_schema = texts.select("doc_id", *passthrough_cols).schema

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            # Zero-pad each text so that one shorter than the shingle length still yields a shingle.
            starts = counts_to_offsets(words.counts + width - 1)
            word_hashes = np.zeros(starts[-1], np.uint64)
            positions = expand_ranges(starts[:-1], words.counts)
            word_hashes[positions] = hash_strings(words.vocabulary)[words.codes]
            shingle_hashes = reduce_sliding_windows(word_hashes, width)
            stops = starts[:-1] + np.maximum(
                words.counts - width + 1, np.minimum(words.counts, 1)
            )
            shingle_sets = [
                _unique_hashes(shingle_hashes[span])
                for span in map(slice, starts, stops)
            ]
            samples = [
                hashes[: np.searchsorted(hashes, max_hash, "right")]
                for hashes in shingle_sets
            ]
            sample_sizes = [len(sample) for sample in samples]
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | {
                    "size": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "shingles": build_list_array(
                        np.concatenate(samples).view(np.int64), sample_sizes
                    ),
                }
            )

    schema = (
        f"{passthrough_schema.toDDL()}, size long, digest binary, shingles array<long>"
    )
    return texts.mapInArrow(shingle_batches, schema)


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def _prefilter_candidates(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchStorage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document digests, the distinct sets with their smallest id, and the candidate sets.

    Shingles in a fixed fraction of the hash space are counted across the corpus. A set with more
    unique shingles than a match can be missing cannot match any other set. This prunes most sets.
    """
    sample_fraction = 1 - similarity.threshold + _PROBE_MARGIN
    with ScratchStorage(texts.sparkSession) as sample_scratch:
        samples = sample_scratch.keep(
            _compute_shingles(texts, similarity, share=sample_fraction)
        )
        doc_digests = scratch.keep(samples.drop("shingles"))
        distinct_sets = doc_digests.filter(col("size") > 0).groupBy("digest", "size")
        distinct_sets = scratch.keep(
            distinct_sets.agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        set_samples = join_on_doc_id(
            samples.select("doc_id", "shingles"), distinct_sets.select("doc_id")
        )
        doc_freqs = set_samples.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        doc_freqs = doc_freqs.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_counts = doc_freqs.filter(col("holders") == 1).groupBy("doc_id").count()
        may_match = zeroifnull("count") <= similarity.spare(col("size"))
        candidates = distinct_sets.join(unique_counts, "doc_id", "left").filter(
            may_match
        )
        return (
            doc_digests,
            distinct_sets,
            scratch.keep(candidates.select("doc_id", "copies")),
        )


def _assign_initial_regions(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchStorage
) -> DataFrame:
    """Use prefix filtering to assign an initial `region` to every set with a potential match.

    Under a global shingle order, matching sets share at least one of their first `spare + 1`
    shingles. Shingles are ordered rarest first, so boilerplate does not connect unrelated documents.
    """
    with ScratchStorage(members.sparkSession) as prefix_scratch:
        postings = members.select(
            "doc_id", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = prefix_scratch.keep(
            postings.groupBy("shingle").count().filter(col("count") > 1)
        )
        by_frequency = sort_array(collect_list(struct("count", "shingle"))).alias(
            "shared"
        )
        sets = (
            postings.join(shared_shingles.hint("merge"), "shingle")
            .groupBy("doc_id", "size")
            .agg(by_frequency)
        )
        n_unique = col("size") - F.size("shared")
        prefix_length = greatest(
            similarity.spare(col("size")) + 1 - n_unique, lit(0)
        ).cast("int")
        prefixes = explode(F.slice("shared.shingle", 1, prefix_length)).alias("shingle")
        prefixes = prefix_scratch.keep(sets.select("doc_id", prefixes))
        min_doc_ids = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("first"))
        edges = join_with_aggregate(prefixes, min_doc_ids, "shingle").drop("shingle")
        components = connected_components(edges, scratch)
    return components.union(components.select("root", "root").distinct()).toDF(
        "doc_id", "region"
    )


def _partition_by_pivots(
    members: DataFrame,
    similarity: SimilarityConfig,
    regions: RegionConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Partition each region by pivots, recursing into cells that are too large for one task.

    The `visits` bitmask records the levels at which a member was replicated. Two members are
    compared only where their bitmasks are disjoint, which holds in exactly one final region.
    """
    columns = ["region", "doc_id", "copies", "size", "shingles", "visits"]
    pending = members.withColumn("visits", lit(0).cast("long")).select(*columns)
    leaf_dfs = []
    for level in range(_MAX_LEVELS):
        assignments = scratch.keep(_locate(pending, similarity, regions, level))
        cell_plan = scratch.keep(
            _plan_cells(assignments, regions, last=level == _MAX_LEVELS - 1)
        )
        cell_members = assignments.withColumn("cell", explode("cells")).join(
            cell_plan, ["region", "cell"]
        )
        is_replica = col("cell") != col("cells")[0]
        cell_members = cell_members.filter(col("divided") | ~is_replica).withColumns(
            {
                "region": col("next_region"),
                "visits": col("visits") + when(is_replica, 1 << level).otherwise(0),
            }
        )
        leaf_dfs.append(
            _tile_dense_regions(cell_members.filter(~col("recurse"))).select(
                "tile", *columns
            )
        )
        if cell_plan.filter("recurse").isEmpty():
            break
        pending = cell_members.filter("recurse").select(*columns)
    return reduce(DataFrame.union, leaf_dfs)


def _locate(
    members: DataFrame, similarity: SimilarityConfig, regions: RegionConfig, level: int
) -> DataFrame:
    """Add `cells`: the nearest pivot's cell, then any higher-numbered cells within replication distance."""
    sample_key = xxhash64("doc_id", lit(level))
    sampled_pivots = members.groupBy("region", pmod(sample_key, lit(regions.pivots)))
    sampled_pivots = sampled_pivots.agg(min_by("shingles", sample_key).alias("pivot"))
    pivots = sampled_pivots.groupBy("region").agg(
        sort_array(collect_list("pivot")).alias("pivots")
    )

    def jaccard_distance(pivot: Column) -> Column:
        union_size = F.size(array_union("shingles", pivot))
        return 2 - (col("size") + F.size(pivot)) / union_size

    with_distances = join_with_aggregate(members, pivots.hint("merge"), "region")
    with_distances = with_distances.withColumn(
        "distances", transform("pivots", jaccard_distance)
    )
    min_distance = array_min("distances")
    max_distance = min_distance + 2 * (1 - similarity.threshold) + _ROUNDING_TOLERANCE
    candidate_cells = sequence(
        array_position("distances", min_distance).cast("int"), F.size("distances")
    )
    cells = F.filter(
        candidate_cells, lambda cell: element_at("distances", cell) <= max_distance
    )
    return with_distances.withColumn("cells", cells).drop("pivots", "distances")


def _plan_cells(
    assignments: DataFrame, regions: RegionConfig, *, last: bool
) -> DataFrame:
    """Decide whether to split each region and which of its cells need further partitioning."""
    cell_members = assignments.select(
        "region", "size", posexplode("cells").alias("rank", "cell")
    )
    # A member's primary cell has rank 0. Also count that row under cell 0, the unsplit region.
    region_members = cell_members.filter(col("rank") == 0).withColumn("cell", lit(0))
    cell_stats = cell_members.union(region_members).groupBy("region", "cell")
    cell_stats = cell_stats.agg(
        F.pow(count("*"), 2).alias("pairs"), regions.tasks().alias("tasks")
    )
    is_whole_region = col("cell") == 0
    region_plan = cell_stats.groupBy("region").agg(
        (F.sum("pairs") <= (1 + _SPLIT_SHARE_THRESHOLD) * F.max("pairs")).alias(
            "divided"
        ),
        F.max(when(is_whole_region, col("tasks"))).alias("all_tasks"),
        collect_list(when(~is_whole_region, struct("cell", "tasks"))).alias("cells"),
    )
    is_split = col("divided")
    return region_plan.select("*", inline("cells")).select(
        "region",
        "cell",
        "divided",
        xxhash64("region", when(is_split, col("cell")).otherwise(0)).alias(
            "next_region"
        ),
        when(is_split, col("tasks")).otherwise(col("all_tasks")).alias("tasks"),
        (is_split & (col("tasks") > 1) & lit(not last)).alias("recurse"),
    )


def _tile_dense_regions(members: DataFrame) -> DataFrame:
    """Split oversized regions that are too dense for pivots into blocks, with one tile per block pair."""
    block = pmod(F.hash("doc_id"), col("tasks"))
    other_block = col("other")
    side_bit = (
        when(block < other_block, 1 << _MAX_LEVELS)
        .when(block > other_block, 2 << _MAX_LEVELS)
        .otherwise(0)
    )
    tile_id = least(block, other_block) * col("tasks") + greatest(block, other_block)
    replicas = members.withColumn("other", explode(sequence(lit(0), col("tasks") - 1)))
    return replicas.withColumns({"tile": tile_id, "visits": col("visits") + side_bit})


def _join_regions(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Self-join each region's tiles, returning each matched member's local link count and component root."""
    numerator, denominator = similarity.ratio

    def join_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        doc_ids, copies, sizes, visits = (
            table[name].to_numpy() for name in ("doc_id", "copies", "size", "visits")
        )
        intersections = _intersection_sizes(
            pc.list_flatten(table["shingles"]).to_numpy(), sizes
        )
        adjacency = (numerator + denominator) * intersections >= numerator * (
            sizes[:, None] + sizes
        )
        adjacency &= (visits[:, None] & visits) == 0
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ copies
        result = pa.table(
            {
                "doc_id": doc_ids,
                "links": link_counts,
                "root": doc_ids[_label_components(adjacency)],
            }
        )
        return result.filter(link_counts > 0)

    schema = "doc_id long, links long, root long"
    return members.groupBy("region", "tile").applyInArrow(join_tile, schema)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Multiply the sets' incidence matrix by its transpose, one chunk of shared shingles at a time."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_boundaries(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[rows[offsets[start] : offsets[start] + len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = node, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
