"""Exact top-k inner product search using a pivot-based distance index.

As in Jagadish et al., "iDistance" (2005), each vector is keyed by its nearest pivot and its
distance to that pivot. A pivot's vectors are range-partitioned by distance into *rings*, which
Spark distributes, and each task subdivides a sorted ring into thin *annuli*. The triangle
inequality gives an upper bound on every score in a ring or annulus. A query probes them in
descending order of that bound and stops once the bound falls below its current k-th best score.

Vectors have integer components, so scores and ties are exact. Pruning requires clustered data; on
uniformly distributed high-dimensional vectors, every query scans every ring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from heftcast.llm.batches import (
    Batches,
    iter_equal_runs,
    build_list_array,
    expand_ranges,
)
from heftcast.llm.frames import deduplicate_by_key
from heftcast.operators.sampling import sample_up_to
from heftcast.session import create_empty_df, materialize

_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62
_NO_SCORE, _HIGHEST_SCORE = -(2**63), 2**63 - 1
_ANNULUS_ROWS = 512
_QUERY_BATCH_SIZE = 512
_WAVE_GROWTH = 16
_LLOYD_STEPS = 8
_CELL_COLUMNS = ("ring", "part")
_HITS_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors and the ring metadata used to route queries.

    Attributes:
        entries: `ring`, `part`, `distance`, `vec_id` and `vector`. A ring that is too large for one
            task, e.g. because of many duplicate vectors, is salted into several parts.
        directory: The pivots and each ring's pivot, radii, maximum vector norm and part count.
    """

    entries: DataFrame
    directory: Broadcast


def quantize(vector: Column, scale: int = 1_024) -> Column:
    """Map each component to floor(scale * x); null if any is null, non-finite or overflows long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = 32,
    sample_rows: int = 8_192,
    ring_rows: int = 16_384,
) -> PivotIndex:
    """Build a pivot index from rows of `vec_id` and `vector`, an array of integers.

    Rows with a null id, vector or component are dropped. Duplicate ids are resolved by keeping the
    greatest vector. Shorter vectors are zero-padded.

    Args:
        sample_rows: Maximum size of the hash-based sample used to choose the pivots and ring radii.
            It also bounds the size of the directory.
        ring_rows: Approximate number of vectors a task holds in memory at once.
    """
    clean_df = _clean_vectors(vectors)
    num_rows, dim = clean_df.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    sample_table = (
        sample_up_to(clean_df, sample_rows, "vec_id").toArrow().sort_by("vec_id")
    )
    sample = _to_matrix(sample_table["vector"].combine_chunks(), dim).astype(np.float64)
    centroids = _fit_kmeans(sample, pivots) if num_rows else np.zeros((1, dim))
    nearest, distances = _find_nearest_centroids(sample, centroids)
    stride = max(1, ring_rows * len(sample) // max(num_rows, 1))
    distances_by_pivot = (
        np.sort(distances[nearest == pivot]) for pivot in range(len(centroids))
    )
    radii = [np.unique(dists[stride::stride]) for dists in distances_by_pivot]

    def assign_rings(batches: Batches) -> Batches:
        for batch in batches:
            points = _to_matrix(batch["vector"], dim).astype(np.float64)
            pivot, distance = _find_nearest_centroids(points, centroids)
            ring = pivot * (sample_rows + 1)
            for pivot_id in np.unique(pivot):
                ring[pivot == pivot_id] += np.searchsorted(
                    radii[pivot_id], distance[pivot == pivot_id]
                )
            keys = {
                "ring": ring,
                "distance": distance,
                "norm": np.linalg.norm(points, axis=1),
            }
            yield pa.record_batch(
                keys | {"vec_id": batch["vec_id"], "vector": batch["vector"]}
            )

    schema = "ring long, distance double, norm double, vec_id long, vector array<long>"
    keyed_df = materialize(clean_df.mapInArrow(assign_rings, schema))
    ring_stats_df = materialize(
        keyed_df.groupBy("ring").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
            ceil(F.count("*") / ring_rows).alias("parts"),
        )
    )
    ring_table = ring_stats_df.toArrow().sort_by("ring")
    directory = {name: ring_table[name].to_numpy() for name in ring_table.column_names}
    directory |= {"pivot": directory["ring"] // (sample_rows + 1), "pivots": centroids}
    entries = keyed_df.join(broadcast(ring_stats_df), "ring").select(
        "ring",
        pmod(xxhash64("vec_id"), "parts").alias("part"),
        "distance",
        "vec_id",
        "vector",
    )
    return PivotIndex(entries, vectors.sparkSession.sparkContext.broadcast(directory))


def search(
    index: PivotIndex, queries: DataFrame, k: int = 10, *, skip_own: bool = True
) -> DataFrame:
    """Return up to `k` highest inner products per query, breaking ties by the smaller id.

    Queries are rows of `vec_id` and `vector`, cleaned as in `build_index`. Each query probes its
    best ring first, then, in waves of increasing size, the next rings whose upper bound still
    allows a hit. Only the rings probed in a wave are shuffled, and the search ends at the first
    wave with no probes. Scores that overflow a long are clamped to its range.

    Args:
        skip_own: Exclude the indexed vector with the same id as the query.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(_clean_vectors(queries))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k_df = create_empty_df(queries.sparkSession, f"{_HITS_SCHEMA}, rank int")
    wave_start = 0
    while wave_start < len(index.directory.value["ring"]):
        wave = slice(wave_start, max(1, wave_start * _WAVE_GROWTH))
        thresholds_df = (
            top_k_df.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "bar")
        )
        probes_df = _route(
            queries.join(thresholds_df, "vec_id", "left"), index.directory, wave
        )
        # Safe to broadcast: a subset of the directory's rings, which the sample size bounds.
        probed_rings_df = materialize(probes_df.select("ring").distinct())
        if probed_rings_df.isEmpty():
            break
        entries = index.entries.join(broadcast(probed_rings_df), "ring", "left_semi")
        cells = entries.unionByName(probes_df, allowMissingColumns=True)
        cells = cells.repartition(*_CELL_COLUMNS).sortWithinPartitions(
            *_CELL_COLUMNS, asc_nulls_last("distance")
        )
        hits_df = top_k_df.drop("rank").union(
            _scan(cells, index.directory, k, skip_own)
        )
        ranked_df = hits_df.withColumn("rank", row_number().over(rank_window))
        top_k_df = materialize(ranked_df.filter(col("rank") <= k))
        wave_start = wave.stop
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return deduplicate_by_key(typed_df, "vec_id", "vector").filter(
        forall("vector", isnotnull)
    )


def _route(queries: DataFrame, directory: Broadcast, wave: slice) -> DataFrame:
    """Route each query to the wave's rings whose upper bound meets its score threshold, `bar`."""

    def select_rings(batches: Batches) -> Batches:
        rings = directory.value
        for batch in _split_query_batches(batches):
            points = _to_matrix(batch["vector"], rings["pivots"].shape[1]).astype(
                np.float64
            )
            ring_geometry = (
                rings[name] for name in ("pivots", "pivot", "inner", "outer", "longest")
            )
            bounds = _score_upper_bounds(points, *ring_geometry)
            candidates = np.argsort(-bounds, axis=1, kind="stable")[:, wave]
            thresholds = batch["bar"].fill_null(_NO_SCORE).to_numpy()
            should_probe = (
                np.take_along_axis(bounds, candidates, axis=1) >= thresholds[:, None]
            )
            selected = {
                name: rings[name][candidates[should_probe]]
                for name in ("ring", "parts")
            }
            ring_lists = build_list_array(
                pa.record_batch(selected).to_struct_array(), should_probe.sum(axis=1)
            )
            yield batch.append_column("rings", ring_lists)

    schema = "vec_id long, vector array<long>, bar long, rings array<struct<ring:long, parts:long>>"
    routed_df = materialize(queries.mapInArrow(select_rings, schema))
    probes_df = routed_df.select(*queries.columns, inline("rings"))
    part = explode(sequence(lit(0), col("parts") - 1))
    return probes_df.withColumn("part", part).drop("parts")


def _scan(cells: DataFrame, directory: Broadcast, k: int, skip_own: bool) -> DataFrame:
    """Buffer each part's vectors, presorted by distance, and stream its queries against them."""

    def scan_partition(batches: Batches) -> Batches:
        rings = directory.value
        for (ring, _), runs in groupby(
            _iter_cell_slices(batches), key=lambda run: run[0]
        ):
            pivot = rings["pivots"][
                rings["pivot"][np.searchsorted(rings["ring"], ring)]
            ]
            annuli = None
            for is_query, slices in groupby(runs, key=lambda run: run[1]):
                slices = (run[2] for run in slices)
                if not is_query:
                    annuli = _Annuli(pa.Table.from_batches(slices), pivot)
                elif annuli:
                    yield from (
                        annuli.search(batch, k, skip_own)
                        for batch in _split_query_batches(slices)
                    )

    return cells.mapInArrow(scan_partition, _HITS_SCHEMA)


class _Annuli:
    """The vectors of one ring, sorted by distance to the pivot and split into annuli."""

    def __init__(self, entries: pa.Table, pivot: np.ndarray) -> None:
        self.pivot = pivot
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _to_matrix(entries["vector"].combine_chunks(), len(pivot))
        distances = entries["distance"].to_numpy()
        self.starts = np.arange(0, len(distances), _ANNULUS_ROWS)
        self.inner, self.outer = distances[self.starts], np.maximum.reduceat(
            distances, self.starts
        )
        self.longest = np.maximum.reduceat(
            np.linalg.norm(self.vectors, axis=1), self.starts
        )

    def search(self, queries: pa.RecordBatch, k: int, skip_own: bool) -> pa.RecordBatch:
        """Return each query's local top `k` that meet its threshold, which rises during a scan."""
        points = _to_matrix(queries["vector"], len(self.pivot))
        query_ids = queries["vec_id"].to_numpy()
        thresholds = queries["bar"].fill_null(_NO_SCORE).to_numpy().copy()
        float_points = points.astype(np.float64)
        bounds = _score_upper_bounds(
            float_points, self.pivot[None], [0], self.inner, self.outer, self.longest
        )
        max_abs_scores = np.linalg.norm(float_points, axis=1).max() * self.longest
        hits = np.empty((3, 0), np.int64)
        for annulus in np.argsort(-bounds.mean(axis=0)):
            active = np.flatnonzero(bounds[:, annulus] >= thresholds)
            rows = slice(self.starts[annulus], self.starts[annulus] + _ANNULUS_ROWS)
            scores = _exact_inner_products(
                points[active], self.vectors[rows], max_abs_scores[annulus]
            )
            if skip_own:
                scores[query_ids[active, None] == self.ids[rows]] = _NO_SCORE
            if scores.shape[1] >= k:
                thresholds[active] = np.maximum(
                    thresholds[active], np.partition(scores, -k, axis=1)[:, -k]
                )
            query_idx, vec_idx = np.nonzero(
                (scores >= thresholds[active, None]) & (scores != _NO_SCORE)
            )
            hits = np.hstack(
                [
                    hits,
                    [
                        active[query_idx],
                        self.ids[rows][vec_idx],
                        scores[query_idx, vec_idx],
                    ],
                ]
            )
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
            thresholds[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
            hits = hits[:, ranks < k]
        return pa.record_batch(
            {"query_id": query_ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
        )


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute all inner products using the fastest dtype that is exact up to `max_abs_score`."""
    if max_abs_score < _EXACT_IN_DOUBLES:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    if max_abs_score < _EXACT_IN_LONGS:
        return queries @ vectors.T
    bigint_scores = queries.astype(object) @ vectors.T.astype(object)
    return bigint_scores.clip(-_HIGHEST_SCORE, _HIGHEST_SCORE).astype(np.int64)


def _score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    pivot: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Compute a score upper bound for each query and shell (ring or annulus) around a pivot.

    A vector is at least as far from the query as its shell is, and 2 q.x = |q|^2 + |x|^2 - |q-x|^2.
    It is also within the shell's outer radius r of the pivot, so q.x <= q.p + |q| r.
    """
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    pivot_dists = np.stack(
        [np.linalg.norm(queries - p, axis=1) for p in pivots], axis=1
    )[:, pivot]
    shell_dists = np.maximum(
        0, np.maximum(inner_radii - pivot_dists, pivot_dists - outer_radii)
    )
    distance_bound = (norms**2 + max_norms**2 - shell_dists**2) / 2
    cauchy_schwarz_bound = np.minimum(
        (queries @ pivots.T)[:, pivot] + norms * outer_radii, norms * max_norms
    )
    rounding_margin = 1e-9 * (norms + max_norms + outer_radii) ** 2
    return np.minimum(distance_bound, cauchy_schwarz_bound) + rounding_margin


def _iter_cell_slices(batches: Batches):
    """Yield ((ring, part), is_query, rows) for each run with the same ring, part and row type."""
    for batch in batches:
        rings = batch["ring"].to_numpy()
        parts = batch["part"].to_numpy()
        is_query = batch["distance"].is_null().to_numpy(zero_copy_only=False)
        for start, stop in iter_equal_runs(rings, parts, is_query):
            yield (rings[start], parts[start]), is_query[start], batch.slice(
                start, stop - start
            )


def _split_query_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
            yield batch.slice(start, _QUERY_BATCH_SIZE)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dim` columns.

    Truncation does not affect scores, because indexed vectors are implicitly zero beyond `dim`.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()[
        expand_ranges(np.zeros_like(lengths), lengths) < dim
    ]
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
    return nearest, np.linalg.norm(points - centroids[nearest], axis=1)


def _fit_kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with a few k-means iterations, initialized from distinct sample rows."""
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[:count]
    for _ in range(_LLOYD_STEPS):
        nearest, _ = _find_nearest_centroids(sample, centroids)
        centroids = np.stack(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids
