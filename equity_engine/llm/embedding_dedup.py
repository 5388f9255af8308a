"""Find near-duplicate embeddings using a subspace pigeonhole join with no false negatives.

Unit vectors with a cosine similarity of at least t are within a squared distance of 2 - 2t. After rotating
the vectors and splitting their coordinates into small blocks, at least one block must contribute no more
than its proportional share of that distance. Each block is range-joined with its share as the distance
bound, and the candidate pairs are verified exactly.

Each block's subspace is partitioned into cells with equal row counts. A task joins two cells and receives
only the vectors from each that are within range of the other. Dense clusters of near-duplicates are
partitioned across cells like any other vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.batches import broadcast_with_classes
from equity_engine.llm.components import (
    PARTIAL_COMPONENTS_SCHEMA,
    PartialComponents,
    merge_partial_components,
)
from equity_engine.llm.frames import with_group_aggregates
from equity_engine.llm.vectors import deduplicate_embeddings, to_padded_matrix
from equity_engine.operators.joins import join_skewed
from equity_engine.workspace import materialize

# Rotated coordinates are quantized to this many steps per unit. Squared distances are then exact even in
# float32, so all tasks agree on the first block in which a pair matches, and only that block emits the pair.
_QUANTIZATION_SCALE = 1024
_SAMPLES_PER_CELL = 64
_PAIRS_PER_CHUNK = 1 << 19
_VALUES_PER_BATCH = 1 << 21
_TILE_KEYS = ["width", "block", "low_cell", "high_cell"]
_TILE_SCHEMA = (
    "width long, block long, low_cell long, high_cell long, "
    "cell long, node long, copies long, point binary, vector binary"
)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    block_dimensions: int = 8,
    cell_rows: int = 16384,
    sample_rows: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings by linking all pairs with a cosine similarity of at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``, one row per id. ``component_id`` is the smallest id in
    the connected component, and that row is marked ``kept``. The other arguments only affect performance:
    a task holds about twice ``cell_rows`` vectors, and cell boundaries are fitted on at most
    ``sample_rows`` vectors.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Rows with a null id are dropped, and duplicate ids count once.
    Identical vectors are deduplicated before the join, and the result applies to all their ids.
    """
    if not -1 <= threshold <= 1 or min(block_dimensions, cell_rows, sample_rows) < 1:
        raise ValueError("The threshold must be a cosine, and all sizes positive")
    members = materialize(_group_identical_vectors(embeddings), "distinct-vectors")
    nodes = members.filter(F.col("embedding").isNotNull()).select(
        "node",
        "copies",
        "embedding",
        F.size("embedding").alias("width"),
        F.xxhash64("node").alias("lot"),
    )
    layouts = {}
    for width, count in (
        nodes.groupBy("width").count().filter(F.col("count") > 1).collect()
    ):
        layouts[width] = _BlockingLayout(width, threshold, block_dimensions, seed)
        layouts[width].fit_cells(
            nodes.filter(F.col("width") == width), count, cell_rows, sample_rows
        )
    broadcast_layouts = broadcast_with_classes(embeddings.sparkSession, layouts)

    tiles = nodes.mapInArrow(
        partial(_assign_tiles, broadcast_layouts), _TILE_SCHEMA
    ).groupBy(*_TILE_KEYS)
    components = merge_partial_components(
        tiles.applyInArrow(
            lambda tile: _join_tile(broadcast_layouts, tile), PARTIAL_COMPONENTS_SCHEMA
        )
    )
    component_id = F.coalesce("component", "node")
    return join_skewed(members.drop("embedding"), components, ["node"], "left").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _group_identical_vectors(embeddings: DataFrame) -> DataFrame:
    """Group identical vectors, adding each group's smallest id as ``node`` and its size as ``copies``.

    Only the row with the smallest id retains its embedding.
    """
    is_nonzero = F.coalesce(
        F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    dedup_key = F.when(is_nonzero, F.col("embedding").cast("string")).otherwise(
        F.col("vec_id").cast("string")
    )
    vectors = deduplicate_embeddings(embeddings).select(
        "vec_id",
        F.when(is_nonzero, F.col("embedding")).alias("embedding"),
        F.unhex(F.sha1(dedup_key)).alias("digest"),
    )
    aggregates = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    return with_group_aggregates(
        vectors, ["digest"], aggregates, salt_by=["vec_id"]
    ).select(
        "vec_id",
        "node",
        "copies",
        F.when(F.col("vec_id") == F.col("node"), F.col("embedding")).alias("embedding"),
    )


class _KDTree:
    """A k-d tree with median splits. The root is node 1, and node ``i`` has children ``2 i`` and ``2 i + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.n_cells = depth, 1 << depth
        self.axes, self.cuts = np.zeros(self.n_cells, np.int64), np.zeros(self.n_cells)
        self.lows = np.full((2 * self.n_cells, sample.shape[1]), -np.inf)
        self.highs = -self.lows
        node_points = {1: sample}
        for node in range(1, self.n_cells):
            points = node_points.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(points):
                self.axes[node] = points.var(axis=0).argmax()
                self.cuts[node] = np.median(points[:, self.axes[node]])
            axis, split = self.axes[node], self.cuts[node]
            self.lows[[left, right]], self.highs[[left, right]] = (
                self.lows[node],
                self.highs[node],
            )
            self.highs[left, axis] = self.lows[right, axis] = split
            node_points[left], node_points[right] = (
                points[points[:, axis] < split],
                points[points[:, axis] >= split],
            )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - self.n_cells

    def within(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and cell indices for every cell within ``radius`` of a point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            deltas = points[rows] - points[rows].clip(
                self.lows[nodes], self.highs[nodes]
            )
            in_range = np.linalg.norm(deltas, axis=1) <= radius
            rows, nodes = rows[in_range], nodes[in_range]
        return rows, nodes - self.n_cells


class _BlockingLayout:
    """The rotation, coordinate blocks, and per-block distance budgets and cells for vectors of one length."""

    def __init__(self, width: int, threshold: float, block_dimensions: int, seed: int):
        self.threshold = threshold
        self.rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((width, width))
        )[0]
        self.blocks = np.array_split(np.arange(width), ceil(width / block_dimensions))
        # Quantization moves two points apart by at most one step per dimension.
        radius_per_dimension = (
            _QUANTIZATION_SCALE * sqrt((2 - 2 * threshold) / width) + 1
        )
        self.budgets = [
            ceil(len(block) * radius_per_dimension**2) + 1 for block in self.blocks
        ]

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors to unit length, then rotate and quantize them."""
        scaled = _rescale_vectors(vectors)
        return np.rint(
            scaled
            / np.linalg.norm(scaled, axis=1)[:, None]
            @ self.rotation
            * _QUANTIZATION_SCALE
        ).astype(np.int16)

    def fit_cells(
        self, nodes: DataFrame, count: int, cell_rows: int, sample_rows: int
    ) -> None:
        """Fit a k-d tree per block, with depth capped by the sample size. Oversized cells are hash-partitioned."""
        depth = max(
            0,
            min(
                ceil(log2(count / cell_rows)),
                int(log2(sample_rows / _SAMPLES_PER_CELL)),
            ),
        )
        self.parts = ceil(count / (cell_rows << depth))
        sample_points = np.empty((0, len(self.rotation)))
        if depth:
            sample_size = min(sample_rows, 16 * _SAMPLES_PER_CELL << depth)
            sample = (
                nodes.filter(F.pmod(F.xxhash64("lot"), F.lit(count)) < sample_size)
                .limit(sample_rows)
                .toArrow()
            )
            if len(sample):
                sample_points = _jitter_points(
                    self.points(to_padded_matrix(sample["embedding"])),
                    sample["lot"].to_numpy(),
                )
        self.trees = [_KDTree(sample_points[:, block], depth) for block in self.blocks]

    def tiles(
        self, points: np.ndarray, hashes: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, source cell and target cell for each point and every cell within its range."""
        tree = self.trees[block]
        jittered = _jitter_points(points[:, self.blocks[block]], hashes)
        source_cells = tree.homes(jittered) * self.parts + (hashes >> 32) % self.parts
        rows, cells = tree.within(
            jittered, sqrt(self.budgets[block]) + sqrt(jittered.shape[1])
        )
        rows = np.repeat(rows, self.parts)
        cells = (cells[:, None] * self.parts + np.arange(self.parts)).ravel()
        return rows, source_cells[rows], cells


def _jitter_points(points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Shift each point by less than one quantization step so that median splits can separate tied points."""
    return points + (hashes % 2**32 / 2**32)[:, None]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _pack(matrix: np.ndarray) -> pa.Array:
    packed = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return packed.cast(pa.binary())


def _unpack(column: pa.ChunkedArray, dtype_kind: str, width: int) -> np.ndarray:
    data = b"".join(column.to_numpy())
    return np.frombuffer(
        data, f"{dtype_kind}{len(data) // (len(column) * width)}"
    ).reshape(-1, width)


def _assign_tiles(
    layouts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in sorted(layouts.value.keys() & batch["width"].unique().to_pylist()):
            layout = layouts.value[width]
            rows = batch.filter(pc.field("width") == width)
            chunk_rows = max(
                1, _VALUES_PER_BATCH // (width * layout.parts * layout.trees[0].n_cells)
            )
            for start in range(0, len(rows), chunk_rows):
                yield from _assign_batch_tiles(
                    rows.slice(start, chunk_rows), layout, width
                )


def _assign_batch_tiles(
    batch: pa.RecordBatch, layout: _BlockingLayout, width: int
) -> Iterator[pa.RecordBatch]:
    vectors = to_padded_matrix(batch["embedding"])
    vectors = vectors if vectors.dtype == np.float32 else vectors.astype(np.float64)
    points = layout.points(vectors)
    for block in range(len(layout.blocks)):
        rows, source_cells, target_cells = layout.tiles(
            points, batch["lot"].to_numpy(), block
        )
        yield pa.record_batch(
            {
                "width": np.full(len(rows), width),
                "block": np.full(len(rows), block),
                "low_cell": np.minimum(source_cells, target_cells),
                "high_cell": np.maximum(source_cells, target_cells),
                "cell": source_cells,
                "node": batch["node"].take(rows),
                "copies": batch["copies"].take(rows),
                "point": _pack(points[rows]),
                "vector": _pack(vectors[rows]),
            }
        )


def _join_tile(layouts: Broadcast, tile: pa.Table) -> pa.Table:
    """Range-join one or two cells on a single block, and verify the pairs that matched in no earlier block."""
    width, block, low_cell, high_cell = (tile[name][0].as_py() for name in _TILE_KEYS)
    layout, points = layouts.value[width], _unpack(tile["point"], "i", width).astype(
        np.float32
    )
    dimensions = layout.blocks[block]
    cells = tile["cell"].to_numpy()
    sweep_coords = points[:, dimensions[points[:, dimensions].var(axis=0).argmax()]]
    order = np.lexsort((sweep_coords, cells))
    points, sweep_coords, vectors = (
        points[order],
        sweep_coords[order],
        _rescale_vectors(_unpack(tile["vector"], "f", width)[order]),
    )
    norms = np.linalg.norm(vectors, axis=1)
    components = PartialComponents(
        *(tile[name].to_numpy()[order] for name in ("node", "copies"))
    )
    *prev_factors, (left_factor, right_factor) = (
        _slack_factors(points[:, layout.blocks[index]], layout.budgets[index])
        for index in range(block + 1)
    )

    n_low = np.count_nonzero(cells == low_cell)
    radius = sqrt(layout.budgets[block]) + 1
    chunk_rows = max(1, _PAIRS_PER_CHUNK // len(tile))
    for start in range(0, n_low, chunk_rows):
        left = slice(start, min(start + chunk_rows, n_low))
        offset = start if low_cell == high_cell else n_low
        right = slice(
            *(
                offset
                + np.searchsorted(
                    sweep_coords[offset:],
                    (
                        sweep_coords[start] - radius,
                        sweep_coords[left.stop - 1] + radius,
                    ),
                )
            )
        )
        left_idx, right_idx = np.divmod(
            np.flatnonzero(left_factor[left] @ right_factor[right].T >= 0),
            right.stop - right.start,
        )
        is_new = left_idx + left.start < right_idx + right.start
        for prev_left_factor, prev_right_factor in prev_factors:
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
            is_new = (
                _paired_dot_products(
                    prev_left_factor[left],
                    prev_right_factor[right],
                    left_idx,
                    right_idx,
                )
                < 0
            )
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
        dot_products = _paired_dot_products(
            vectors[left], vectors[right], left_idx, right_idx
        )
        is_match = (
            dot_products / (norms[left][left_idx] * norms[right][right_idx])
            >= layout.threshold
        )
        components.add(
            left_idx[is_match] + left.start, right_idx[is_match] + right.start
        )
    return pa.table(components.columns())


def _slack_factors(points: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices A and B where ``A[i] @ B[j]`` is ``budget`` minus the squared distance of points i and j."""
    squared_norms = np.square(points).sum(axis=1, keepdims=True)
    ones = np.ones_like(squared_norms)
    return np.hstack((2 * points, budget - squared_norms, -ones)), np.hstack(
        (points, ones, squared_norms)
    )


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs. With many pairs, a single matrix multiplication is faster."""
    if 32 * len(left_idx) > len(left) * len(right):
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum(
        "ij,ij->i", left.take(left_idx, axis=0), right.take(right_idx, axis=0)
    )
