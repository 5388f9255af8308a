"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered postings.

Follows Anh and Moffat ("Pruned Query Evaluation Using Pre-Computed Impacts", 2006), with one posting
list per dimension and sign. Spark partitions candidates into shards and queries into blocks of bounded
size. Each task indexes one shard for one block, and the per-shard top-k results are merged per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.llm.vectors import deduplicate_embeddings, to_padded_matrix

IMPACT_LEVELS = 32

# Inner products of vectors with an L2 norm below this limit cannot overflow 64 bits.
_MAX_LENGTH = 3.0e9
_RELATIVE_MARGIN = 1e-9
_MIN_QUERIES_PER_TASK = 512
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Deduplicates by id. Drops rows with a null id, vectors that are null or have a null or non-finite
    component, and vectors whose squared norm could overflow a 64-bit integer.
    """
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, value: acc + value * value)
        < _MAX_LENGTH**2
    )
    vector = F.transform(scaled, lambda value: F.floor(value))
    return (
        deduplicate_embeddings(embeddings)
        .filter(fits_int64)
        .select("vec_id", vector.alias("vector"))
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    shard_rows: int = 16384,
    block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top candidates per query by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs use the output format of ``quantize_embeddings``. The candidate with the query's own id is
    excluded, and ties go to the smaller id. Shorter vectors are zero-padded. Empty inputs return no rows.

    Candidates are replicated for each query block, so only enough blocks are created to satisfy
    ``block_rows`` or to give every core a task.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    n_queries = queries.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, ceil(candidates.count() / shard_rows))
    n_blocks = max(
        1,
        ceil(n_queries / block_rows),
        min(ceil(n_cores / n_shards), ceil(n_queries / _MIN_QUERIES_PER_TASK)),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.hash("vec_id"), F.lit(n_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )

    sharded_candidates = bucket_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    )
    combined = sharded_candidates.unionByName(
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    )
    hits = combined.groupBy("shard", "block").applyInArrow(
        lambda group: _search_cell(group, k), _HIT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ImpactIndex:
    """Inverted index over the rows of an integer matrix, with postings segmented by descending quantized impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.steps = np.ceil(np.abs(vectors).max(axis=0, initial=1) / IMPACT_LEVELS)
        levels = np.rint(vectors / self.steps)
        # Multiplied by the query norm, this bounds the quantization and floating-point error in a row's score.
        self.hidden = np.linalg.norm(vectors - levels * self.steps, axis=1)
        self.hidden += _RELATIVE_MARGIN * np.linalg.norm(vectors, axis=1)

        rows, dimensions = np.nonzero(levels)
        signed_impacts = levels[rows, dimensions]
        list_ids = 2 * dimensions + (signed_impacts < 0)
        impacts = np.abs(signed_impacts).astype(np.int64)
        segment_ids = (list_ids + 1) * IMPACT_LEVELS - impacts
        order = np.argsort(segment_ids, kind="stable")
        self.rows = rows[order]
        self.impacts = impacts[order].astype(np.uint8)
        self.list_ends = np.arange(1, 2 * vectors.shape[1] + 1) * IMPACT_LEVELS
        self.segment_starts = np.searchsorted(
            segment_ids[order], np.arange(self.list_ends[-1] + 1)
        )
        self.top_impacts = np.zeros(len(self.list_ends), np.int64)
        np.maximum.at(self.top_impacts, list_ids, impacts)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their exact scores, breaking ties by the lower index."""
        rows = self.possible_members(query, k)
        scores = self.vectors[rows] @ query
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices that are guaranteed to include the top ``k``.

        Segments are read in descending order of contribution, halving the cutoff each round. A row is
        pruned once its score upper bound falls below ``k`` exact scores. Traversal stops early when
        rescoring the remaining candidates is cheaper than reading the remaining postings.
        """
        n_rows, n_dims = self.vectors.shape
        if n_rows <= k:
            return np.arange(n_rows)
        weights = np.outer(query * self.steps, (1, -1)).ravel()
        magnitudes = np.maximum(np.abs(weights), 1)
        unread_impacts = np.where(weights == 0, 0, self.top_impacts)
        partial_scores = np.zeros(n_rows)
        error_bounds = self.hidden * np.linalg.norm(query)
        while True:
            cutoffs = np.minimum(
                unread_impacts, (magnitudes * unread_impacts).max() / 2 // magnitudes
            ).astype(np.int64)
            partial_scores += self._read(
                weights, self._cursors(unread_impacts), self._cursors(cutoffs)
            )
            unread_impacts = cutoffs
            max_remaining_score = np.maximum(weights * unread_impacts, 0).sum()
            remaining_postings = (
                self._cursors(0) - self._cursors(unread_impacts)
            ).sum()
            if (
                remaining_postings
                and max_remaining_score > partial_scores.max() - partial_scores.mean()
            ):
                continue
            threshold = (
                self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(
                partial_scores + error_bounds >= threshold - max_remaining_score
            )
            if not remaining_postings or len(candidates) * n_dims <= remaining_postings:
                return candidates

    def _cursors(self, max_impact: np.ndarray | int) -> np.ndarray:
        """Return each list's start offset for postings with an impact of at most ``max_impact``."""
        return self.segment_starts[self.list_ends - max_impact]

    def _read(
        self, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        contributions = np.repeat(weights, ends - starts)
        contributions *= np.concatenate([self.impacts[span] for span in spans])
        return np.bincount(
            np.concatenate([self.rows[span] for span in spans]),
            contributions,
            len(self.vectors),
        )


def _search_cell(group: pa.Table, k: int) -> pa.Table:
    group = group.sort_by("vec_id")
    ids = group["vec_id"].to_numpy()
    vectors = to_padded_matrix(group["vector"])
    is_query = group["is_query"].to_numpy()
    index = ImpactIndex(vectors[~is_query])
    candidate_ids = ids[~is_query]
    hits = [np.empty((0, 3), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        rows, scores = index.best(query, k + 1)
        query_hits = np.column_stack(
            (np.full(len(rows), query_id), candidate_ids[rows], scores)
        )
        hits.append(query_hits[candidate_ids[rows] != query_id][:k])
    return pa.table(list(np.concatenate(hits).T), ["query_id", "vec_id", "score"])
