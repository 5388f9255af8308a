"""An exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Two sets that differ in fewer than q shingles are guaranteed to match within q probes. A segment's
first probe finds sets with the same subset in that segment, and its second finds subsets that differ by
one shingle. Each set allocates its probes to the shortest posting lists.

Candidate document pairs are never materialized. Documents are grouped into blocks of bounded size, the
probes determine which blocks to compare, and each task verifies their texts exactly and emits one row
per document.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.batches import map_texts
from equity_engine.llm.components import (
    PARTIAL_COMPONENTS_SCHEMA,
    PartialComponents,
    merge_partial_components,
)
from equity_engine.llm.frames import (
    filter_by_ids,
    prompt_shuffle_cleanup,
    with_group_aggregates,
)
from equity_engine.llm.segments import SEGMENTS_TYPE, SKETCH_TYPE, SegmentPartitioner
from equity_engine.llm.shingles import numbered_shingles, intersection_sizes
from equity_engine.operators.joins import join_skewed
from equity_engine.workspace import materialize, working_copies, working_copy

# Minimum document weight in shingles, which also bounds the number of documents per block.
_MIN_WEIGHT = 512


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs`` with a non-null id.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``, treated
    as an exact decimal. ``component_id`` is the smallest id in the connected component. A task verifies
    about twice ``block_shingles`` shingles, or two documents if those are larger.

    Null, empty and blank texts have no shingles and no links. Identical texts are deduplicated before the
    join, and the result applies to all their ids. Rows with duplicate ids are each returned and counted
    in ``n_links``; links are merged for different texts that have the same smallest id.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    partitioner = SegmentPartitioner(
        shingle_words, Fraction(str(threshold)).limit_denominator(10**6)
    )
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256).substr(1, 32))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", digest.alias("digest")
    )

    with prompt_shuffle_cleanup(docs.sparkSession), working_copies(
        "jaccard"
    ) as checkpoint:
        sketch = map_texts(partitioner.sketches, F.col("text"), SKETCH_TYPE)
        sketched = texts.select("doc_id", "digest", sketch.alias("sketch")).select(
            "doc_id", "digest", "sketch.*"
        )
        with working_copy(
            sketched.withColumn("node", F.monotonically_increasing_id()), "sketches"
        ) as sketches:
            members = _flag_exact_duplicates(sketches.drop("bands")).join(
                _find_candidate_nodes(sketches), "node", "left"
            )
            members = materialize(members, "distinct-texts")
        candidates = checkpoint(
            _with_texts(members.filter(F.col("is_first") & F.col("is_suspect")), texts)
        )
        tiles = _assign_tiles(
            candidates, partitioner, block_shingles, checkpoint
        ).groupBy("host", "shift")
        components = merge_partial_components(
            tiles.applyInArrow(
                lambda tile: _verify_candidate_pairs(partitioner, tile),
                PARTIAL_COMPONENTS_SCHEMA,
            )
        )

    has_shingles = F.col("n_shingles") > 0
    return join_skewed(
        members, components.withColumnRenamed("node", "first_id"), ["first_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(has_shingles, F.coalesce("component", "first_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of ``docs`` whose connected component contains a smaller id, leaving the rest unchanged.

    Rows with a null id are kept. Rows that share an id are dropped only if all of them connect to a smaller id.
    """
    ids = (
        cluster_similar_documents(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("lead"))
    )
    duplicate_ids = materialize(
        ids.filter(F.col("lead") < F.col("doc_id")), "near-duplicates"
    )
    return filter_by_ids(docs, duplicate_ids, keep=False)


def _flag_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add each text's row count (``copies``) and smallest id (``first_id``), and flag its first row (``is_first``)."""
    aggregates = [
        F.min(F.struct("doc_id", "node")).alias("first"),
        F.count("*").alias("copies"),
    ]
    annotated = with_group_aggregates(df, ["digest"], aggregates, salt_by=["node"])
    first_row_columns = {
        "first_id": F.col("first.doc_id"),
        "is_first": F.col("first.node") == F.col("node"),
    }
    return annotated.withColumns(first_row_columns).drop("first")


def _find_candidate_nodes(sketches: DataFrame) -> DataFrame:
    """Return the nodes whose number of unshared segments is within the mismatch tolerance in at least one band.

    For any other node, every probe from either side could target an empty posting list. This prunes most
    of a corpus before its one-deletion neighbourhoods are built.
    """
    bands = sketches.select("node", F.posexplode("bands").alias("band", "cut"))
    bands = bands.select(
        "node", (2 * F.col("node") + F.col("band")).alias("cut_id"), "cut.*"
    )
    unshared_counts = (
        bands.select("cut_id", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*").alias("holders"), F.max("cut_id").alias("cut_id"))
        .filter(F.col("holders") == 1)
        .groupBy("cut_id")
        .agg(F.count("*").alias("own"))
    )
    candidate_bands = bands.join(unshared_counts, "cut_id", "left").filter(
        F.coalesce("own", F.lit(0)) <= F.col("tolerance")
    )
    return (
        candidate_bands.select("node").distinct().withColumn("is_suspect", F.lit(True))
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    joined = filter_by_ids(texts, candidates, keep=True).join(
        candidates, ["doc_id", "digest"]
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    return joined.dropDuplicates(["doc_id", "digest"]).select(
        "node", "doc_id", "copies", weight.alias("weight"), "text"
    )


def _assign_tiles(
    candidates: DataFrame,
    partitioner: SegmentPartitioner,
    block_shingles: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Index and probe the candidates, then replicate each to the verification tasks that involve its block."""
    bands = candidates.select(
        "node",
        "weight",
        F.inline(map_texts(partitioner.segments, F.col("text"), SEGMENTS_TYPE)),
    )
    segments = checkpoint(
        bands.select("node", "weight", "resident", "quota", F.inline("segments"))
    )
    leader = F.when(F.count("*") > 1, F.min("node"))
    posting_stats = checkpoint(
        segments.groupBy("signature").agg(
            F.count_if("resident").alias("residents"), leader.alias("leader")
        )
    )
    neighbours = checkpoint(_one_deletion_neighbours(segments, posting_stats))

    near_costs = neighbours.groupBy("signature").agg(
        F.sum("residents").alias("near_residents")
    )
    segment_costs = join_skewed(
        segments.drop("shingles"),
        posting_stats.join(near_costs, "signature", "left"),
        ["signature"],
    )
    probes = checkpoint(_allocate_probes(segment_costs))
    blocks = checkpoint(
        _assign_blocks(probes.select("node", "weight", "leader"), block_shingles)
    )
    tiles = _schedule_block_pairs(
        _find_block_pairs(probes.join(blocks, "node"), neighbours), block_shingles
    )
    tile_assignments = join_skewed(blocks, tiles, ["block"]).drop("block")
    return join_skewed(candidates.drop("weight"), tile_assignments, ["node"]).drop(
        "node"
    )


def _one_deletion_neighbours(
    segments: DataFrame, posting_stats: DataFrame
) -> DataFrame:
    """Return ``signature, neighbour, residents`` for non-empty posting lists whose subset differs by one shingle."""
    subsets = segments.select("signature", "shingles").distinct()
    deletions = subsets.select(
        "signature", F.explode("shingles").alias("shingle")
    ).select(
        "signature", F.col("signature").bitwiseXOR(F.col("shingle")).alias("neighbour")
    )
    neighbour_counts = posting_stats.select(
        F.col("signature").alias("neighbour"), "residents"
    )
    edges = join_skewed(deletions, neighbour_counts, ["neighbour"], "left_semi")
    both_directions = F.stack(
        F.lit(2), "signature", "neighbour", "neighbour", "signature"
    ).alias("signature", "neighbour")
    return join_skewed(
        edges.select(both_directions),
        neighbour_counts.filter(F.col("residents") > 0),
        ["neighbour"],
    )


def _allocate_probes(segment_costs: DataFrame) -> DataFrame:
    """Return each node's indexed signatures (``listed``), selected ``probes`` and ``leader``.

    A probe's cost is the total length of the posting lists it reads, and a segment's second probe always
    ranks after its first. The cheapest ``quota`` probes are selected per band; zero-cost probes have no
    matches and are then dropped. The leader is the most frequent minimum node across the posting lists
    that this node shares with others.
    """
    exact_cost = F.col("residents") - F.col("resident").cast("long")
    near_cost = F.coalesce("near_residents", F.lit(0))
    segment = F.struct(
        "signature", "leader", exact_cost.alias("exact"), near_cost.alias("near")
    )
    bands = segment_costs.repartition("node").groupBy(
        "node", "weight", "resident", "quota"
    )
    bands = bands.agg(F.collect_list(segment).alias("segments"))

    def build_segment_probes(entry: Column) -> Column:
        def build_probe(sort_key: Column, is_near: bool, cost: Column) -> Column:
            fields = {
                "turn": sort_key,
                "is_near": F.lit(is_near),
                "cost": cost,
                "signature": entry["signature"],
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        near_sort_key = F.greatest(entry["exact"], entry["near"])
        return F.array(
            build_probe(entry["exact"], False, entry["exact"]),
            build_probe(near_sort_key, True, entry["near"]),
        )

    selected_probes = F.slice(
        F.sort_array(F.flatten(F.transform("segments", build_segment_probes))),
        1,
        F.col("quota"),
    )
    nodes = bands.groupBy("node", "weight").agg(
        F.flatten(
            F.collect_list(F.when(F.col("resident"), F.col("segments.signature")))
        ).alias("listed"),
        F.flatten(
            F.collect_list(F.filter(selected_probes, lambda probe: probe["cost"] > 0))
        ).alias("probes"),
        F.flatten(F.collect_list(F.array_compact("segments.leader"))).alias("votes"),
    )
    return nodes.withColumn(
        "leader", F.coalesce(_array_mode(F.col("votes")), "node")
    ).drop("votes")


def _array_mode(values: Column) -> Column:
    """Return the mode of an array of longs, breaking ties by the smallest value, or null if the array is empty."""

    def build_state(
        last: Column, run_length: Column, best: Column, best_run_length: Column
    ) -> Column:
        return F.struct(
            last.alias("last"),
            run_length.alias("run"),
            best.alias("best"),
            best_run_length.alias("best_run"),
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = F.when(value == acc["last"], acc["run"] + 1).otherwise(1)
        best = F.when(run_length > acc["best_run"], value).otherwise(acc["best"])
        return build_state(
            value, run_length, best, F.greatest(run_length, acc["best_run"])
        )

    null_long = F.lit(None).cast("long")
    return F.aggregate(
        F.sort_array(values),
        build_state(null_long, F.lit(0), null_long, F.lit(0)),
        update_state,
    )["best"]


def _assign_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``node, block``, grouping by leader and splitting large groups into blocks of about ``block_shingles``."""
    nodes = with_group_aggregates(
        nodes, ["leader"], [F.sum("weight").alias("following")], salt_by=["node"]
    )
    n_parts = F.ceil(F.col("following") / block_shingles)
    part = F.pmod(F.xxhash64(F.lit("part"), "node"), n_parts)
    block = F.struct(
        F.ceil(F.col("following") / n_parts).alias("weight"),
        "leader",
        part.alias("part"),
    )
    return nodes.select("node", block.alias("block"))


def _find_block_pairs(nodes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``host, guest`` block pairs matched by a probe, including self-pairs. ``host`` has the larger weight."""
    postings = nodes.select(
        F.explode("listed").alias("signature"), F.col("block").alias("other")
    ).distinct()
    probes = (
        nodes.select("block", F.inline("probes"))
        .select("block", "signature", "is_near")
        .distinct()
    )
    neighbour_lookup = neighbours.select(
        "signature", F.lit(True).alias("is_near"), "neighbour"
    )
    probes = join_skewed(probes, neighbour_lookup, ["signature", "is_near"], "left")
    probed_signatures = probes.select(
        "block", F.coalesce("neighbour", "signature").alias("signature")
    ).distinct()
    matches = join_skewed(probed_signatures, postings, ["signature"])
    return matches.select(
        F.greatest("block", "other").alias("host"),
        F.least("block", "other").alias("guest"),
    ).distinct()


def _schedule_block_pairs(block_pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition the ``guest`` blocks paired with each ``host`` into batches of bounded weight.

    Returns ``host, shift, block, is_host, is_guest``, where ``shift`` is the batch id.
    """
    block_pairs = with_group_aggregates(
        block_pairs, ["host"], [F.sum("guest.weight").alias("load")], salt_by=["guest"]
    )
    batch_id = F.pmod(
        F.xxhash64(F.lit("shift"), "guest"), F.ceil(F.col("load") / block_shingles)
    )
    return (
        block_pairs.select(
            "host",
            "guest",
            batch_id.alias("shift"),
            F.explode(F.array("host", "guest")).alias("block"),
        )
        .groupBy("host", "shift", "block")
        .agg(F.bool_or(F.col("block") == F.col("guest")).alias("is_guest"))
        .withColumn("is_host", F.col("block") == F.col("host"))
    )


def _verify_candidate_pairs(
    partitioner: SegmentPartitioner, tile: pa.Table
) -> pa.Table:
    """Compare documents in the ``host`` and ``guest`` blocks by exact Jaccard similarity, once per pair."""
    shingle_sets = numbered_shingles(
        tile["text"].combine_chunks(), partitioner.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_left = tile["is_host"].to_numpy()
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(tile["is_guest"].to_numpy())
    overlap_sizes = intersection_sizes(shingle_sets, left_rows, right_rows)
    union_sizes = sizes[left_rows, None] + sizes[right_rows] - overlap_sizes
    is_match = (
        overlap_sizes * partitioner.threshold.denominator
        >= union_sizes * partitioner.threshold.numerator
    )
    left_idx, right_idx = np.nonzero(
        is_match & (~is_left[right_rows] | (left_rows[:, None] < right_rows))
    )
    components = PartialComponents(tile["doc_id"].to_numpy(), tile["copies"].to_numpy())
    components.add(left_rows[left_idx], right_rows[right_idx])
    return pa.table(components.columns())
