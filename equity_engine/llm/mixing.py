"""Mix sources to target weights by upsampling or downsampling whole documents.

A document's expected number of copies is its source's target divided by its source's size. Fractional
parts are rounded by pivotal sampling (Deville and Tillé, 1998), weighted by document size: each step
randomly shifts inclusion probability between two documents until one reaches 0 or 1, preserving their
expected word counts.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.llm.frames import left_join_as_struct, unique_column_name
from equity_engine.operators.joins import union_by_name
from equity_engine.workspace import materialize, working_copies

WORD = r"[^\x20\x09-\x0D]+"

_ROWS_PER_PARTITION_ID = 1 << 33
_RANDOM_RANGE = 1 << 53


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Return a sampling plan with ``doc_id, source, size, source_size, target, copies, taken`` per row of ``docs``.

    Sizes are word counts. ``budget`` times the corpus size is allocated across sources in proportion to
    ``weights``, a table of ``source, weight``. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed by weight. A source's total ``taken`` differs from its target by at most
    half a document. The result depends on ``seed`` and ``fan_in`` (documents per node of the reduction
    tree), but not on the partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null and empty
    texts have size 0 and no copies. Rows with the same id and source are sampled as one document.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "The budget cannot be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size")), "document-sizes"
    )
    with working_copies("mixing") as stage:
        sources = materialize(
            _with_targets(stage(_source_sizes(doc_sizes, weights)), budget, max_copies),
            "targets",
        )
        plan, stats_col = left_join_as_struct(
            doc_sizes, sources, source=F.col("source")
        )
        plan = plan.select(
            *doc_sizes.columns,
            *(F.col(stats_col)[name].alias(name) for name in sources.columns[1:]),
        )
        max_source_docs = sources.agg(F.max("documents")).first()[0] or 1
        extra_copies = materialize(
            _sample_extra_copies(plan, max_source_docs, seed, fan_in, stage),
            "extra-copies",
        )

    plan, sampled_col = left_join_as_struct(
        plan, extra_copies, doc_id=F.col("doc_id"), source=F.col("source")
    )
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.col(sampled_col).isNotNull().cast("int")
    ).otherwise(0)
    return plan.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to the copy counts from ``plan_mix``."""
    copy_counts = (
        plan.filter(F.col("copies") > 0).select("doc_id", "source", "copies").distinct()
    )
    joined, plan_col = left_join_as_struct(
        docs.filter(F.col("text").rlike(WORD)),
        copy_counts,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
    )
    copy_col = unique_column_name(joined, "copy")
    return joined.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), F.col(plan_col)["copies"]))
    ).drop(plan_col, copy_col)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    ordered = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    sources = materialize(
        ordered.withColumns({"part": F.spark_partition_id(), "place": local_index}),
        "sources",
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("part")
    ) - F.col("count")
    offsets = (
        sources.groupBy("part").count().select("part", partition_offset.alias("before"))
    )
    index = ((F.col("before") + F.col("place")) % len(weights)).cast("int")
    return sources.join(offsets, "part").select(
        "source", F.lit([float(w) for w in weights])[index].alias("weight")
    )


def _source_sizes(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    df = union_by_name(
        [
            doc_sizes.select("source", "size"),
            weights.select("source", F.col("weight").cast("double")),
        ]
    )
    return (
        df.groupBy("source")
        .agg(
            F.count("size").alias("documents"),
            F.sum("size").alias("source_size"),
            F.greatest(F.max(F.nanvl("weight", F.lit(0.0))), F.lit(0.0)).alias(
                "weight"
            ),
        )
        .filter(F.col("documents") > 0)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Set targets by water-filling: increase the words per unit of weight until uncapped sources absorb the excess."""
    cap = (F.col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            break
        level = next_level
    target = F.least(F.col("weight") * level, cap)
    return sources.withColumns(
        {"target": target, "rate": F.try_divide(target, F.col("source_size"))}
    )


def _sample_extra_copies(
    plan: DataFrame,
    max_source_docs: int,
    seed: int,
    fan_in: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``source, doc_id`` for documents whose fractional copy count is rounded up.

    Each source is tree-reduced: a node resolves all but one of its entries and passes that one to its
    parent, so a skewed source only adds nodes. The entry left at the root is rounded to the nearest copy.
    """
    fraction = F.col("rate") - F.floor("rate")
    leaf_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / fan_in)
    )
    entries = (
        plan.filter((F.col("size") > 0) & (fraction > 0))
        .groupBy("source", "doc_id", leaf_id.alias("node"), fraction.alias("fraction"))
        .agg(F.sum("size").alias("size"))
        .withColumn("mass", F.col("size") * F.col("fraction"))
        .select("source", "node", F.struct("size", "doc_id", "mass").alias("open"))
    )
    samples, level_width = [], max_source_docs
    while not samples or level_width > 1:
        nodes = entries.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("open"), asc=False).alias("entries")
        )
        outcome = _pivotal_sample(
            F.col("entries"), F.xxhash64(F.lit(seed), F.lit(len(samples)), "source")
        )
        nodes = stage(nodes.select("source", "node", outcome.alias("outcome")))
        samples.append(
            nodes.select("source", F.explode("outcome.chosen").alias("doc_id"))
        )
        entries = nodes.select(
            "source", F.floor(F.col("node") / fan_in).alias("node"), "outcome.open"
        )
        level_width = ceil(level_width / fan_in)
    root_sample = entries.filter(F.col("open.mass") * 2 >= F.col("open.size")).select(
        "source", "open.doc_id"
    )
    return union_by_name([*samples, root_sample])


def _pivotal_sample(entries: Column, seed: Column) -> Column:
    """Reduce a node's entries to the ``chosen`` ids and one unresolved ``open`` entry. Mass is expected word count."""

    def make_state(entry: Column, mass: Column, sampled_ids: Column) -> Column:
        return F.struct(
            entry.withField("mass", mass).alias("open"), sampled_ids.alias("chosen")
        )

    def pivot_step(acc: Column, entry: Column) -> Column:
        pivot, sampled_ids = acc["open"], acc["chosen"]
        mass = pivot["mass"] + entry["mass"]

        def allocate(recipient: Column, donor: Column) -> Column:
            saturated = make_state(
                donor,
                mass - recipient["size"],
                F.array_append(sampled_ids, recipient["doc_id"]),
            )
            return F.when(mass >= recipient["size"], saturated).otherwise(
                make_state(recipient, mass, sampled_ids)
            )

        # The pivot's mass moves to one of these two bounds, with probabilities that preserve its expected value.
        lo = F.greatest(mass - entry["size"], F.lit(0.0))
        hi = F.least(mass, pivot["size"])
        draw = (
            F.pmod(F.xxhash64(seed, entry["doc_id"]), F.lit(_RANDOM_RANGE))
            / _RANDOM_RANGE
        )
        return F.when(
            draw * (hi - lo) < pivot["mass"] - lo, allocate(pivot, entry)
        ).otherwise(allocate(entry, pivot))

    initial_state = make_state(
        entries[0], entries[0]["mass"], F.slice(entries["doc_id"], 1, 0)
    )
    return F.aggregate(F.slice(entries, 2, F.size(entries)), initial_state, pivot_step)
