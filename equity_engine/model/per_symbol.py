"""Per-symbol models, each fine-tuned from a shared model by sequential gradient descent.

A symbol's rows are processed once per epoch, ordered by a seeded hash. Its training steps are split into
segments of bounded size, and each segment resumes from the previous segment's weights. Most
symbols need only one segment; the number of segments does not affect the resulting weights.

A model is several times larger than a typical symbol's data. It is therefore stored as a delta against
the shared model, and small symbols are scored in the training task to avoid shuffling their models.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from equity_engine.model.price_model import PriceModel
from equity_engine.model.training import TrainingSettings, take_steps
from equity_engine.model.transport import broadcast_parameters, to_matrix
from equity_engine.operators.joins import join_skewed
from equity_engine.operators.ranking import POSITION, number_rows
from equity_engine.operators.samples import TRAIN, random_key
from equity_engine.sources.tables import METADATA_PREFIX
from equity_engine.workspace import materialize, create_small_df

# Ten epochs of this many rows (about fifty years of daily bars) make up one segment.
ROWS_PER_SHARD = 12_800

# Column that stores a small symbol's scored rows alongside its model.
SCORES = f"{METADATA_PREFIX}scores"

_SHARD_KEY = ["symbol", "shard"]
_ROWS_PER_TASK = 200_000
_SYMBOL_MODEL_SCHEMA = "symbol string, shards bigint, changes binary"


def task_count(samples: DataFrame, n_rows: int) -> int:
    """Return the number of tasks to use. Training time scales with rows, not bytes, so this is not left to AQE."""
    return max(
        3 * samples.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_TASK),
    )


def build_epoch_schedule(settings: TrainingSettings) -> Column:
    """Build an array column pairing each ``epoch_no`` with ``turn``, the sample's sort key between 0 and 1."""

    def build_entry(epoch_no: Column) -> Column:
        sort_key = random_key(
            ["features", "labels"],
            "order",
            settings.seed,
            epoch_no if settings.shuffle else 0,
        )
        return F.struct(epoch_no.alias("epoch_no"), sort_key.alias("turn"))

    return F.transform(F.sequence(F.lit(0), F.lit(settings.epochs - 1)), build_entry)


def encode_weight_delta(parameters: np.ndarray, shared_parameters: np.ndarray) -> bytes:
    """XOR the parameters with the shared ones, group the bytes by significance and compress them with zstd."""
    xor_bytes = parameters.view(np.uint8) ^ shared_parameters.astype(
        parameters.dtype
    ).view(np.uint8)
    return pa.compress(
        xor_bytes.reshape(len(shared_parameters), -1).T.tobytes(), "zstd", asbytes=True
    )


def apply_weight_delta(
    delta: bytes, shared_parameters: np.ndarray, precision: str
) -> np.ndarray:
    """Losslessly reconstruct the parameters passed to ``encode_weight_delta``."""
    base = shared_parameters.astype(precision)
    xor_bytes = np.frombuffer(
        pa.decompress(delta, base.nbytes, "zstd"), np.uint8
    ).reshape(-1, len(base))
    return (xor_bytes.T.ravel() ^ base.view(np.uint8)).view(precision)


def train_small_symbols(
    samples: DataFrame,
    model: PriceModel,
    settings: TrainingSettings,
    n_partitions: int,
    output_cols: Sequence[str],
) -> DataFrame:
    """Train single-shard symbols on their 'train' split with one shuffle, returning ``symbol, shards, changes``.

    ``SCORES`` holds ``output_cols`` for all of a symbol's rows, plus predictions as in ``score_with_symbol_models``.
    """
    train_segment = _make_segment_trainer(samples, model, settings)
    score = _make_scorer(samples, model, settings.precision)

    def train_and_score(rows: pa.Table) -> pa.Table:
        symbol_model = train_segment(rows.filter(pc.equal(rows["split"], TRAIN)), None)
        scored = (
            score(rows.select([*output_cols, "features"]), symbol_model)
            .to_struct_array()
            .combine_chunks()
        )
        return symbol_model.append_column(
            SCORES, pa.ListArray.from_arrays([0, len(scored)], scored)
        )

    required_cols = dict.fromkeys(
        ("symbol", "shards", "split", "features", "labels", *output_cols)
    )
    single_shard_df = samples.filter(F.col("shards") == 1).select(*required_cols)
    groups = (
        single_shard_df.repartition(n_partitions, "symbol")
        .withColumn("visits", build_epoch_schedule(settings))
        .groupBy("symbol")
    )
    schema = StructType.fromDDL(_SYMBOL_MODEL_SCHEMA).add(
        SCORES, ArrayType(_scored_schema(single_shard_df.select(*output_cols)))
    )
    return groups.applyInArrow(train_and_score, schema)


def train_large_symbols(
    samples: DataFrame,
    model: PriceModel,
    settings: TrainingSettings,
    rows_per_shard: int,
) -> DataFrame | None:
    """Train multi-shard symbols, if any. Training order is computed in parallel, then segments run sequentially."""
    multi_shard_df = samples.filter(F.col("shards") > 1).select(
        "symbol", "shards", "features", "labels"
    )
    step_counts_df = multi_shard_df.groupBy("symbol").agg(
        F.ceil(F.count("*") / settings.batch_size).alias("steps_per_epoch")
    )
    max_steps = step_counts_df.agg(F.max("steps_per_epoch") * settings.epochs).first()[
        0
    ]
    if max_steps is None:
        return None

    steps_per_segment = (
        math.ceil(rows_per_shard / settings.batch_size) * settings.epochs
    )
    exploded_df = multi_shard_df.select(
        "*", F.inline(build_epoch_schedule(settings))
    ).withColumn("piece", F.floor(F.col("turn") * F.col("shards")))
    numbered_df = join_skewed(
        number_rows(exploded_df, ["symbol", "epoch_no"], "piece", ["turn"]),
        step_counts_df,
        ["symbol"],
    )
    step_no = F.col("epoch_no") * F.col("steps_per_epoch") + F.floor(
        F.col(POSITION) / settings.batch_size
    )
    schedule_df = numbered_df.select(
        *multi_shard_df.columns,
        F.array(F.struct("epoch_no", "turn")).alias("visits"),
        F.floor(step_no / steps_per_segment).alias("segment"),
    )
    schedule_df = materialize(schedule_df.sortWithinPartitions("segment"), "schedule")

    train_segment = _make_segment_trainer(samples, model, settings)
    models_df = create_small_df(multi_shard_df.sparkSession, [], _SYMBOL_MODEL_SCHEMA)
    for segment_no in range(math.ceil(max_steps / steps_per_segment)):
        cogrouped = (
            schedule_df.filter(F.col("segment") == segment_no)
            .groupBy("symbol")
            .cogroup(models_df.groupBy("symbol"))
        )
        models_df = materialize(
            cogrouped.applyInArrow(train_segment, _SYMBOL_MODEL_SCHEMA), "segment"
        )
    return models_df


def _make_segment_trainer(
    samples: DataFrame, model: PriceModel, settings: TrainingSettings
) -> Callable[[pa.Table, pa.Table | None], pa.Table]:
    """Build a function that trains a symbol's model on one segment, resuming from its previous model if any."""
    network = model.row_network()
    shared_parameters = broadcast_parameters(
        samples.sparkSession, network.flatten(model.weights)
    )
    settings = replace(settings, lstm_dropout=model.lstm_dropout)

    def train_segment(rows: pa.Table, previous_model: pa.Table | None) -> pa.Table:
        if not len(rows):
            return previous_model
        parameters = shared_parameters.value
        if previous_model:
            parameters = apply_weight_delta(
                previous_model["changes"][0].as_py(), parameters, settings.precision
            )
        features = to_matrix(rows["features"])
        labels = to_matrix(rows["labels"])
        row_indices = pc.list_parent_indices(rows["visits"]).to_numpy()
        epochs, sort_keys = (
            values.to_numpy() for values in pc.list_flatten(rows["visits"]).flatten()
        )
        rng = np.random.default_rng([settings.seed, int(sort_keys.min() * 2**53)])
        for epoch_no in np.unique(epochs):
            order = row_indices[epochs == epoch_no][
                np.argsort(sort_keys[epochs == epoch_no])
            ]
            parameters = take_steps(
                network, parameters, features[order], labels[order], settings, rng
            )[0]
        delta = pa.array([encode_weight_delta(parameters, shared_parameters.value)])
        return rows.select(["symbol", "shards"])[:1].append_column("changes", delta)

    return train_segment


def score_with_symbol_models(
    samples: DataFrame,
    models_df: DataFrame,
    model: PriceModel,
    precision: str,
    n_partitions: int,
) -> DataFrame:
    """Replace ``features`` with ``shared_prediction`` from ``model`` and ``own_prediction`` from the symbol's model."""
    input_dfs = samples, _replicate_to_shards(models_df, n_partitions)
    sample_groups, model_groups = (
        df.repartition(n_partitions, *_SHARD_KEY).groupBy(*_SHARD_KEY)
        for df in input_dfs
    )
    return sample_groups.cogroup(model_groups).applyInArrow(
        _make_scorer(samples, model, precision), _scored_schema(samples)
    )


def _make_scorer(
    samples: DataFrame, model: PriceModel, precision: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that scores a batch of one symbol's rows with both the shared and the per-symbol model."""
    network = model.row_network()
    shared_parameters = broadcast_parameters(
        samples.sparkSession, network.flatten(model.weights)
    )

    def score_group(rows: pa.Table, symbol_model: pa.Table) -> pa.Table:
        inputs = to_matrix(rows["features"])
        scored = rows.drop_columns("features")
        symbol_parameters = apply_weight_delta(
            symbol_model["changes"][0].as_py(), shared_parameters.value, precision
        ).astype(np.float64)
        for name, parameters in (
            ("shared_prediction", shared_parameters.value),
            ("own_prediction", symbol_parameters),
        ):
            scored = scored.append_column(
                name, pa.array(network.predict(parameters, inputs)[:, 0])
            )
        return scored

    return score_group


def _scored_schema(samples: DataFrame) -> StructType:
    base_schema = StructType(list(samples.drop("features").schema))
    return base_schema.add("shared_prediction", "double").add(
        "own_prediction", "double"
    )


def _replicate_to_shards(models_df: DataFrame, n_partitions: int) -> DataFrame:
    """Replicate each model once per shard. A two-stage fan-out limits each task to about sqrt(shards) copies of it."""
    fan_out = F.ceil(F.sqrt("shards"))
    last_shard = F.col("shards") - 1
    exploded_df = models_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), fan_out - 1))
    )
    shard = F.explode(F.sequence("lane", last_shard, fan_out)).alias("shard")
    return exploded_df.repartition(n_partitions, "symbol", "lane").select(
        "symbol", shard, "changes"
    )
