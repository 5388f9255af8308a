"""Tests for sharding samples: row assignment and the number of packed records."""

import numpy as np
import pyarrow as pa
import pytest

from equity_engine.model import shards
from equity_engine.model.shards import Shards
from equity_engine.model.transport import to_arrays, to_matrix
from equity_engine.operators.ranking import POSITION
from equity_engine.operators.samples import random_key


def assert_sharded_in_hash_order(samples, n_shards: int, batch_size: int) -> None:
    sorted_samples = samples.orderBy(random_key(samples.columns)).toArrow()
    shard_ids = np.arange(len(sorted_samples)) // batch_size % n_shards
    with Shards(samples, n_shards, batch_size) as sharded_samples:
        actual = list(
            shards._unpack_shards(sharded_samples._packed.toArrow().to_batches())
        )
    assert [shard.number for shard in actual] == [
        shard_id * batch_size for shard_id in np.unique(shard_ids)
    ]
    for shard_id, shard in enumerate(actual):
        for name in samples.columns:
            np.testing.assert_array_equal(
                getattr(shard, name),
                to_matrix(sorted_samples[name])[shard_ids == shard_id],
            )


@pytest.mark.parametrize(
    ("n_rows", "count", "batch_size"),
    [(0, 2, 4), (5, 7, 1), (100, 1, 64), (35_000, 3, 64)],
)
def test_batches_are_assigned_to_shards_round_robin(spark, n_rows, count, batch_size):
    samples = spark.range(n_rows).selectExpr(
        "array(sqrt(id % 20000), 1d) AS features", "array(id % 5 / 2) AS labels"
    )
    assert_sharded_in_hash_order(samples, count, batch_size)


def test_batch_rows_are_packed_into_one_record():
    features = np.arange(400.0).reshape(200, 2)
    samples = pa.table(
        {
            "piece": [3] * 200,
            "features": to_arrays(features),
            "labels": to_arrays(features[:, :1]),
        }
    )
    runs = pa.Table.from_batches(
        shards._cut(samples.to_batches(), starts={3: 60}, batch_size=64)
    )
    assert runs[POSITION].to_pylist() == [60, 64, 128, 192, 256]
    expanded_rows = pa.Table.from_batches(
        shards._expand_runs(runs.slice(1).to_batches())
    )
    assert expanded_rows[POSITION].to_pylist() == list(range(64, 260))
    np.testing.assert_array_equal(to_matrix(expanded_rows["features"]), features[4:])


def test_multiple_labels_stay_aligned_with_features_without_join(spark, capsys):
    labels_expr = (
        "array(sqrt(id), id + 0.5d, if(id % 9 = 0, NULL, id - 0.5d)) AS labels"
    )
    samples = spark.range(1_000).selectExpr(
        "array(id / 3, id / 7) AS features", labels_expr
    )
    assert_sharded_in_hash_order(samples, 4, 16)
    with Shards(samples, 4, 16) as sharded_samples:
        sharded_samples._packed.explain()
    assert "Join" not in capsys.readouterr().out


def test_record_count_is_independent_of_feature_count():
    features = np.random.default_rng(0).normal(size=(130, 100))
    samples = pa.table(
        {
            "piece": [0] * 130,
            "features": to_arrays(features),
            "labels": to_arrays(features[:, :1]),
        }
    )
    runs = list(shards._cut(samples.to_batches(100), starts={0: 0}, batch_size=64))
    assert [batch["n_rows"].to_pylist() for batch in runs] == [[64, 36], [28, 2]]
    [shard] = shards._unpack_shards(shards._pack_shards(shards._expand_runs(runs)))
    np.testing.assert_array_equal(shard.features, features)
