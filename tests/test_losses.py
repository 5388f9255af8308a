"""Tests that the Spark and NumPy loss implementations return the same values."""

import numpy as np

from equity_engine.model.losses import quantile_loss
from equity_engine.workspace import create_small_df


def test_quantile_loss_matches_numpy_without_python_udf(spark, capsys):
    pairs = np.array([[1.0, 3.5], [3.5, 1.0], [2.0, 2.0], [-1.0, 0.0]])
    loss = quantile_loss(0.9)
    df = create_small_df(spark, pairs.tolist(), "prediction double, label double")
    losses_df = df.select(loss.column(df.prediction, df.label))
    assert [value for (value,) in losses_df.collect()] == loss.value(*pairs.T).tolist()
    losses_df.explain()
    assert "Python" not in capsys.readouterr().out
