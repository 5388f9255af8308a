"""Test the toxicity classifier's held-out accuracy and its components. The insults are synthetic and target no one."""

import zlib
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equity_engine.llm.boosting import CalibratedTrees, Calibration
from equity_engine.llm.queries import toxicity_scores
from equity_engine.llm.toxicity import drop_toxic, fit_toxicity
from equity_engine.llm.toxicity_features import FEATURES, Lexicon, build_feature_matrix
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import make_documents, generate_words, add_extra_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def extract_features(*texts: str | None) -> list[dict]:
    lexicon = Lexicon(pa.array(["zorb", "grix "]), np.array([2, 1]))
    return [
        dict(zip(FEATURES, row, strict=True))
        for row in build_feature_matrix(pa.array(texts, pa.string()), lexicon)
    ]


def test_features_match_hand_computed_values():
    targeted, pronoun_only, insult_only, learned_terms, empty = extract_features(
        "YOU are a m0r0n!!", "it is you", "idiot", "Zorb, grixing", None
    )
    assert (targeted["insults_density"], targeted["insults_near_second_person"]) == (
        0.25,
        1,
    )
    assert (targeted["second_person_proximity"], targeted["capital_share"]) == (
        1 / 3,
        3 / 14,
    )
    assert (targeted["obfuscation_rate"], targeted["obfuscated_insults"]) == (0.25, 1)
    assert (targeted["exclamation_density"], targeted["shouted_word_share"]) == (
        0.5,
        0.25,
    )
    assert (
        pronoun_only["second_person_proximity"]
        == insult_only["second_person_proximity"]
        == 0
    )
    assert (
        learned_terms["sure_words_hits"],
        learned_terms["sure_stems_hits"],
        learned_terms["likely_stems_hits"],
    ) == (1, 0, 1)
    assert set(empty.values()) == {0}


def test_isotonic_regression_pools_adjacent_violators():
    curve = Calibration.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0.0, 1, 0, 0, 1, 1])
    )
    assert curve(np.array([-9, 1, 2, 3, 4, 4.5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] > 0.3), 0.8, 0.1
    )
    labels = (rng.random(12_000) < true_probabilities).astype(float)
    trees = CalibratedTrees(features[:8_000], labels[:8_000], np.arange(8_000) % 5)
    assert (
        np.abs(trees.chances(features[8_000:]) - true_probabilities[8_000:]).mean()
        < 0.04
    )


def test_learns_unknown_insults_without_label_leakage(spark, folder):
    rng, texts = Random(0), []
    insults = [
        f"{stem}{suffix}"
        for stem in ("zorbu", "grix")
        for suffix in ("", "s", "ing", "er")
    ]
    for doc_id in range(600):
        words = generate_words(rng, rng.randint(20, 200))
        words += rng.choices(insults, k=2 + len(words) // 50) * (doc_id % 6 == 0)
        texts.append(" ".join(rng.sample(words, len(words))))
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(600)]
    corrupted_labels = [
        (doc_id, int((doc_id % 6 == 0) != held_out[doc_id])) for doc_id in range(600)
    ]
    make_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, corrupted_labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )

    scored = toxicity_scores(spark, folder).toPandas().sort_values("doc_id")
    assert scored.held_out.tolist() == held_out and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.doc_id % 6 == 0))[
        scored.held_out
    ].mean() >= 0.99


def test_learns_variable_length_stems_only_from_multiple_documents(spark):
    toxic_texts = [
        f"zoq{n}a zoq{n}b zoq{n}c grixa{n}a grixa{n}b grixa{n}c incidental"
        for n in "klm"
    ]
    texts = [*toxic_texts, "chant " * 500, *(f"grixo{n} zone " * 3 for n in "abcdefgh")]
    labels = create_small_df(
        spark,
        ((doc_id, int(doc_id < 4)) for doc_id in range(len(texts))),
        LABELS_SCHEMA,
    )
    lexicon = fit_toxicity(make_documents(spark, texts), labels).lexicon
    assert dict(zip(lexicon.terms.to_pylist(), lexicon.grades)) == {
        "zoq ": 2,
        "grixa ": 2,
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labelled = (
        toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    test_set = labelled[labelled.held_out]
    assert (
        test_set.predicted[test_set.toxic == 1].mean() >= 0.6
        and test_set.predicted[test_set.toxic == 0].mean() <= 0.02
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 1), (1, 1), (2, 1), (2, 0), (4, None), (None, 0), (99, 0)], 1)],
)
def test_degenerate_training_data_yields_constant_score(spark, labels, score):
    docs = add_extra_columns(
        make_documents(spark, [None, "", "same", "same", "long " * 300_000]),
        "toxic",
        "score",
        "fold",
    )
    model = fit_toxicity(docs, create_small_df(spark, labels, LABELS_SCHEMA))
    assert to_sorted_tuples(docs.select(model.score(F.col("text")))) == [(score,)] * 5
    assert drop_toxic(docs, model).count() == 5 * (1 - score)
    assert drop_toxic(docs.limit(0), model).columns == docs.columns
