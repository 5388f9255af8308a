"""Train a toxicity classifier on labelled documents and score a corpus with calibrated probabilities."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.batches import (
    bounded_slices,
    map_texts,
    limit_arrow_batch_size,
    split_words,
)
from equity_engine.llm.boosting import CalibratedTrees
from equity_engine.llm.frames import bounded_sample, filter_by_ids
from equity_engine.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    build_feature_matrix,
    extract_terms,
)
from equity_engine.workspace import working_copies

THRESHOLD = 0.7
FOLDS = 5

# Count repeats, as abusive terms recur in a text more than incidental ones, but cap them so no single text dominates.
_MAX_TERM_COUNT_PER_TEXT = 3
# Term grade -> (minimum occurrences in toxic texts, minimum fraction of all occurrences that are in toxic texts).
_GRADE_THRESHOLDS = {2: (9, 0.9), 1: (7, 0.6)}


class ToxicityModel(NamedTuple):
    """A toxicity classifier made up of a size-limited lexicon and a calibrated tree ensemble."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Return the probability (0 to 1) that the full text is toxic. Null is scored as an empty string."""
        return map_texts(
            lambda texts: self.trees.chances(build_feature_matrix(texts, self.lexicon)),
            text,
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 40_000,
    max_terms: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` documents from ``labels`` (``doc_id, toxic``), sampled by a seeded hash.

    The lexicon holds up to ``max_terms`` words and stems that indicate toxicity. Training features use
    out-of-fold lexicons so that target leakage does not make the trees over-rely on lexicon matches.

    Features come from the text only. Null labels and labels without a document are ignored, identical texts
    are deduplicated, and conflicting labels resolve to toxic. With no labels, every score is 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    is_toxic = F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    with working_copies("toxicity") as materialize:
        sampled_labels = materialize(
            bounded_sample(doc_labels, max_rows, F.xxhash64(F.lit(seed), "doc_id"))
        )
        text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        texts = filter_by_ids(docs.select("doc_id", text), sampled_labels, keep=True)
        examples = texts.join(sampled_labels, "doc_id").groupBy(
            F.xxhash64(F.lit(seed), "text").alias("lot"), "text"
        )
        examples = materialize(
            examples.agg(F.max("toxic").alias("toxic")).withColumn(
                "fold", F.pmod("lot", F.lit(FOLDS))
            )
        )

        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, max_terms)
        schema = "lot long, toxic boolean, fold long, features array<double>"
        rows = (
            examples.mapInArrow(
                partial(_out_of_fold_features, out_of_fold_lexicons), schema
            )
            .toArrow()
            .sort_by("lot")
        )
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURES))
    trees = CalibratedTrees(
        features, rows["toxic"].to_numpy().astype(float), rows["fold"].to_numpy()
    )
    return ToxicityModel(lexicon, trees)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows with a toxicity score below ``threshold``. Rows are scored independently."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all folds."""

    def compute_grade(held_out_fold: int) -> Column:
        toxic_count, total_count = (
            F.sum(F.when(F.col("fold") != held_out_fold, F.col(name)))
            for name in ("toxic", "seen")
        )
        grade_cases = (
            F.when(
                (toxic_count >= min_count) & (toxic_count >= min_ratio * total_count),
                grade,
            )
            for grade, (min_count, min_ratio) in _GRADE_THRESHOLDS.items()
        )
        return F.coalesce(*grade_cases, F.lit(0))

    terms = (
        examples.mapInArrow(
            _count_terms, "term string, fold long, toxic long, seen long"
        )
        .groupBy("term")
        .agg(
            F.array(*map(compute_grade, range(FOLDS + 1))).alias("grades"),
            F.sum("toxic").alias("evidence"),
        )
        .filter(F.array_max("grades") > 0)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    grades = pc.list_flatten(terms["grades"]).to_numpy().reshape(-1, FOLDS + 1)
    return [
        Lexicon(terms["term"].combine_chunks(), column.astype(np.int8))
        for column in grades.T
    ]


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in batch["fold"].unique().to_pylist():
            rows = batch.filter(pc.field("fold") == fold)
            yield from (
                (fold, rows[row_slice]) for row_slice in bounded_slices(rows["text"])
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and total term counts for each slice, capped at ``_MAX_TERM_COUNT_PER_TEXT`` per text."""
    for fold, rows in _split_by_fold(batches):
        words = split_words(rows["text"])
        is_toxic = np.asarray(rows["toxic"])
        for terms in extract_terms(words.distinct):
            encoded = terms.fill_null("").dictionary_encode()
            n_terms = len(encoded.dictionary)
            pair_keys, frequencies = np.unique(
                words.owners * n_terms + encoded.indices.to_numpy()[words.codes],
                return_counts=True,
            )
            text_ids, term_ids = np.divmod(pair_keys, max(n_terms, 1))
            frequencies = np.minimum(frequencies, _MAX_TERM_COUNT_PER_TEXT)
            pair_counts = {
                "toxic": frequencies * is_toxic[text_ids],
                "seen": frequencies,
            }
            term_counts = {
                name: np.bincount(term_ids, values).astype(np.int64)
                for name, values in pair_counts.items()
            }
            batch = pa.record_batch(
                {
                    "term": encoded.dictionary.cast(pa.string()),
                    "fold": np.full(n_terms, fold),
                    **term_counts,
                }
            )
            yield batch.filter(pc.not_equal(batch["term"], ""))


def _out_of_fold_features(
    lexicons: list[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fold, rows in _split_by_fold(batches):
        features = build_feature_matrix(rows["text"], lexicons[fold])
        yield rows.select(["lot", "toxic", "fold"]).append_column(
            "features", pa.array(list(features))
        )
