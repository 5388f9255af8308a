"""Corpus pipeline: filter toxic documents, deduplicate lines and documents, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.llm import jaccard, line_dedup, mixing, queries, toxicity
from equity_engine.sources import files
from equity_engine.sources.tables import read_table
from equity_engine.workspace import (
    new_scratch_path,
    scratch_space,
    repartition_if_small,
)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labels in ``sf_dir``. Null text is scored as an empty string.
    """
    return toxicity.drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and update ``n_chars`` for the modified documents.

    A document is dropped only if all its lines are removed. Null and empty texts have no lines and are kept.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_changed = F.size("removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter(
        ~is_changed | (F.size("removed_lines") < F.col("n_lines"))
    )
    return retained_df.select(
        F.inline(F.array(F.when(is_changed, updated_row).otherwise(F.col("row"))))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Uses a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no words never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document appears zero, one or two times with its original id. Texts with no words add nothing
    to the mix and are dropped.
    """
    return mixing.apply_mix(docs, queries.plan_weighted_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, token count and whether the ids decode to the original text."""
    return queries.tokenize(repartition_if_small(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in the shared scratch directory.

    Each intermediate output is deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_path:
            files.remove_owned_folder(spark, previous_path)
        docs = spark.read.parquet(path)
        previous_path = path
    return docs
