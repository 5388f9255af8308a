"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.llm import (
    embedding_dedup,
    jaccard,
    licenses,
    line_dedup,
    mixing,
    pieces,
    secret_scan,
    top_k,
    toxicity,
)
from equity_engine.sources.tables import read_table
from equity_engine.workspace import materialize, repartition_if_small

SOURCE_WEIGHTS = (3, 1, 2)
QUERY_SPACING = 50


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether decoding reproduces the text."""
    return tokenize(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a mix of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    plan = plan_weighted_mix(_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus and report the removed line positions per document."""
    cleaned = line_dedup.remove_repeated_lines(_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-pattern match counts, a hash of those matches, and all pattern and lexer spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top 5 other vectors by inner product, after quantizing to 1/256."""
    vectors = materialize(
        top_k.quantize_embeddings(read_table(spark, data_dir, "embeddings")),
        "integer-vectors",
    )
    return top_k.search(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, k=5
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, its cluster, and whether it is retained."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out third of the labels."""
    score = corpus_toxicity_model(spark, data_dir).score(F.col("text"))
    scored = _documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, mention and template labels, and highest containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and neighbor count at Jaccard similarity >= 0.85 over four-word shingles."""
    return jaccard.cluster_similar_documents(
        _documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens, round_trip`` per row using the default model. Null text has no tokens."""
    model = pieces.load_model()
    return pieces.encode(docs, model).select(
        "doc_id",
        "token_ids",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        pieces.decode(F.col("token_ids"), model)
        .eqNullSafe(F.col("text"))
        .alias("round_trip"),
    )


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with round-robin ``SOURCE_WEIGHTS``, a 150% word budget and at most two copies per document."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
