"""Detect license notices with an exact containment join between text blocks and templates.

Uses the prefix and positional filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With words sorted by ascending frequency, a matching block must share a token
with the template's prefix, at a position that leaves enough tokens in both to reach the required overlap.
"""

import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.columns import evaluate_once
from equity_engine.llm.license_templates import PHRASES, TEMPLATES
from equity_engine.workspace import materialize, create_small_df

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 100_000

# Split blocks on blank lines or sentence punctuation at the end of a line, so wrapped lines stay together.
BLOCK_END = r"[.!?\n][ \t\r]*\n"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NO_MATCHES = "array<struct<block:int, label:string, containment:double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan for licenses and return ``doc_id, n_words, mentions, matches`` for each row of ``docs``.

    ``mentions`` lists the ``word`` index and ``label`` of each phrase occurrence. ``matches`` lists
    ``block, label, containment`` for each block containing at least ``threshold`` of a template's distinct
    words, in any order. A match is dropped if its words are a proper subset of another label's match, so
    "CC BY-NC" is not also reported as "CC BY". Text is tokenized on ASCII whitespace and punctuation, and
    only A-Z is lowercased. Word and block indices are zero-based.

    Null and empty texts yield zero words and empty lists. Rows are processed independently, regardless of
    id. Texts are read once and never shuffled; only the templates (at most ``MAX_TEMPLATE_WORDS`` words)
    are broadcast.
    """
    word_sets = [
        (label, set(_tokenize(text)))
        for label, texts in templates.items()
        for text in texts
    ]
    sizes = [len(words) for _, words in word_sets]
    if (
        not 0 < threshold <= 1
        or not sizes
        or not all(sizes)
        or sum(sizes) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"The threshold must be in (0, 1], and templates need from 1 to {MAX_TEMPLATE_WORDS} words"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    summaries = materialize(
        _summarize_documents(docs, vocabulary, phrases), "license-words"
    )

    blocks = summaries.select("row", F.posexplode("blocks").alias("block", "words"))
    frequency = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    ranked_words = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    matches = _keep_most_specific_matches(
        _containment_join(blocks, word_sets, ranked_words, Fraction(str(threshold)))
    )
    return summaries.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array().cast(_NO_MATCHES)).alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.translate(_LOWER_CASE))


def _summarize_documents(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Reduce each document to its word count, phrase mentions and distinct in-vocabulary words per block."""
    text = F.coalesce("text", F.lit(""))
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        ascii_lowered
    )
    blocks = F.transform(
        F.split(lowered, BLOCK_END),
        lambda block: F.regexp_extract_all(block, F.lit(WORD), 0),
    )

    def summarize(blocks: Column) -> Column:
        in_vocab = F.transform(
            blocks,
            lambda words: F.array_distinct(
                F.filter(words, lambda w: w.isin(vocabulary))
            ),
        )
        return evaluate_once(
            F.flatten(blocks),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_mentions(words, phrases).alias("mentions"),
                in_vocab.alias("blocks"),
            ),
        )

    summaries = docs.select("doc_id", F.inline(F.transform(F.array(blocks), summarize)))
    return summaries.withColumn("row", F.monotonically_increasing_id())


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda start: (words[start] == phrase[0])
            & (F.slice(words, start + 1, len(phrase)) == F.lit(phrase)),
        )
        mentions = F.transform(
            starts,
            lambda start: F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(F.array_contains(words, phrase[-1]), mentions).otherwise(empty)

    empty = F.array().cast("array<struct<word:long, label:string>>")
    return F.sort_array(
        F.concat(
            empty,
            *(
                find_phrase(_tokenize(phrase), label)
                for phrase, label in phrases.items()
            ),
        )
    )


def _containment_join(
    blocks: DataFrame,
    word_sets: Sequence[tuple[str, set[str]]],
    ranked_words: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Return ``row, block, label, shared, containment`` for each block-template pair that meets the threshold."""
    word_ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}
    postings = []
    for label, words in word_sets:
        template, overlap = sorted(word_ranks[word] for word in words), ceil(
            threshold * len(words)
        )
        postings += [
            (token, label, template, overlap)
            for token in template[: len(template) - overlap + 1]
        ]
    index = create_small_df(
        blocks.sparkSession,
        postings,
        "token long, label string, template array<long>, needed int",
    )
    min_overlap = min(overlap for *_, overlap in postings)
    indexed_words = sorted({ranked_words[token - 1] for token, *_ in postings})

    tokens = F.sort_array(
        F.transform("words", lambda word: F.array_position(F.lit(ranked_words), word))
    )
    prefixes = (
        blocks.filter(
            (F.size("words") >= min_overlap)
            & F.exists("words", lambda word: word.isin(indexed_words))
        )
        .select("row", "block", tokens.alias("tokens"))
        .select(
            "*",
            F.posexplode(
                F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
            ).alias("position", "token"),
        )
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    candidates = prefixes.join(F.broadcast(index), "token").filter(
        length_filter & positional_filter
    )
    # A pair can join on several tokens; deduplicate by keeping only the row for its first shared token.
    return (
        candidates.withColumn("shared", F.array_intersect("tokens", "template"))
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("token"))
        )
        .select(
            "row",
            "block",
            "label",
            "shared",
            (F.size("shared") / F.size("template")).alias("containment"),
        )
    )


def _keep_most_specific_matches(pairs: DataFrame) -> DataFrame:
    """Return ``row, matches``, dropping matches whose words are a proper subset of another label's in that block."""

    def is_subsumed(match: Column) -> Column:
        return F.exists(
            "found",
            lambda other: (other["label"] != match["label"])
            & (F.size(other["shared"]) > F.size(match["shared"]))
            & (F.size(F.array_except(match["shared"], other["shared"])) == 0),
        )

    block_matches = F.collect_list(
        F.struct("block", "label", "containment", "shared")
    ).alias("found")
    best_matches = F.transform(
        F.filter("found", lambda m: ~is_subsumed(m)), lambda m: m.dropFields("shared")
    )
    per_block = pairs.repartition("row").groupBy("row", "block").agg(block_matches)
    matches = F.sort_array(F.array_distinct(F.flatten(F.collect_list(best_matches))))
    return per_block.groupBy("row").agg(matches.alias("matches"))
