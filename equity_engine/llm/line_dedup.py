"""Deduplicate passages across the corpus by hashing sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.columns import evaluate_once
from equity_engine.llm.frames import left_join_as_struct, with_group_aggregates
from equity_engine.workspace import materialize, working_copy

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate passages from ``text``, adding ``n_lines`` (original count) and zero-based ``removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. Its first
    occurrence by ``doc_id`` and position is kept. Every line spanned by a later occurrence is removed,
    including blank lines and duplicates within the same document. All other text is preserved verbatim.

    No rows are dropped. Null and empty texts have zero lines and are unchanged, as are texts shorter than
    one window. A text with all lines removed becomes empty. Null ids sort first. Rows with the same id and
    text are treated as one document and get the same result; different texts sharing an id are ordered by
    hash. Windows are grouped by their 128-bit hash only, and each text is shuffled at most once.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    text = F.col("text")
    windows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text).select(
        "doc_id", "text_hash", F.inline(_hash_line_windows(text, window_lines))
    )
    with working_copy(windows, "line-windows") as occurrences:
        duplicates = materialize(_find_duplicate_lines(occurrences), "repeated-lines")

    # Force a sort-merge join: position arrays compress so well that the planner might otherwise broadcast them.
    joined, match_col = left_join_as_struct(
        docs,
        duplicates.hint("merge"),
        doc_id=F.col("doc_id"),
        text_hash=F.xxhash64(text),
    )
    removed = F.col(match_col)["lines"]
    return (
        joined.withColumns(
            {
                "n_lines": F.when(
                    text != "", F.regexp_count(text, F.lit("\n")) + 1
                ).otherwise(0),
                "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
            }
        )
        .withColumn(
            "text",
            F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        )
        .drop(match_col)
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each window's 128-bit hash, as two 64-bit halves, and its first and last line positions."""
    indexed_lines = F.transform(
        F.split(text, "\n"),
        lambda line, position: F.struct(
            F.btrim(line, F.lit(_WHITESPACE)).alias("line"), position.alias("position")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            line_texts = [
                lines[index + offset]["line"] for offset in range(window_size)
            ]
            return F.struct(
                F.xxhash64(F.lit(0), *line_texts).alias("hash_high"),
                F.xxhash64(F.lit(1), *line_texts).alias("hash_low"),
                first_line["position"].alias("first_line"),
                lines[index + (window_size - 1)]["position"].alias("last_line"),
            )

        return F.transform(
            F.slice(lines, 1, F.greatest(F.size(lines) - (window_size - 1), F.lit(0))),
            hash_window,
        )

    return evaluate_once(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""), build_windows
    )


def _find_duplicate_lines(occurrences: DataFrame) -> DataFrame:
    """Return each document's distinct line positions spanned by duplicate windows, excluding first occurrences."""
    location_cols = ["doc_id", "text_hash", "first_line"]
    duplicate_windows = with_group_aggregates(
        occurrences,
        ["hash_high", "hash_low"],
        [
            F.min(F.struct(*location_cols)).alias("original"),
            F.count("*").alias("occurrences"),
        ],
        salt_by=location_cols,
        having=F.col("occurrences") > 1,
    )
    return (
        duplicate_windows.filter(F.struct(*location_cols) != F.col("original"))
        .select(
            "doc_id",
            "text_hash",
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)
