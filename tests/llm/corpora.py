"""Small synthetic corpora and a brute-force reference implementation shared by several tests."""

from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.workspace import create_small_df

SYLLABLES = "an be ca de el fo gi ha in jo ke lu mo ne or pa qui re st th ün vé".split()


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with ids starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that collide with operators' internal columns or need quoting."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*names, "_salt", "_found", "_key_hash", "row", "a.b")
        }
    )


def brute_force_connected_components(
    items: dict, has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Return each id's component (its smallest reachable id) and degree by comparing all pairs."""
    components, degrees = {key: key for key in items}, dict.fromkeys(items, 0)
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            min_label, max_label = sorted((components[left], components[right]))
            if min_label != max_label:
                components = {
                    key: min_label if label == max_label else label
                    for key, label in components.items()
                }
    return {key: (components[key], degrees[key]) for key in items}
