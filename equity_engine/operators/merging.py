"""Load fetched rows into a table with an insert-only merge (keeps every version) or an upsert (one row per key)."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from equity_engine.functions.columns import all_of, column
from equity_engine.functions.numbers import nan_to_null
from equity_engine.operators.ranking import get_top_n_per_group
from equity_engine.schemas import BAR_KEY
from equity_engine.sources.tables import METADATA_PREFIX, Table, drop_metadata_columns
from equity_engine.workspace import estimate_source_bytes, working_copy

ACTION = f"{METADATA_PREFIX}action"

# Lineage columns that identify when and where a record was fetched.
FETCH_COLUMNS = ("fetched_at", "response_id", "position")

# Above this size, it is worth the extra work to avoid shuffling a table.
LARGE_TABLE_BYTES = 128 << 20

# Maximum number of row hashes to broadcast directly. Larger sets are packed into a bitmap of 64-bit words.
MAX_BROADCAST_HASHES = 8_000_000
BITMAP_WORDS = 1 << 21


def merge_rows(
    table: Table,
    rows: DataFrame,
    tag: str | None = None,
    *,
    within: Callable[[DataFrame], DataFrame] | None = None,
    large_table_bytes: int = LARGE_TABLE_BYTES,
) -> DataFrame:
    """Append and return the distinct ``rows`` that are not already in the table, creating the table if needed.

    Columns are matched by name, and new ones are added to the schema. Null equals null and NaN equals NaN,
    so the merge is idempotent. A corrected row is appended alongside the old version. Stored rows are
    rewritten only for schema evolution, and metadata columns are written but not compared. ``within`` is an
    optional filter that limits which stored rows are compared; all of ``rows`` must pass it.
    """
    if (already_written_df := table.written(tag)) is not None:
        return already_written_df
    incoming_df = rows.distinct()
    if not table.exists():
        return table.append(incoming_df, tag)
    stored, incoming_df = align_columns(
        within(table.read()) if within else table.read(), incoming_df
    )
    stored = drop_metadata_columns(stored)
    if estimate_source_bytes(stored) <= large_table_bytes:
        return table.append(_find_new_rows(stored, incoming_df), tag)
    with working_copy(incoming_df, "load") as staged_df:
        return table.append(
            _find_new_rows(find_candidate_matches(stored, staged_df), staged_df), tag
        )


def _find_new_rows(stored: DataFrame, incoming_df: DataFrame) -> DataFrame:
    join_condition = all_of(
        column(name, "fresh").eqNullSafe(column(name, "stored"))
        for name in stored.columns
    )
    return incoming_df.alias("fresh").join(
        stored.alias("stored"), join_condition, "left_anti"
    )


def align_columns(
    stored: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the stored columns followed by any new ones, filling missing columns with null."""
    fields = [
        *stored.schema,
        *(field for field in incoming_df.schema if field.name not in stored.columns),
    ]

    def apply_merged_schema(rows: DataFrame) -> DataFrame:
        existing_cols = set(rows.columns)
        values = (
            (column(field.name) if field.name in existing_cols else F.lit(None), field)
            for field in fields
        )
        return rows.select(
            *(
                value.cast(f.dataType).alias(f.name, metadata=f.metadata)
                for value, f in values
            )
        )

    return (
        (stored, incoming_df)
        if stored.dtypes == incoming_df.dtypes
        else (apply_merged_schema(stored), apply_merged_schema(incoming_df))
    )


def find_candidate_matches(stored: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that match an incoming row.

    The incoming symbol and date ranges are pushed down to the scan for file skipping. An incoming batch is
    usually much smaller than the table, in which case its row hashes are broadcast and the table is filtered
    during the scan instead of being shuffled.
    """
    range_cols = [name for name in BAR_KEY if name in stored.columns]
    row_count, *ranges = incoming_df.agg(
        F.count("*"), *(F.struct(F.min(name), F.max(name)) for name in range_cols)
    ).first()
    for name, bounds in zip(range_cols, ranges):
        stored = stored.filter(F.col(name).isNull() | F.col(name).between(*bounds))
    hashes_df = incoming_df.select(_row_hash(stored).alias("_row_hash"))
    if row_count > MAX_BROADCAST_HASHES:
        return _split_by_bitmap(stored, _build_bitmap(hashes_df))[0]
    return stored.join(
        F.broadcast(hashes_df), _row_hash(stored) == F.col("_row_hash"), "left_semi"
    )


@contextmanager
def distinct_rows(
    stored: DataFrame, large_table_bytes: int = LARGE_TABLE_BYTES
) -> Iterator[DataFrame]:
    """Yield the deduplicated rows of a stored table. The result is valid only inside the ``with`` block.

    For large tables, only the row hashes and the potential duplicates they identify are shuffled.
    """
    if estimate_source_bytes(stored) <= large_table_bytes:
        yield stored.distinct()
        return
    duplicate_hashes_df = (
        stored.groupBy(_row_hash(stored).alias("_row_hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    with working_copy(_build_bitmap(duplicate_hashes_df), "repeats") as bitmap_df:
        potential_duplicates_df, unique_df = _split_by_bitmap(stored, bitmap_df)
        yield unique_df.select(*map(_normalize_negative_zero, stored.schema)).union(
            potential_duplicates_df.distinct()
        )


def _normalize_negative_zero(field: StructField) -> Column:
    """Replace -0.0 with 0.0 to match the output of ``distinct``."""
    if not isinstance(field.dataType, DoubleType | FloatType):
        return column(field.name)
    return (column(field.name) + F.lit(0).cast(field.dataType)).alias(
        field.name, metadata=field.metadata
    )


def _row_hash(rows: DataFrame) -> Column:
    return F.xxhash64(*map(column, rows.columns))


def _get_bitmap_position(row_hash: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(row_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(row_hash, 6), BITMAP_WORDS), bit_mask


def _build_bitmap(hashes_df: DataFrame) -> DataFrame:
    word_index, bit_mask = _get_bitmap_position(F.col("_row_hash"))
    return hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def _split_by_bitmap(
    rows: DataFrame, bitmap_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose hash may be in the bitmap and those whose hash is definitely not."""
    word_index, bit_mask = _get_bitmap_position(_row_hash(rows))
    joined_df = rows.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).drop(*bitmap_df.columns), joined_df.filter(
        ~is_set
    ).drop(*bitmap_df.columns)


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = (
        name for name, data_type in rows.dtypes if data_type in ("double", "float")
    )
    return rows.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def latest_fetch_first() -> list[Column]:
    """Return the sort order for fetched versions: latest response first, then by position within the payload."""
    return [F.desc("fetched_at"), F.desc("response_id"), F.asc("position")]


def upsert(
    stored: DataFrame,
    fetched_df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one whole row per key: the latest fetched row, or else the stored row sorting highest by ``tracked_cols``.

    ``fetched_df`` must also contain ``FETCH_COLUMNS``. The ``ACTION`` column records whether the key was
    'inserted', 'updated' (a tracked column changed) or 'kept'.
    """
    value_cols = [name for name in stored.columns if name not in key]

    def deduplicate_and_pack(
        rows: DataFrame, order_by: list[Column], alias: str
    ) -> DataFrame:
        return get_top_n_per_group(replace_nan_with_null(rows), key, order_by).select(
            *key, F.struct(*map(column, value_cols)).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    is_unchanged = new.isNull() | all_of(
        old[name].eqNullSafe(new[name]) for name in tracked_cols
    )
    action = (
        F.when(old.isNull(), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    joined_df = deduplicate_and_pack(
        stored, [column(name).desc() for name in tracked_cols], "old"
    ).join(
        deduplicate_and_pack(fetched_df, latest_fetch_first(), "new"), list(key), "full"
    )
    return joined_df.select(
        *key, F.coalesce(new, old).alias("row"), action.alias(ACTION)
    ).select(*key, "row.*", ACTION)
