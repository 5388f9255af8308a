"""Plain Parquet tables that any tool can read, with crash-safe and idempotent writes.

Spark first writes to a sibling staging directory, so a job can overwrite a table that it is reading.
A commit record then commits the write, and the staged files are moved in (append) or the staging
directory replaces the table (overwrite). If this is interrupted, ``read`` uses the commit record to
locate the data, and the next writer completes the move. A write can have a tag as its idempotency key:
reusing a committed tag is a no-op, which gives restarted jobs and replayed micro-batches exactly-once
semantics. An append never lists the table's files, so its cost does not depend on earlier appends.
A table supports one writer at a time, and only that writer may query tags.

Overwritten data is deleted only if this process wrote all of it. Otherwise it is moved to
``.<table>.superseded-*`` and left to the owner's retention policy.
"""

import json
import re
import uuid
from collections.abc import Iterable
from posixpath import join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equity_engine.schemas import KINDS, LOG_SCHEMAS, RAW_SCHEMAS, service_name
from equity_engine.sources import files
from equity_engine.workspace import RUN_ID, map_concurrently, is_own_scratch_path

# Prefix for load metadata columns, which are stored but excluded from reads by default.
METADATA_PREFIX = "_load_"

_LAST_WRITE = "_last_write"
_TAGS = "_tags"


class _WriteMetadata(NamedTuple):
    """Commit record for a write.

    ``number`` is its version, ``base`` is the version of the last overwrite, and ``draft`` is the staging ID.
    ``maker`` is the run that wrote all current files, or None if several runs contributed.
    """

    number: int
    base: int
    tag: str | None
    draft: str
    schema: dict
    maker: str | None
    n_files: int


class Table:
    """A table stored in the directory ``<path>``, or at ``<path>.parquet`` if that exists."""

    def __init__(self, spark: SparkSession, *path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = join(*path).rstrip("/")
        if files.exists(spark, f"{self.path}.parquet"):
            self.path += ".parquet"
        self.file_format = file_format
        self._pending = files.get_hidden_sibling_path(self.path, "pending")

    def exists(self) -> bool:
        """Check whether the table has been written by this library or an external tool."""
        return self._last_write() is not None or bool(
            files.list_data_entries(self.spark, self.path)
        )

    def is_foreign(self) -> bool:
        """Check whether the table was written by an external tool and has no commit record."""
        return self._last_write() is None and self.exists()

    def has(self, tag: str | None) -> bool:
        """Check whether a write with this tag has ever been committed."""
        if tag is not None and not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-', not {tag!r}"
            )
        self._finish_cut_off_write()
        return tag is not None and files.exists(self.spark, self._receipt(tag))

    def tags(self) -> list[str]:
        """Return the tags of all committed writes."""
        self._finish_cut_off_write()
        return [
            name
            for name in files.list_names(self.spark, join(self.path, _TAGS))
            if not name.startswith(".")
        ]

    def next_number(self) -> int:
        """Return the version number of the next write."""
        return last_commit.number + 1 if (last_commit := self._last_write()) else 1

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later appends do not affect it, but an overwrite invalidates it.

        Set ``bookkeeping`` to include the load metadata columns.
        """
        last_commit = self._last_write()
        if last_commit is None and not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        paths = [self.path]
        if last_commit and files.exists(
            self.spark, staging_dir := self._beside("draft", last_commit.draft)
        ):
            paths = (
                [staging_dir]
                if last_commit.base == last_commit.number
                else [self.path, staging_dir]
            )
        df = self.spark.read.load(
            paths,
            self.file_format,
            last_commit and StructType.fromJson(last_commit.schema),
        )
        return df if bookkeeping else drop_metadata_columns(df)

    def written(self, tag: str | None) -> DataFrame | None:
        """Return the rows committed with this tag, or None if there is no such write."""
        if not self.has(tag):
            return None
        version, file_names, schema = json.loads(
            files.read_text(self.spark, self._receipt(tag))
        )
        if version < self._last_write().base:
            raise LookupError(
                f"The rows written to {self.path} as {tag!r} have since been replaced"
            )
        return self._load(file_names, StructType.fromJson(schema))

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        if self.has(tag):
            return self.written(tag)
        self._commit(*self._draft(df), df.schema, tag, is_full=True)
        return self.spark.read.load(self.path, self.file_format, df.schema)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. It must include all table columns with matching types.

        If ``df`` adds columns or an external tool wrote the table, it is first rewritten so all files share a schema.
        """
        if self.has(tag):
            return self.written(tag)
        last_commit = self._last_write()
        if last_commit is None and not self.exists():
            return self.replace(df, tag)
        stored_types = _get_data_column_types(
            StructType.fromJson(last_commit.schema)
            if last_commit
            else self.read().schema
        )
        if missing_cols := sorted(
            stored_types.items() - _get_data_column_types(df.schema).items()
        ):
            raise ValueError(
                f"The rows to append to {self.path} lack its columns {missing_cols}"
            )
        staging_id, file_names = self._draft(df)
        new_fields = [
            field
            for field in df.schema
            if field.name not in stored_types
            and not field.name.startswith(METADATA_PREFIX)
        ]
        if new_fields or last_commit is None:
            null_cols = (
                F.lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in new_fields
            )
            self.replace(self.read().select("*", *null_cols))
        self._commit(staging_id, file_names, df.schema, tag, is_full=False)
        return self._load(file_names, df.schema)

    def compact(self) -> None:
        """Compact the small files from repeated appends into fewer, larger files."""
        self._finish_cut_off_write()
        self.replace(self.read().hint("rebalance"))

    def _draft(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a sibling staging directory and return the staging ID and data file names."""
        if files.is_file(self.spark, self.path) or files.exists(
            self.spark, join(self.path, "_delta_log")
        ):
            raise FileExistsError(
                f"{self.path} is a table of another layout; read from it, but write elsewhere"
            )
        staging_id = uuid.uuid4().hex[:12]
        with files.own_folder(
            self.spark, self._beside("draft", staging_id), keep_on_success=True
        ) as staging_dir:
            df.write.format(self.file_format).save(staging_dir)
            return staging_id, files.list_data_entries(self.spark, staging_dir)

    def _commit(
        self,
        staging_id: str,
        names: list[str],
        schema: StructType,
        tag: str | None,
        *,
        is_full: bool,
    ) -> None:
        last_commit = self._last_write()
        version = last_commit.number + 1 if last_commit else 1
        commit = _WriteMetadata(
            version, version, tag, staging_id, schema.jsonValue(), RUN_ID, len(names)
        )
        if not is_full:
            writer_run_id = RUN_ID if last_commit.maker == RUN_ID else None
            commit = commit._replace(
                base=last_commit.base,
                maker=writer_run_id,
                n_files=last_commit.n_files + len(names),
            )
        owns_old_data = is_full and (
            is_own_scratch_path(self.path)
            or last_commit is not None
            and self._made_all(last_commit)
        )
        files.write_text(self.spark, self._pending, json.dumps(commit._asdict()))
        self._move_in(commit, names)
        files.remove_owned_folder(
            self.spark,
            self._beside("superseded" if owns_old_data else "draft", staging_id),
        )

    def _made_all(self, commit: _WriteMetadata) -> bool:
        return (
            commit.maker == RUN_ID
            and len(files.list_data_entries(self.spark, self.path)) == commit.n_files
        )

    def _move_in(self, commit: _WriteMetadata, names: list[str]) -> None:
        """Move a commit's remaining staged files into the table. Every step is safe to retry if interrupted."""
        spark = self.spark
        staging_dir = self._beside("draft", commit.draft)
        is_full = commit.base == commit.number
        tags_dir = join(self.path, _TAGS)
        target_dir = staging_dir if is_full else self.path
        if files.exists(spark, staging_dir):
            if is_full and files.exists(spark, tags_dir):
                files.move(spark, tags_dir, join(staging_dir, _TAGS))
            if commit.tag and not files.exists(
                spark, manifest_path := join(target_dir, _TAGS, commit.tag)
            ):
                files.write_text(
                    spark,
                    manifest_path,
                    json.dumps([commit.number, names, commit.schema]),
                )
            if is_full:
                if files.exists(spark, self.path):
                    files.move(
                        spark, self.path, self._beside("superseded", commit.draft)
                    )
                files.move(spark, staging_dir, self.path)
            else:
                for name in names:
                    files.move(spark, join(staging_dir, name), join(self.path, name))
        files.move(spark, self._pending, join(self.path, _LAST_WRITE))

    def _finish_cut_off_write(self) -> None:
        if commit := self._note(self._pending):
            self._move_in(
                commit,
                files.list_data_entries(
                    self.spark, self._beside("draft", commit.draft)
                ),
            )

    def _last_write(self) -> _WriteMetadata | None:
        return self._note(self._pending) or self._note(join(self.path, _LAST_WRITE))

    def _note(self, path: str) -> _WriteMetadata | None:
        text = files.read_text(self.spark, path)
        return _WriteMetadata(**json.loads(text)) if text else None

    def _beside(self, prefix: str, staging_id: str) -> str:
        return files.get_hidden_sibling_path(self.path, f"{prefix}-{staging_id}")

    def _receipt(self, tag: str) -> str:
        return join(self.path, _TAGS, tag)

    def _load(self, names: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            [join(self.path, name) for name in names], self.file_format, schema
        )


def _get_data_column_types(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in schema
        if not field.name.startswith(METADATA_PREFIX)
    }


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the load metadata columns."""
    return df.drop(*(name for name in df.columns if name.startswith(METADATA_PREFIX)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>`` from ``folder`` as plain Parquet or, if installed, Delta.

    Externally written logs are read with their declared schemas. Raw tables keep their stored columns.
    """
    table = Table(spark, folder, name)
    if table.next_number() > 1:
        return table.read()
    if not files.exists(spark, table.path):
        raise FileNotFoundError(f"No table {name!r} in {folder}")
    if files.exists(spark, join(table.path, "_delta_log")):
        return spark.read.load(table.path, "delta")
    return spark.read.load(table.path, "parquet", LOG_SCHEMAS.get(name))


def read_raw_tables(
    spark: SparkSession, folder: str, kinds: Iterable[str] = KINDS
) -> dict[str, DataFrame]:
    """Read the raw tables in ``folder``, keyed by kind, mapping any API field names to the declared column names."""

    def read_raw_table(kind: str) -> DataFrame:
        df = read_table(spark, folder, kind)
        renames = {
            service_name(name): name
            for name in RAW_SCHEMAS[kind].names
            if name not in df.columns
        }
        return df.withColumnsRenamed(renames) if renames else df

    return map_concurrently(spark, read_raw_table, kinds)
