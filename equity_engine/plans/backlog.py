"""Resumable processing of a backlog of ingest runs, safe to interrupt after any write.

Runs are loaded oldest first in batches (waves), each using one set of joins regardless of its size.
A batch records its runs, merges its rows into each table, attributing each row to the earliest run
that fetched it, and finally appends its runs to the ledger. Every write carries the batch's tag,
so a restart skips completed writes and preserves the row attribution.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equity_engine.functions.columns import column
from equity_engine.operators.features import RawTables
from equity_engine.operators.joins import join_skewed, union_with_kind
from equity_engine.operators.merging import merge_rows
from equity_engine.operators.ranking import POSITION, number_rows_by_range
from equity_engine.plans.ingestion import adopt, open_tables, read_runs_and_responses
from equity_engine.schemas import KINDS, RAW_SCHEMAS, STATEMENT_KINDS, STOCK
from equity_engine.sources.providers import (
    validate_calls,
    get_loadable_records,
    find_run_failures,
)
from equity_engine.sources.tables import METADATA_PREFIX, Table, read_raw_tables
from equity_engine.workspace import (
    map_concurrently,
    new_scratch_path,
    scratch_space,
    create_small_df,
)

RUNS_PER_BATCH = 1_000_000

_SOURCE_RUN_ID = f"{METADATA_PREFIX}run_id"
_LEDGER_SCHEMA = "run_id bigint, status string, calls bigint, bad_calls bigint, fetched_rows bigint, added_rows bigint"


class Backlog:
    """Loads pending runs into a folder's raw tables and tracks finished runs in a ledger."""

    def __init__(self, spark: SparkSession, table_folder: str):
        self.spark = spark
        self.tables = open_tables(spark, table_folder)
        self.waves, self.calls, self.ledger, self.rejected = (
            Table(spark, table_folder, name)
            for name in ("waves", "calls", "ledger", "rejected")
        )

    def finished_runs(self) -> DataFrame:
        """Return each finished run's status, call counts, and counts of rows it fetched and was first to insert."""
        return (
            self.ledger.read()
            if self.ledger.exists()
            else create_small_df(self.spark, [], _LEDGER_SCHEMA)
        )

    def work(
        self,
        runs: DataFrame,
        responses: DataFrame,
        *,
        start_from: RawTables | None = None,
        runs_per_wave: int = RUNS_PER_BATCH,
        max_steps: int | None = None,
    ) -> list[str]:
        """Load runs not yet in the ledger, stopping after ``max_steps`` if set, and return the completed steps."""
        map_concurrently(
            self.spark,
            lambda kind: adopt(self.tables[kind], start_from[kind]),
            start_from or (),
        )
        return list(islice(self._steps(runs, responses, runs_per_wave), max_steps))

    def _steps(
        self, runs: DataFrame, responses: DataFrame, runs_per_wave: int
    ) -> Iterator[str]:
        while True:
            tag = f"wave-{sum(committed_tag.startswith('wave-') for committed_tag in self.ledger.tags())}"
            batch_runs = self.waves.written(tag)
            if batch_runs is None:
                pending_runs = runs.join(self.finished_runs(), "run_id", "left_anti")
                if pending_runs.isEmpty():
                    return
                with scratch_space(self.spark):
                    ranked_runs = number_rows_by_range(
                        pending_runs.select("started_at", "run_id"),
                        [],
                        ["started_at", "run_id"],
                    )
                    oldest_runs = ranked_runs.filter(F.col(POSITION) < runs_per_wave)
                    batch_runs = self.waves.replace(
                        runs.join(oldest_runs, "run_id", "left_semi"), tag
                    )
                yield f"{tag}: runs chosen"
            yield from self._load(batch_runs, responses, tag)

    def _schema_of(self, kind: str) -> StructType:
        return (
            self.tables[kind].read().schema
            if self.tables[kind].exists()
            else RAW_SCHEMAS[kind]
        )

    def _load(
        self, batch_runs: DataFrame, responses: DataFrame, tag: str
    ) -> Iterator[str]:
        schemas = map_concurrently(self.spark, self._schema_of, KINDS)
        validated_calls = self.calls.written(tag)
        if validated_calls is None:
            responses_in_range = responses.filter(
                F.col("run_id").between(
                    *batch_runs.agg(F.min("run_id"), F.max("run_id")).first()
                )
            )
            validated_calls = self.calls.replace(
                validate_calls(batch_runs, responses_in_range, schemas), tag
            )
            yield f"{tag}: calls checked"

        # The wave column makes the merge return all failures as new, even those already recorded by a regular ingest.
        failures = merge_rows(
            self.rejected,
            find_run_failures(batch_runs, validated_calls).withColumn(
                "wave", F.lit(tag)
            ),
            tag,
        )

        def merge_kind(kind: str) -> None:
            records = get_loadable_records(validated_calls, failures, kind, "run_id")
            timestamped_records = join_skewed(
                records, batch_runs.select("run_id", "started_at"), ["run_id"]
            )
            earliest_run_id = F.min_by(
                "run_id", F.struct("started_at", "run_id")
            ).alias(_SOURCE_RUN_ID)
            merge_rows(
                self.tables[kind],
                timestamped_records.groupBy(*map(column, schemas[kind].names)).agg(
                    earliest_run_id
                ),
                tag,
            )

        for step, kinds in (("statements", STATEMENT_KINDS), ("prices", [STOCK])):
            if pending_kinds := [
                kind for kind in kinds if not self.tables[kind].has(tag)
            ]:
                map_concurrently(self.spark, merge_kind, pending_kinds)
                yield f"{tag}: {step} merged"

        inserted_by_kind = map_concurrently(
            self.spark, lambda kind: self.tables[kind].written(tag), KINDS
        )
        self.ledger.append(
            _build_ledger_rows(batch_runs, validated_calls, inserted_by_kind), tag
        )
        yield f"{tag}: finished"


def _build_ledger_rows(
    runs: DataFrame, validated_calls: DataFrame, inserted_by_kind: RawTables
) -> DataFrame:
    record_count = F.coalesce(*(F.array_size(F.col(kind)["records"]) for kind in KINDS))
    call_stats = validated_calls.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count("error").alias("bad_calls"),
        F.sum(record_count).alias("fetched_rows"),
    )
    inserted_counts = (
        union_with_kind(inserted_by_kind)
        .groupBy(F.col(_SOURCE_RUN_ID).alias("run_id"))
        .count()
    )
    is_failed = F.col("markers").isNull() | (F.col("bad_calls") > 0)
    return (
        runs.join(call_stats, "run_id", "left")
        .join(inserted_counts, "run_id", "left")
        .fillna(0)
        .select(
            "run_id",
            F.when(is_failed, "failed").otherwise("loaded").alias("status"),
            "calls",
            "bad_calls",
            F.when(is_failed, 0).otherwise(F.col("fetched_rows")).alias("fetched_rows"),
            F.col("count").alias("added_rows"),
        )
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backlog between the statement and price merges, resume it from disk and return the ledger."""
    folder = new_scratch_path(spark, "raw")
    runs, responses = read_runs_and_responses(spark, data_dir)
    Backlog(spark, folder).work(
        runs, responses, start_from=read_raw_tables(spark, data_dir), max_steps=3
    )
    resumed_backlog = Backlog(spark, folder)
    resumed_backlog.work(runs, responses)
    return resumed_backlog.finished_runs()
