"""Data providers that produce rows for the four raw tables from lists of symbols.

To ingest from another source, implement the ``deliver`` method of the ``Provider`` protocol.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from equity_engine.operators.joins import join_skewed, build_key_filter
from equity_engine.schemas import RAW_SCHEMAS, service_name
from equity_engine.sources import delimited
from equity_engine.sources.calls import (
    CALL_KEY,
    attach_payloads,
    explode_run_symbols,
    plan_calls,
    resolve_call_outcomes,
)
from equity_engine.sources.inference import widen_schemas
from equity_engine.sources.payloads import (
    PAYLOAD_FIELD,
    decode_responses,
    explode_records,
    get_successful_responses,
    format_unreadable_error,
)
from equity_engine.sources.service import RemoteService, fetch
from equity_engine.workspace import materialize, repartition_if_small

Schemas = Mapping[str, StructType]


class Delivery(NamedTuple):
    """Provider output: rows to merge, keyed by kind, and rejected input with the reason in ``error``."""

    rows: dict[str, DataFrame]
    rejected: DataFrame


class Provider(Protocol):
    """A source of statements and bars."""

    def deliver(self, runs: DataFrame, schemas: Schemas) -> Delivery:
        """Return rows with the given schemas for the symbols in the ``markers`` column of ``runs``."""


def validate_calls(
    runs: DataFrame, responses: DataFrame, schemas: Schemas, period: str = "annual"
) -> DataFrame:
    """Resolve and decode every call in ``runs``. ``error`` is null only for a successful, readable response.

    Only responses for these runs are decoded. Decoding precedes the shuffle because records are smaller than raw JSON.
    """
    responses = build_key_filter(runs, "run_id")(
        responses.filter(F.col("asked_period") == period)
    )
    outcomes = resolve_call_outcomes(plan_calls(runs), responses, period)
    error = F.when(
        F.col("outcome") != "ok", F.concat_ws(": ", "outcome", "payload")
    ).when(~F.col("readable"), format_unreadable_error())
    decoded = decode_responses(
        repartition_if_small(responses),
        schemas,
        any_kind=len(schemas) < len(RAW_SCHEMAS),
    )
    call_results = attach_payloads(outcomes, decoded, ("payload", *schemas, "readable"))
    return call_results.fillna({"readable": False}).withColumn("error", error)


def find_run_failures(runs: DataFrame, validated_calls: DataFrame) -> DataFrame:
    """Why runs fail: one row per bad call, and one per run that has no symbol list."""
    runs_without_symbols = runs.filter(F.col("markers").isNull()).select(
        "run_id", F.lit("no symbol list").alias("error")
    )
    failed_calls = validated_calls.filter(F.col("error").isNotNull()).select(
        *CALL_KEY, "error"
    )
    return failed_calls.unionByName(runs_without_symbols, allowMissingColumns=True)


def get_loadable_records(
    validated_calls: DataFrame, failures: DataFrame, kind: str, *passthrough_cols: str
) -> DataFrame:
    """Return records from runs with no failures, so that loading a run is all-or-nothing.

    ``failures`` should be materialized so the planner can use its size to decide whether to shuffle the records.
    """
    loadable_calls = join_skewed(
        validated_calls, failures.select("run_id").distinct(), ["run_id"], "left_anti"
    )
    return explode_records(loadable_calls, kind, *passthrough_cols)


def _add_api_field_metadata(schemas: Schemas) -> Schemas:
    """Return the schemas with metadata that maps each declared column to its API field name."""

    def annotate_field(kind: str, field: StructField) -> StructField:
        if field.name not in RAW_SCHEMAS[kind].names:
            return field
        return StructField(
            field.name,
            field.dataType,
            metadata={PAYLOAD_FIELD: service_name(field.name)},
        )

    return {
        kind: StructType([annotate_field(kind, field) for field in schema])
        for kind, schema in schemas.items()
    }


def _drop_api_field_metadata(df: DataFrame, kind: str) -> DataFrame:
    """Reset the field name mappings, since the table's next provider may use the declared column names."""
    declared_cols = (name for name in df.columns if name in RAW_SCHEMAS[kind].names)
    return df.withColumns(
        {
            name: F.col(name).alias(name, metadata={PAYLOAD_FIELD: name})
            for name in declared_cols
        }
    )


@dataclass(frozen=True)
class LoggedProvider:
    """Provider backed by a log of API responses.

    With ``widen``, unknown fields become new columns. With ``camel_case``, the payloads use the
    API field names instead of the table column names.
    """

    responses: DataFrame
    period: str = "annual"
    widen: bool = False
    camel_case: bool = False

    def payload_schemas(self, schemas: Schemas) -> Schemas:
        """Derive the schemas for decoding these responses from the target table schemas."""
        mapped = _add_api_field_metadata(schemas) if self.camel_case else schemas
        return (
            widen_schemas(
                mapped, get_successful_responses(self.responses, mapped, self.period)
            )
            if self.widen
            else mapped
        )

    def deliver(self, runs: DataFrame, schemas: Schemas) -> Delivery:
        validated_calls = materialize(
            validate_calls(
                runs, self.responses, self.payload_schemas(schemas), self.period
            ),
            "calls",
        )
        failures = materialize(find_run_failures(runs, validated_calls), "failures")
        records_by_kind = {
            kind: get_loadable_records(validated_calls, failures, kind)
            for kind in schemas
        }
        if self.camel_case:
            records_by_kind = {
                kind: _drop_api_field_metadata(df, kind)
                for kind, df in records_by_kind.items()
            }
        return Delivery(records_by_kind, failures)


@dataclass(frozen=True)
class LiveProvider:
    """Provider that calls the API and keeps all returned fields. Set ``landing_folder`` to make fetches resumable."""

    service: RemoteService
    landing_folder: str | None = None

    def fetch(self, calls: DataFrame) -> LoggedProvider:
        """Execute the calls once and return a provider backed by the stored responses."""
        responses = fetch(self.service, calls, self.landing_folder)
        return LoggedProvider(
            responses,
            self.service.period,
            widen=True,
            camel_case=self.service.camel_case,
        )

    def deliver(self, runs: DataFrame, schemas: Schemas) -> Delivery:
        return self.fetch(plan_calls(runs)).deliver(runs, schemas)


@dataclass(frozen=True)
class ExportProvider:
    """Provider that reads delimited text exports, filtered to the symbols in ``runs`` if given."""

    exports: DataFrame
    separator: str = ";"

    def deliver(self, runs: DataFrame | None, schemas: Schemas) -> Delivery:
        exports = self.exports
        if runs is not None:
            exports = join_skewed(
                exports,
                explode_run_symbols(runs).select("symbol").distinct(),
                ["symbol"],
                "left_semi",
            )
        rows = {
            kind: delimited.read_rows(exports, kind, schema, self.separator)
            for kind, schema in schemas.items()
        }
        return Delivery(rows, delimited.find_malformed_lines(exports, self.separator))
