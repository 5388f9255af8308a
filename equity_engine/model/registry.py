"""Model serialization, registration and loading.

A saved model is a table of tensor chunks, where each row also carries the model metadata. A
registry stores these tables under ``<name>/<version>/``, and its metadata file identifies the model
to serve. A catalog is a flat alternative with two tables, ``model_versions`` and ``model_weights``.
"""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime
from posixpath import join
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.model.network import Weights, tensor_shapes
from equity_engine.model.price_model import PriceModel
from equity_engine.model.transport import check_model_size
from equity_engine.operators.scaling import Quartiles
from equity_engine.schemas import LABEL, LOG_SCHEMAS
from equity_engine.sources import files
from equity_engine.sources.tables import Table, read_table
from equity_engine.workspace import map_concurrently, create_small_df

METADATA_FILE = "model_metadata.json"

# Tensors are chunked because the recurrent matrix for 100 features takes 200 MB, too much for one row.
VALUES_PER_PART = 500_000

_SAVED_MODEL_SCHEMA = (
    f"{LOG_SCHEMAS['model_versions']}, label_names array<string>, training string, "
    "tensor string, n_rows int, n_cols int, first_value int, weights array<double>"
)


def model_to_frame(spark: SparkSession, model: PriceModel) -> DataFrame:
    """Serialize a model to a DataFrame with one row per tensor chunk."""
    check_model_size(spark, model.n_parameters)
    identity = model.version, model.name, model.registered_at
    hyperparameters = model.lstm_layers, model.lstm_dropout, model.learning_rate
    column_metadata = (
        model.features,
        model.quartiles.q1,
        model.quartiles.q3,
        model.labels,
    )
    description = (
        *identity,
        *hyperparameters,
        *column_metadata,
        json.dumps(dict(model.training)),
    )
    records = (
        (
            *description,
            name,
            *tensor.shape,
            offset,
            tensor.ravel()[offset : offset + VALUES_PER_PART],
        )
        for name, tensor in model.weights.items()
        for offset in range(0, tensor.size, VALUES_PER_PART)
    )
    return create_small_df(spark, records, _SAVED_MODEL_SCHEMA)


def model_from_frame(model_df: DataFrame) -> PriceModel:
    """Deserialize the output of ``model_to_frame``, validating tensor shapes against the model metadata."""
    chunk_table = model_df.toArrow().sort_by("first_value")
    return _assemble_model(
        chunk_table.drop_columns("weights").to_pylist()[0], chunk_table
    )


def _parse_quartiles(description: dict) -> Quartiles:
    return Quartiles(
        *(
            tuple(description[name])
            for name in ("feature_names", "feature_q1", "feature_q3")
        )
    )


def _assemble_tensors(chunk_table: pa.Table) -> Weights:
    chunks_by_tensor = defaultdict(list)
    for name, n_rows, n_cols, values in zip(
        *chunk_table.select(["tensor", "n_rows", "n_cols", "weights"]).columns
    ):
        chunks_by_tensor[name.as_py(), n_rows.as_py(), n_cols.as_py()].append(
            values.values.to_numpy()
        )
    for (name, n_rows, n_cols), chunks in chunks_by_tensor.items():
        if sum(map(len, chunks)) != n_rows * n_cols:
            raise ValueError(
                f"The values of tensor {name} do not fill its shape of {n_rows} by {n_cols}"
            )
    return {
        name: np.concatenate(chunks).reshape(shape)
        for (name, *shape), chunks in chunks_by_tensor.items()
    }


def _assemble_model(description: dict, chunk_table: pa.Table) -> PriceModel:
    return PriceModel(
        _assemble_tensors(chunk_table),
        _parse_quartiles(description),
        labels=tuple(description.get("label_names", [LABEL])),
        training=json.loads(description.get("training", "{}")),
        name=description["model_name"],
        version=description["model_version"],
        **{
            name: description[name]
            for name in (
                "lstm_layers",
                "lstm_dropout",
                "learning_rate",
                "registered_at",
            )
        },
    )


class Registry:
    """A file-based model registry keyed by name and version. Versions are never overwritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, version: int, artifact: str = "model") -> Table:
        """Return the table for a model version's artifact: 'model', 'metrics' or 'predictions'."""
        return Table(self.spark, self._name_folder(name), str(version), artifact)

    def _name_folder(self, name: str) -> str:
        return join(self.folder, quote(name, safe="").replace(".", "%2E"))

    def versions(self, name: str) -> list[int]:
        """List the fully registered versions of a model in ascending order."""
        candidates = (
            int(entry)
            for entry in files.list_names(self.spark, self._name_folder(name))
            if entry.isdigit()
        )
        return sorted(
            version for version in candidates if self.table(name, version).exists()
        )

    def next_version(self, name: str, above: int = 0) -> int:
        """Return the next version after all registered ones and ``above``, the highest version stored elsewhere."""
        return max([above, *self.versions(name)]) + 1

    def version_tagged(self, name: str, tag: str | None) -> int | None:
        """Return the version already registered by a run with this tag, if any."""
        return next(
            (
                version
                for version in self.versions(name)
                if self.table(name, version).has(tag)
            ),
            None,
        )

    def register(
        self, model: PriceModel, version: int, tag: str | None = None
    ) -> PriceModel:
        """Save a model as ``version`` and return it reloaded from storage."""
        table = self.table(model.name, version)
        if table.exists():
            raise FileExistsError(
                f"Version {version} of {model.name} is already registered in {self.folder}"
            )
        registered_at = model.registered_at or datetime.now(UTC).replace(tzinfo=None)
        table.replace(
            model_to_frame(
                self.spark, replace(model, version=version, registered_at=registered_at)
            ),
            tag,
        )
        return self.load(model.name, version)

    def load(self, name: str, version: int) -> PriceModel:
        """Load a registered model by name and version."""
        return model_from_frame(self.table(name, version).read())

    def serve(self, model: PriceModel) -> None:
        """Mark a registered model for serving by atomically writing ``[name, version]`` to the metadata file."""
        files.write_text(
            self.spark,
            join(self.folder, METADATA_FILE),
            json.dumps([model.name, model.version]),
        )

    def served(self) -> tuple[str, int] | None:
        """Return the served model's name and version from the metadata file, if it exists."""
        metadata_json = files.read_text(self.spark, join(self.folder, METADATA_FILE))
        return tuple(json.loads(metadata_json)) if metadata_json else None


def get_latest_version(spark: SparkSession, catalog_folder: str) -> int:
    """Return the highest version in a catalog, or 0 if it is empty."""
    return (
        read_table(spark, catalog_folder, "model_versions")
        .agg(F.max("model_version"))
        .first()[0]
        or 0
    )


def load_latest_quartiles(spark: SparkSession, catalog_folder: str) -> Quartiles:
    """Load the feature names and quartiles of a catalog's latest model without reading its weights."""
    latest_row = (
        read_table(spark, catalog_folder, "model_versions")
        .orderBy(F.desc("model_version"))
        .first()
    )
    if latest_row is None:
        raise FileNotFoundError(f"No saved model in {catalog_folder}")
    return _parse_quartiles(latest_row.asDict())


def load_catalog(
    spark: SparkSession, folder: str, newest: int | None = None
) -> list[PriceModel]:
    """Load a catalog's models in descending version order, limited to ``newest`` models if given.

    Model sizes are validated from the metadata before any weights are fetched.
    """
    versions_df = read_table(spark, folder, "model_versions")
    rows = (
        versions_df.collect()
        if newest is None
        else versions_df.orderBy(F.desc("model_version")).take(newest)
    )
    if not rows:
        raise FileNotFoundError(f"No saved model in {folder}")
    descriptions = {row["model_version"]: row.asDict() for row in rows}
    check_model_size(spark, max(map(_expected_parameter_count, descriptions.values())))
    weights_df = read_table(spark, folder, "model_weights")

    def load_version(version: int) -> PriceModel:
        return _assemble_model(
            descriptions[version],
            weights_df.filter(F.col("model_version") == version).toArrow(),
        )

    return list(
        map_concurrently(
            spark, load_version, sorted(descriptions, reverse=True)
        ).values()
    )


def _expected_parameter_count(description: dict) -> int:
    shapes = tensor_shapes(
        len(description["feature_names"]), 1, description["lstm_layers"]
    )
    return sum(n_rows * n_cols for n_rows, n_cols in shapes.values())


def load_served_model(
    spark: SparkSession, folder: str, name: str | None = None
) -> PriceModel:
    """Load the latest registered version of ``name``.

    Without a name, load the model listed in the metadata file, falling back to the catalog's latest model.
    """
    registry = Registry(spark, folder)
    if name is not None:
        if not (versions := registry.versions(name)):
            raise FileNotFoundError(f"No saved model named {name!r} in {folder}")
        return registry.load(name, versions[-1])
    if served := registry.served():
        return registry.load(*served)
    try:
        return load_catalog(spark, folder, newest=1)[0]
    except FileNotFoundError:
        raise FileNotFoundError(f"No saved model in {folder}") from None
