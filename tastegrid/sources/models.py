"""Save and load models.

A model directory holds two versioned tables, ``vectors`` and ``settings``. The settings are written last,
so writing them commits the model version.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import AlsSettings, FactorModel
from tastegrid.sources.tables import create_local_dataframe, read_table
from tastegrid.sources.versioned import VersionedTable

SETTINGS_SCHEMA = "rank int, max_iter int, reg_param double, nonnegative boolean, implicit_confidence double, seed long"


def load_model_from_tables(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a model of any rank from the ``user_vectors`` and ``item_vectors`` tables."""
    return FactorModel(
        read_table(spark, data_dir, "user_vectors"),
        read_table(spark, data_dir, "item_vectors"),
    )


def save_model(model: FactorModel, folder: str) -> None:
    """Save the model as the next version in ``folder``."""
    save_vectors(model.vectors(), model.settings, folder)


def save_vectors(
    vectors: DataFrame, settings: AlsSettings | None, folder: str
) -> DataFrame:
    """Save ``(side, id, features, ...)`` rows as the next model version in ``folder`` and read them back."""
    spark = vectors.sparkSession
    vectors_table = VersionedTable(spark, f"{folder}/vectors")
    version = vectors_table.replace(vectors, partition_by=["side"])
    settings_df = create_local_dataframe(
        spark, [astuple(settings)] if settings else [], SETTINGS_SCHEMA
    )
    VersionedTable(spark, f"{folder}/settings").replace(settings_df, version)
    return vectors_table.read(version)


def get_latest_model_version(spark: SparkSession, folder: str) -> int | None:
    """Return the latest committed model version, or None if there is none."""
    return VersionedTable(spark, f"{folder}/settings").latest_version()


def load_model(
    spark: SparkSession, folder: str, as_of: int | None = None
) -> FactorModel:
    """Load the model at version ``as_of`` (default: latest)."""
    settings_table = VersionedTable(spark, f"{folder}/settings")
    settings = settings_table.read(as_of).first()
    vectors = VersionedTable(spark, f"{folder}/vectors").read(
        settings_table.latest_version(as_of)
    )
    return FactorModel.from_vectors(
        vectors, AlsSettings(**settings.asDict()) if settings else None
    )
