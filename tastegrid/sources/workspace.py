"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` where they outlive any executor.

Nothing is cached on executors. The only folders ever removed are those created here, under random names.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Vector elements rarely repeat, so dictionary encoding would only add overhead.
PARQUET_OPTIONS = {"parquet.enable.dictionary#features.list.element": "false"}

# When rows can be megabytes each, the writer must check its buffer size after every row.
LARGE_ROW_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.match(r"local\b", context.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastegrid-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tastegrid/{label}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if set. Otherwise log and return a new work directory, which is not cleaned up."""
    if not output_dir:
        output_dir = new_work_dir(spark, label)
        logger.info("Writing %s to %s", label, output_dir)
    return output_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream plans get size statistics and scan pruning.

    The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_work_dir(rows.sparkSession, label)
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def read_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a previous run's completed output under ``folder``, or write and return the result of ``compute``.

    Each attempt has its own directory, so partial output from an interrupted attempt is neither read nor deleted.
    """
    if markers := folders.glob_paths(spark, f"{folder}/*/_SUCCESS"):
        return spark.read.parquet(markers[0].removesuffix("/_SUCCESS"))
    path = f"{folder}/{uuid.uuid4().hex}"
    compute().write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as a write finishes, instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def collect_and_release(rows: DataFrame) -> pa.Table:
    """Collect a result of bounded size as an Arrow table and clean up its shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        # Spark reads the cleanup setting at planning time, so force a new plan inside this block.
        return rows.select("*").toArrow()


class ScratchSpace:
    """A temporary directory for a job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_dir(spark, label)
        self._named: dict[str, str] = {}
        self._kept = False

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(
        self,
        rows: DataFrame,
        options: Mapping[str, str] = PARQUET_OPTIONS,
        replacing: str = "",
    ) -> DataFrame:
        """Write ``rows`` to Parquet, clean up their shuffle files, and read them back.

        If ``replacing`` is set, the previous table written under that name is deleted after the write.
        """
        path = self.new_path()
        with releasing_shuffles(self._spark):
            rows.write.options(**options).parquet(path)
        if replacing in self._named:
            self._remove(self._named[replacing])
        if replacing:
            self._named[replacing] = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep(self) -> None:
        """Defer cleanup until the application exits, for results that still depend on the tables written so far."""
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self._spark, self._folder
        )
        self._kept = file_system.deleteOnExit(hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._kept:
            self._remove(self._folder)

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


class RollingCheckpoint(ScratchSpace):
    """Truncates an iterative job's lineage by checkpointing to Parquet, keeping only the latest checkpoint."""

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. This invalidates the DataFrame returned by the previous call."""
        return self.table(rows, replacing="newest")
