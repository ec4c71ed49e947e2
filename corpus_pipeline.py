"""Build token shards from raw documents: filter by quality, deduplicate, decontaminate, mix and write in training order.

Each stage consumes the output of the previous stage, and all but the last preserve the input schema. See each
stage's operator for how it handles nulls, empty or very long texts, duplicate rows, extra columns and empty
tables.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER [--stage-folder FOLDER]``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import decontamination, mixing, near_duplicates, quality
from tastegrid.llm.queries import (
    read_corpus_table,
    read_documents,
    training_labels,
    write_training_shards,
)
from tastegrid.session import build_session
from tastegrid.sources.workspace import (
    RollingCheckpoint,
    releasing_shuffles,
    read_or_compute,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return quality.drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the cyclic source weights 1, 2, 3, 1, 2, 3, ..."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs)))


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token shards and return their index, one row per training sequence."""
    return write_training_shards(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("shards", write_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    stage_folder: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing to Parquet between stages.

    If ``stage_folder`` is set, checkpoints are kept there, and a rerun on the same tables skips completed stages.
    Otherwise, each checkpoint is deleted as soon as the next one is written.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with RollingCheckpoint(spark, "corpus") as checkpoint, releasing_shuffles(spark):
        for name, stage in transform_stages:
            compute = partial(stage, spark, docs, sf_dir)
            docs = (
                read_or_compute(spark, f"{stage_folder}/{name}", compute)
                if stage_folder
                else checkpoint(compute())
            )
        return write_stage(spark, docs, sf_dir, folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token shards in training order."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("folder", help="new folder for the shards")
    parser.add_argument(
        "--stage-folder",
        help="keep each stage's documents here, and resume from those already there",
    )
    arguments = parser.parse_args()
    index = run(
        build_session("corpus-pipeline"),
        arguments.data_dir,
        arguments.folder,
        arguments.stage_folder,
    )
    print(f"Wrote {index.count()} sequences to {arguments.folder}")
