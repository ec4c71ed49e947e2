"""Command-line entry point: ``python -m tastegrid.llm <query> DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tastegrid.llm import queries
from tastegrid.session import build_session

COMMANDS = (
    queries.quality_scores,
    queries.predicted_languages,
    queries.personal_data_spans,
    queries.document_fingerprints,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.token_counts,
    queries.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="tastegrid.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents.parquet and the other tables that it reads",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show its first rows)",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session("tastegrid-llm"), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=100)


if __name__ == "__main__":
    main()
