"""Ingest user-submitted rating files and generate recommendations immediately, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tastegrid.columns import RATING_COLUMNS
from tastegrid.functions.vectors import TIE_DECIMALS
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators import als
from tastegrid.operators.history import DEFAULT_TOP_K, with_titles
from tastegrid.operators.recommendations import recommend_top_items
from tastegrid.operators.relational import join_aggregate
from tastegrid.plans.ingest import RatingArchive
from tastegrid.sources.lines import read_lines
from tastegrid.sources.workspace import checkpoint_table


def run(
    spark: SparkSession,
    ratings_path: str,
    model: FactorModel,
    catalog: DataFrame,
    archive_path: str,
    **options,
) -> DataFrame:
    """Run :func:`add_and_recommend` on the CSV files at ``ratings_path`` and the archive at ``archive_path``."""
    lines = read_lines(spark, ratings_path)
    archive = RatingArchive(spark, archive_path)
    return add_and_recommend(lines, model.items, catalog, archive, **options)


def add_and_recommend(
    lines: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    archive: RatingArchive,
    header: bool = False,
    k: int = DEFAULT_TOP_K,
    reg_param: float = AlsSettings.reg_param,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Append the input files to the archive and recommend ``k`` unrated titles to each user in those files.

    Each user is folded in against the ``items`` factors using all ``n_rated`` of their archived ratings, of which
    ``n_added`` come from these files. Idempotent: resubmitting the files changes neither the archive nor the output.
    """
    archive.append_lines(lines, strict, quarantine, header)
    ratings = archive.ratings()
    submitted_ratings = join_aggregate(
        ratings, lines.select("file_name").distinct(), "file_name", "left_semi"
    )
    added_counts = submitted_ratings.groupBy("user_id").agg(count("*").alias("n_added"))
    history = checkpoint_table(
        join_aggregate(ratings.select(*RATING_COLUMNS), added_counts, "user_id"),
        "histories",
    )

    model = FactorModel(als.fold_in(history, items, "user", reg_param), items)
    recommendations = with_titles(
        recommend_top_items(model, k, seen=history, decimals=TIE_DECIMALS), catalog
    )
    return recommendations.join(
        history.groupBy("user_id", "n_added").agg(count("*").alias("n_rated")),
        "user_id",
    )
