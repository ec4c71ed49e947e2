"""The command line: ``python -m tastegrid <command> ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import AlsSettings
from tastegrid.operators import tuning
from tastegrid.operators.history import DEFAULT_TOP_K
from tastegrid.operators.splits import N_FOLDS
from tastegrid.plans import (
    evaluate,
    holdout,
    ingest,
    own_ratings,
    recommend,
    serving,
    tune,
    tune_and_serve,
)
from tastegrid.queries import (
    exploration,
    feeds,
    loading,
    measuring,
    preparation,
    recommending,
    training,
)
from tastegrid.session import build_session
from tastegrid.sources.lines import read_lines
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import read_table


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in (
            loading,
            exploration,
            preparation,
            recommending,
            measuring,
            training,
            feeds,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    args.command(build_session(), args)


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Choose rank and regularisation by cross-validation, save the winner and write the tuning report."""
    results = tune.run(
        spark,
        args.ratings,
        args.report_dir,
        model_dir=args.model,
        **_search_options(args),
        **_read_options(args),
    )
    results.drop("fold_rmse").orderBy("grid_index").show(
        len(_search_options(args)["grid"])
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure MSE, RMSE and mean average precision, and write the evaluation report."""
    evaluate.run(
        spark,
        args.ratings,
        args.report_dir,
        **_training_options(spark, args),
        **_read_options(args),
    ).show()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one user's best-rated and recommended titles."""
    options = _training_options(spark, args) | _read_options(args)
    result = recommend.run(
        spark,
        args.ratings,
        args.catalog,
        args.user,
        tuple(args.pair),
        args.length,
        **options,
    )
    facts = result.select(
        "n_rated", "sample_title", "sample_prediction", "n_scored", "mse", "rmse"
    )
    facts.limit(1).show(truncate=False)


def _tune_and_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, then evaluate and recommend with the saved winner."""
    paths = (args.ratings, args.catalog, args.folder)
    options = _search_options(args) | _validation_options(args)
    tune_and_serve.run(spark, *paths, args.user, k=args.length, **options).show(
        truncate=False, vertical=True
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on all ratings in CSV files, and save the model."""
    ratings = ingest.screened_ratings(
        read_lines(spark, args.ratings), **_read_options(args)
    )
    serving.train_and_save(ratings, args.model, _resolve_als_settings(spark, args))


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of requests from a saved model."""
    answers = serving.answer_requests(
        args.model, spark.read.parquet(args.requests), _read_catalog(spark, args)
    )
    answers.write.parquet(args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one user's recommended titles from a saved model."""
    serving.recommended_titles(
        args.model, _read_catalog(spark, args), args.user, args.length
    ).show(args.length, False)


def _add_own(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append people's own rating files to an archive, and recommend to each of them from a saved model."""
    model = load_model(spark, args.model)
    catalog = _read_catalog(spark, args)
    _write_or_show(
        own_ratings.run(
            spark,
            args.ratings,
            model,
            catalog,
            args.table,
            k=args.length,
            **_read_options(args),
        ),
        args,
    )


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table with the ratings in CSV files."""
    ingest.load_rating_files(spark, args.ratings, args.table, **_read_options(args))


def _append_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the CSV files that an archive has not loaded yet."""
    ingest.RatingArchive(spark, args.table).append_lines(
        read_lines(spark, args.ratings), **_read_options(args)
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table with the titles in a headed CSV file."""
    ingest.load_catalog_file(
        spark, args.catalog, args.table, **_validation_options(args)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on all stored ratings and publish unseen recommendations for every user."""
    ratings = read_table(spark, args.data_dir, "ratings")
    catalog = read_table(spark, args.data_dir, "movies")
    serving.publish_lists(
        ratings, catalog, args.folder, _resolve_als_settings(spark, args), args.length
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    query = get_named_queries()[args.name]
    options = {
        name: value
        for name in ("folder", "user_id")
        if (value := getattr(args, name)) is not None
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _write_or_show(query(spark, args.data_dir, **options), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.screened_catalog(read_lines(spark, args.catalog))


def _validation_options(args: argparse.Namespace) -> dict[str, object]:
    return {"strict": args.strict, "quarantine": args.quarantine}


def _read_options(args: argparse.Namespace) -> dict[str, object]:
    return _validation_options(args) | {"header": not args.no_header}


def _search_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        "grid": tuning.param_grid(args.ranks, args.max_iters, args.reg_params),
        "n_folds": args.folds,
    }


def _resolve_als_settings(spark: SparkSession, args: argparse.Namespace) -> AlsSettings:
    given = AlsSettings(
        args.rank, args.max_iter, args.reg_param, args.nonnegative, seed=args.seed
    )
    return (
        tune.settings_from_report(spark, args.settings_from, given)
        if args.settings_from
        else given
    )


def _training_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    return {
        "settings": _resolve_als_settings(spark, args),
        "trainer": args.trainer,
        "model_dir": args.model,
    }


def _build_parser() -> argparse.ArgumentParser:
    option_groups = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    screening, settings, trainer, search, length, user, output = option_groups
    screening.add_argument(
        "--strict", action="store_true", help="fail on the first malformed line"
    )
    screening.add_argument(
        "--quarantine", help="table for malformed lines (default: a new work folder)"
    )
    reading = argparse.ArgumentParser(add_help=False, parents=[screening])
    reading.add_argument(
        "--no-header", action="store_true", help="the rating files start with a rating"
    )
    settings.add_argument("--rank", type=int, default=AlsSettings.rank)
    settings.add_argument("--max-iter", type=int, default=AlsSettings.max_iter)
    settings.add_argument("--reg-param", type=float, default=AlsSettings.reg_param)
    settings.add_argument(
        "--settings-from",
        metavar="REPORT",
        help="take those three from a tuning report instead",
    )
    settings.add_argument("--nonnegative", action="store_true")
    settings.add_argument("--seed", type=int, default=AlsSettings.seed)
    trainer.add_argument("--trainer", choices=holdout.TRAINERS, default="builtin")
    trainer.add_argument(
        "--model", help="use the model saved in this folder instead of training one"
    )
    search.add_argument("--ranks", type=int, nargs="+", default=tuning.RANKS)
    search.add_argument("--max-iters", type=int, nargs="+", default=tuning.MAX_ITERS)
    search.add_argument(
        "--reg-params", type=float, nargs="+", default=tuning.REG_PARAMS
    )
    search.add_argument("--folds", type=int, default=N_FOLDS)
    length.add_argument(
        "--length", type=int, default=DEFAULT_TOP_K, help="entries per list"
    )
    user.add_argument("--user", type=int, default=recommend.OWN_USER_ID)
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="tastegrid", description="Collaborative filtering on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, paths: Sequence[str], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    tuner = add(_tune, ["ratings", "report_dir"], reading, search)
    tuner.add_argument(
        "--model",
        help="folder in which to save the winner (default: a new work folder)",
    )
    add(_evaluate, ["ratings", "report_dir"], reading, settings, trainer)
    recommender = add(
        _recommend, ["ratings", "catalog"], reading, settings, trainer, length, user
    )
    recommender.add_argument(
        "--pair",
        type=int,
        nargs=2,
        default=recommend.SAMPLE_PAIR,
        metavar=("USER", "ITEM"),
    )
    add(
        _tune_and_serve,
        ["ratings", "catalog", "folder"],
        screening,
        search,
        length,
        user,
    )
    add(_train, ["ratings", "model"], reading, settings)
    add(_predict, ["model", "requests", "catalog", "output"])
    add(_show, ["model", "catalog"], length, user)
    add(_add_own, ["ratings", "table", "model", "catalog"], reading, length, output)
    add(_load_ratings, ["ratings", "table"], reading)
    add(_append_ratings, ["ratings", "table"], reading)
    add(_load_catalog, ["catalog", "table"], screening)
    add(_publish, ["data_dir", "folder"], settings, length)
    query = add(_query, [], output)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--folder",
        help="where a query that writes keeps its tables (default: a new work folder)",
    )
    query.add_argument("--user-id", type=int, help="for a query about one user")
    return parser
