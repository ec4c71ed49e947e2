"""Tests for serving saved and tuned models, user-supplied ratings and promotion. Malformed lines are synthetic."""

import numpy as np
import pytest

from tastegrid import cli
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators import als
from tastegrid.plans.promote import train_and_promote
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import SCHEMAS, create_local_dataframe, read_table
from tests import naive
from tests.faults import stop_before_commit
from tests.made_up import CATALOG_HEADER, BASE_TIMESTAMP, TRIPLE_SCHEMA
from tests.test_jobs import RATINGS, TEST, TRAIN, read_report, write_ratings


@pytest.fixture
def files(tmp_path):
    (tmp_path / "titles.csv").write_text(f"{CATALOG_HEADER}\n123,First,Comic")
    return write_ratings(tmp_path / "ratings.csv", RATINGS), f"{tmp_path}/titles.csv"


def test_candidate_is_promoted_only_if_better_and_fully_saved(spark, tmp_path):
    train = create_local_dataframe(spark, TRAIN, TRIPLE_SCHEMA)
    model_dir = str(tmp_path)
    event_rows = [
        (n, user, item, "rate", rating, BASE_TIMESTAMP, BASE_TIMESTAMP)
        for n, (user, item, rating) in enumerate(RATINGS)
    ]
    retraction = 9999, *TEST[0][:2], "retract", None, BASE_TIMESTAMP, BASE_TIMESTAMP
    events = create_local_dataframe(
        spark, [*event_rows, *event_rows, retraction], SCHEMAS["rating_events"]
    )
    current_settings = AlsSettings(1, 1, 1.0)
    better_settings = AlsSettings(3, 3, 0.05)
    worse_settings = AlsSettings(1, 1, 100.0)
    fitted = als.fit(train, current_settings)
    current_model = FactorModel(
        fitted.users.filter("user_id != 1"), fitted.items, current_settings
    )

    assert (
        not train_and_promote(train, events, model_dir, current_model, worse_settings)
        .first()
        .promoted
    )
    with stop_before_commit("settings/"):
        train_and_promote(train, events, model_dir, current_model, better_settings)
    assert load_model(spark, model_dir).settings == current_settings

    result = train_and_promote(
        train, events, model_dir, current_model, better_settings
    ).first()
    common_rows = [row for row in TEST[1:] if row[0] != 1]
    residuals = [[rating - np.mean(TRAIN, axis=0)[2] for *_, rating in common_rows]]
    residuals += [
        naive.compute_residuals(common_rows, *naive.fit(TRAIN, settings))
        for settings in (current_settings, better_settings)
    ]
    expected_counts = (
        len(TRAIN),
        len(TEST) - 1,
        len(common_rows),
        len(TEST) - 1,
        len(common_rows),
    )
    assert tuple(result) == pytest.approx(
        (*expected_counts, *map(naive.root_mean_square, residuals), True), rel=1e-4
    )
    assert load_model(spark, model_dir).settings == better_settings


def test_cli_reuses_saved_models_and_settings(
    spark, files, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (ratings_path, catalog_path), (report_dir, tuned_dir, user_ratings_path) = files, (
        f"{tmp_path}/{name}" for name in ("report", "tuned", "own.csv")
    )
    (tmp_path / "own.csv").write_text("9,123,5\n9,124,1\n9,251,2")
    cli.main(
        [
            "tune",
            ratings_path,
            report_dir,
            "--model",
            tuned_dir,
            *"--ranks 2 --max-iters 1 --reg-params 0.5 --folds 2".split(),
        ]
    )
    cli.main(
        [
            "train",
            user_ratings_path,
            f"{tmp_path}/model",
            "--no-header",
            "--settings-from",
            report_dir,
        ]
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert (model.settings, model.users.first().n_ratings) == (
        AlsSettings(2, 1, 0.5),
        3,
    )

    monkeypatch.delattr(als, "passes")
    cli.main(["evaluate", ratings_path, f"{tmp_path}/evaluated", "--model", tuned_dir])
    assert read_report(tmp_path / "evaluated")["rmse"] == pytest.approx(
        read_report(tmp_path / "report")["rmse"]
    )
    create_local_dataframe(
        spark, [(1, 1, 123, BASE_TIMESTAMP)], SCHEMAS["score_requests"]
    ).write.parquet(f"{tmp_path}/requests")
    cli.main(
        [
            "predict",
            tuned_dir,
            f"{tmp_path}/requests",
            catalog_path,
            f"{tmp_path}/answers",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/answers").first().title == "First"
    cli.main(
        [
            "add-own",
            user_ratings_path,
            f"{tmp_path}/archive",
            tuned_dir,
            catalog_path,
            "--no-header",
            "--output",
            f"{tmp_path}/lists",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/lists").filter("n_added = 3").count() == 10
    cli.main(["show", tuned_dir, catalog_path, "--user", "1", "--length", "30"])
    assert "First" in capsys.readouterr().out
