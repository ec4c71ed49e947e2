"""End-to-end job tests, from input files to reports, tables and console output."""

import json

import pytest

from tastegrid import cli
from tastegrid.model import AlsSettings
from tastegrid.sources.tables import read_table
from tastegrid.sources.versioned import VersionedTable
from tests import naive
from tests.compare import collect_sorted_rows
from tests.made_up import CATALOG_HEADER, RATING_HEADER, make_low_rank_ratings

RATINGS = make_low_rank_ratings()
TRAIN, TEST = naive.split(RATINGS)
FAST_ALS_SETTINGS = AlsSettings(rank=3, max_iter=2)


def write_ratings(path, ratings):
    """Write a ratings CSV with a header and a deliberately malformed last line, and return its path."""
    path.write_text(
        "\n".join(
            [
                RATING_HEADER,
                *(f"{user},{item},{rating},9" for user, item, rating in ratings),
                "x,y",
            ]
        )
    )
    return str(path)


def read_report(report_dir):
    (part_file,) = report_dir.glob("*.json")
    return json.loads(part_file.read_text())


@pytest.fixture
def ratings_file(tmp_path):
    return write_ratings(tmp_path / "ratings.csv", RATINGS)


@pytest.fixture
def catalog_file(tmp_path):
    titles = [
        f'{item},"Film {item}, The",Comic'
        for item in {row[1] for row in RATINGS} - {124}
    ]
    (tmp_path / "titles.csv").write_text("\n".join([CATALOG_HEADER, *titles]))
    return str(tmp_path / "titles.csv")


def test_cli_commands_run_end_to_end(
    spark, ratings_file, catalog_file, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    fast_als_args = ["--rank", "2", "--max-iter", "1"]
    cli.main(
        [
            "recommend",
            ratings_file,
            catalog_file,
            "--user",
            "1",
            "--length",
            "2",
            *fast_als_args,
        ]
    )
    assert "Recommended for user 1:" in capsys.readouterr().out
    cli.main(["evaluate", ratings_file, f"{tmp_path}/evaluated", *fast_als_args])
    assert read_report(tmp_path / "evaluated")["algorithm"] == "ALS"
    cli.main(
        [
            "tune",
            ratings_file,
            f"{tmp_path}/tuned",
            "--ranks",
            "2",
            "--max-iters",
            "1",
            "--folds",
            "2",
        ]
    )
    assert len(read_report(tmp_path / "tuned")["cv_errors"]) == 5
    cli.main(["load-ratings", ratings_file, f"{tmp_path}/table"])
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/table").read()
    ) == sorted(RATINGS)
    cli.main(["query", "audit_ratings", awkward_dir, "--output", f"{tmp_path}/audit"])
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 7
