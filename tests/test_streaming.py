"""Streaming jobs get their input out of order, in several batches, and are stopped between their writes."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tastegrid.queries import feeds
from tastegrid.sources.models import load_model_from_tables
from tastegrid.sources.tables import read_table, stream_folder
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming import (
    current_ratings,
    daily_error,
    fresh_lists,
    learning,
    loading,
    request_outcomes,
    trending,
)
from tests import naive
from tests.compare import (
    assert_same_table,
    assert_same_vectors,
    collect_sorted_rows,
    run_sql,
    run_concurrently,
    sql_settings,
    vectors_of,
)
from tests.faults import stop_before_commit
from tests.made_up import (
    BASE_TIMESTAMP,
    RATING_HEADER,
    read_rows,
    write_rows,
    write_tables,
)


class FileStreamFeeder:
    """Delivers a table's rows to an inbox in three shuffled parts."""

    def __init__(self, spark, data_dir, name, folder):
        self.name = name
        self.inbox = folder / name
        self.rows = read_rows(data_dir, name)
        random.Random(name).shuffle(self.rows)
        self.inbox.mkdir()
        self.stream = stream_folder(spark, str(self.inbox), name)

    def deliver(self, part):
        write_rows(self.inbox / f"{part}.parquet", self.name, self.rows[part::3])


def run_with_injected_failure(start, sources, table):
    """Start the job anew for each part. The second batch first dies before it commits ``table``."""
    for part in range(3):
        for source in sources:
            source.deliver(part)
        if part == 1:
            with stop_before_commit(f"/{table}/"):
                start().awaitTermination()
        start().awaitTermination()


def make_event(number, user, item, stars=None):
    return (
        number,
        user,
        item,
        "rate" if stars else "retract",
        stars,
        BASE_TIMESTAMP + timedelta(hours=number),
        BASE_TIMESTAMP,
    )


@pytest.fixture
def events(spark, awkward_dir, tmp_path):
    return FileStreamFeeder(spark, awkward_dir, "rating_events", tmp_path)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def test_lines_load_once_although_a_batch_is_replayed(
    spark, awkward_dir, tmp_path, folder
):
    lines = FileStreamFeeder(spark, awkward_dir, "rating_lines", tmp_path)
    for part in range(3):
        lines.deliver(part)
        loading.start(lines.stream, folder).awaitTermination()
        if part == 1:
            for commit in (tmp_path / "job/checkpoint/commits").glob("*1*"):
                commit.unlink()
            loading.start(lines.stream, folder).awaitTermination()
    assert_same_table(
        loading.read(spark, folder).toArrow(),
        run_sql(feeds.LOADED_LINES_SQL, awkward_dir),
    )
    n_stored = (
        loading.read(spark, folder).count()
        + loading.read_quarantine(spark, folder).count()
    )
    assert n_stored == sum(bool(text.strip(" ")) for *_, text in lines.rows)


def test_csv_files_load_straight_from_a_folder(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text(f"{RATING_HEADER}\n1,2,3.5\n")
    query = loading.start(
        loading.stream_text_files(spark, f"{tmp_path}/inbox"),
        folder,
        interval="100 milliseconds",
    )
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(loading.read(spark, folder)) == [
        (None, "a.csv", 1, 2, 3.5)
    ]


def test_current_ratings(spark, awkward_dir, events, folder):
    run_with_injected_failure(
        lambda: current_ratings.start(events.stream, folder), [events], "ratings"
    )
    assert_same_table(
        current_ratings.read(spark, folder).toArrow(),
        run_sql(feeds.CURRENT_RATINGS_SQL, awkward_dir),
    )


def test_daily_error(spark, awkward_dir, events, folder):
    model = load_model_from_tables(spark, awkward_dir)
    run_with_injected_failure(
        lambda: daily_error.start(events.stream, model, folder), [events], "errors"
    )
    assert_same_table(
        daily_error.read(spark, folder).toArrow(),
        run_sql(feeds.DAILY_ERRORS_SQL, awkward_dir),
    )


def test_trending_items(spark, awkward_dir, events, folder):
    catalog = read_table(spark, awkward_dir, "movies")
    run_with_injected_failure(
        lambda: trending.start(events.stream, catalog, folder), [events], "lists"
    )
    assert_same_table(
        trending.read(spark, folder).toArrow(),
        run_sql(feeds.TRENDING_ITEMS_SQL, awkward_dir),
    )


def test_request_outcomes(spark, awkward_dir, events, tmp_path, folder):
    requests = FileStreamFeeder(spark, awkward_dir, "score_requests", tmp_path)
    model = load_model_from_tables(spark, awkward_dir)
    start = partial(
        request_outcomes.start, requests.stream, events.stream, model, folder
    )
    run_with_injected_failure(start, [requests, events], "outcomes")
    assert_same_table(
        request_outcomes.read(spark, folder).toArrow(),
        run_sql(feeds.REQUEST_OUTCOMES_SQL, awkward_dir),
    )


def test_fresh_lists_follow_the_current_ratings_and_go_with_the_last_one(
    spark, awkward_dir, events, folder
):
    vectors = read_table(spark, awkward_dir, "item_vectors")
    events.rows[:0] = [
        make_event(9001, 77, 10, 4.0),
        make_event(9002, 77, 999, 4.0),
        make_event(9003, 77, 10),
    ]
    run_with_injected_failure(
        lambda: fresh_lists.start(events.stream, vectors, folder), [events], "lists"
    )

    items = vectors_of(vectors)
    ratings = naive.get_current_ratings(events.rows)
    users = naive.solve_side(ratings, items, naive.USER)
    rated = naive.items_by_user(ratings)
    assert 77 not in users
    assert collect_sorted_rows(fresh_lists.read(spark, folder)) == [
        (user, place, item, pytest.approx(users[user] @ items[item], abs=1e-10))
        for user in sorted(users)
        for place, item in enumerate(
            naive.rank_items(users[user], items, rated[user], decimals=9)[:10], 1
        )
    ]


def test_each_learnt_version_is_the_anchored_solution_for_what_its_batch_touched(
    spark, awkward_dir, events, folder
):
    base = load_model_from_tables(spark, awkward_dir)
    events.rows = [
        make_event(1, 1, 10, 5.0),
        make_event(2, 1, 11, 1.0),
        make_event(3, 1, 10),
    ]
    events.rows += [
        make_event(4, 77, 999, 2.0),
        make_event(5, 77, 10, 4.5),
        make_event(6, 1, 11),
    ]
    assert learning.read_model(base, folder).users.count() == base.users.count()
    run_with_injected_failure(
        lambda: learning.start(events.stream, base, folder), [events], "history"
    )

    stored = vectors_of(base.users), vectors_of(base.items)
    expected = [dict(side) for side in stored]
    for version in range(3):
        ratings = naive.get_current_ratings(
            row for number, row in enumerate(events.rows) if number % 3 <= version
        )
        for side in (naive.USER, naive.ITEM):
            for key in {row[1 + side] for row in events.rows[version::3]}:
                anchor = stored[side].get(
                    key, np.mean(list(stored[side].values()), axis=0)
                )
                fixed = expected[1 - side]
                own = [
                    (fixed[row[1 - side]], row[2])
                    for row in ratings
                    if row[side] == key and row[1 - side] in fixed
                ]
                weight = learning.ANCHOR_WEIGHT + 0.1 * len(own)
                gram = weight * np.eye(16) + sum(
                    np.outer(vector, vector) for vector, _ in own
                )
                pull = weight * anchor + sum(vector * stars for vector, stars in own)
                expected[side][key] = np.linalg.solve(gram, pull)
        model = learning.read_model(base, folder, version)
        assert_same_vectors(vectors_of(model.users), expected[naive.USER])
        assert_same_vectors(vectors_of(model.items), expected[naive.ITEM])
    np.testing.assert_allclose(expected[naive.USER][1], stored[naive.USER][1])
    assert [
        row[:3] for row in collect_sorted_rows(learning.read_history(spark, folder))
    ] == [(0, 2, 0), (1, 2, 0), (2, 0, 2)]


def test_a_retracted_extreme_rating_leaves_no_trace_in_the_items_equations(
    spark, awkward_dir, events, folder
):
    base = load_model_from_tables(spark, awkward_dir)
    # Made up for the test: millisecond timestamps that ended up in the rating field.
    mistakes = [
        make_event(1, 1, 10, 1.7e12),
        make_event(2, 1, 11, 1.7e12),
        make_event(3, 77, 10, 4.5),
    ]
    for part, rows in enumerate(
        [
            mistakes,
            [make_event(4, 1, 10), make_event(5, 1, 11)],
            [make_event(6, 78, 11, 2.0)],
        ]
    ):
        write_rows(events.inbox / f"{part}.parquet", events.name, rows)
        learning.start(events.stream, base, folder).awaitTermination()

    model = learning.read_model(base, folder)
    anchors, users, items = map(vectors_of, (base.items, model.users, model.items))
    weight = learning.ANCHOR_WEIGHT + 0.1
    for user, item, stars in [(77, 10, 4.5), (78, 11, 2.0)]:
        gram = weight * np.eye(16) + np.outer(users[user], users[user])
        expected = np.linalg.solve(gram, weight * anchors[item] + stars * users[user])
        np.testing.assert_allclose(items[item], expected, atol=1e-6)


def test_learning_scores_more_of_the_ratings_to_come_and_better(spark, medium_dir):
    last = max(feeds.stream_retrain_model(spark, medium_dir).collect())
    assert last.n_scored > 1.5 * last.n_compared and last.compared_rmse < last.base_rmse


def test_learning_goes_on_from_its_folder(spark, awkward_dir, tmp_path, folder):
    vectors = {
        name: read_rows(awkward_dir, name) for name in ("user_vectors", "item_vectors")
    }
    data_dir = write_tables(
        tmp_path / "tables", vectors | {"rating_events": [make_event(1, 1, 10, 5.0)]}
    )
    feeds.stream_retrain_model(spark, data_dir, folder)
    write_rows(
        tmp_path / "tables/rating_events.parquet/later.parquet",
        "rating_events",
        [make_event(2, 1, 10)],
    )
    assert [
        row[:3]
        for row in collect_sorted_rows(
            feeds.stream_retrain_model(spark, data_dir, folder)
        )
    ] == [(0, 1, 0), (1, 0, 1)]


def test_an_empty_inbox_gives_empty_tables_with_the_usual_columns(
    spark, awkward_dir, empty_dir, events, tmp_path
):
    requests = FileStreamFeeder(spark, awkward_dir, "score_requests", tmp_path)
    model = load_model_from_tables(spark, awkward_dir)
    jobs = {
        feeds.stream_current_ratings: (current_ratings, [events.stream]),
        feeds.stream_daily_error: (daily_error, [events.stream, model]),
        feeds.stream_trending_items: (
            trending,
            [events.stream, read_table(spark, awkward_dir, "movies")],
        ),
        feeds.stream_request_outcomes: (
            request_outcomes,
            [requests.stream, events.stream, model],
        ),
        feeds.stream_refresh_recommendations: (
            fresh_lists,
            [events.stream, model.items],
        ),
        feeds.stream_retrain_model: (learning, [events.stream, model]),
    }

    def compare(query):
        (job, inputs), folder = jobs[query], f"{tmp_path}/{query.__name__}"
        job.start(*inputs, folder).awaitTermination()
        table = (learning.read_history if job is learning else job.read)(spark, folder)
        assert table.isEmpty() and table.dtypes == query(spark, empty_dir).dtypes

    run_concurrently(compare, jobs)


def test_late_batches_open_no_more_files_than_early_ones(
    spark, awkward_dir, events, tmp_path, folder, monkeypatch
):
    for part in range(28):
        write_rows(events.inbox / f"{part}.parquet", events.name, events.rows[part::28])
    opened, scan = Counter(), VersionedTable._scan

    def counting_scan(table, versions):
        opened[table.next_version()] += len(
            (rows := scan(table, versions)).inputFiles()
        )
        return rows

    monkeypatch.setattr(VersionedTable, "_scan", counting_scan)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        current_ratings.start(
            stream_folder(spark, str(events.inbox), events.name, 1), folder
        ).awaitTermination()
    assert (
        0
        < max(opened[batch] for batch in range(14, 28))
        <= max(opened[batch] for batch in range(14))
    )
    assert (
        len(list(tmp_path.glob("job/ratings/table_version=*"))) <= 6
    ), "superseded versions must go"
    assert_same_table(
        current_ratings.read(spark, folder).toArrow(),
        run_sql(feeds.CURRENT_RATINGS_SQL, awkward_dir),
    )


def test_a_batch_ranks_and_writes_only_the_days_that_it_touches(
    spark, awkward_dir, events, tmp_path, folder
):
    write_rows(events.inbox / "0.parquet", events.name, events.rows)
    for part in range(2):
        trending.start(
            events.stream, read_table(spark, awkward_dir, "movies"), folder
        ).awaitTermination()
        write_rows(
            events.inbox / f"{part + 1}.parquet",
            events.name,
            [make_event(30, 77, 10, 4.0)],
        )
    written = spark.read.parquet(f"{folder}/lists/table_version=1")
    assert collect_sorted_rows(written.select("event_date").distinct()) == [
        ((BASE_TIMESTAMP + timedelta(days=1)).date(),)
    ]
