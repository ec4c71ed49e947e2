"""Small test tables of edge-case rows. All data, including the corrupt lines, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float32())
COLUMNS = {
    "ratings": {
        "user_id": LONG,
        "item_id": LONG,
        "rating": pa.float64(),
        "rated_at": TIME,
    },
    "rating_lines": {"line_id": LONG, "file_name": TEXT, "line_text": TEXT},
    "movies": {"item_id": LONG, "title": TEXT, "genres": TEXT},
    "movie_lines": {"line_id": LONG, "line_text": TEXT},
    "rating_events": {
        "event_id": LONG,
        "user_id": LONG,
        "item_id": LONG,
        "event_kind": TEXT,
        "rating": pa.float64(),
        "event_at": TIME,
        "received_at": TIME,
    },
    "score_requests": {
        "request_id": LONG,
        "user_id": LONG,
        "item_id": LONG,
        "requested_at": TIME,
    },
    "user_vectors": {"user_id": LONG, "features": VECTOR},
    "item_vectors": {"item_id": LONG, "features": VECTOR},
}

TRIPLE_SCHEMA = "user_id bigint, item_id bigint, rating double"
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
USERS = [1, 200000, 0, -7, 2**63 - 1, -(2**63), 2**32 + 1, *range(10, 50)]
ITEMS = [123, 0, -3, 2**63 - 1, -(2**63), 2**32 + 123, *range(10, 34)]
RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]

RATING_HEADER = "userId,movieId,rating,timestamp"
EDGE_CASE_RATING_LINES = {
    RATING_HEADER: "header",
    "": "blank",
    "   ": "blank",
    "\t": "short",
    "1,10": "short",
    "1;10;4.0": "short",
    "USERID,MOVIEID,RATING": "bad_id",
    '"1","10","4.0"': "bad_id",
    "1,,4.0": "bad_id",
    "1,10.0,4.0": "bad_id",
    "\t1,10,4.0": "bad_id",
    "1 1,10,4.0": "bad_id",
    "١,10,4.0": "bad_id",
    "+-1,10,4.0": "bad_id",
    "9223372036854775808,10,4.0": "bad_id",
    "1,10,": "bad_rating",
    "1,10,.": "bad_rating",
    "1,10,NaN": "bad_rating",
    "1,10,Infinity": "bad_rating",
    "1,10,4.5f": "bad_rating",
    "1,10,0x1p2": "bad_rating",
    "1,10,1e999": "bad_rating",
    "1,10,4.5 ": "bad_rating",
    "1,10,4": (1, 10, 4.0),
    "1,11,4.": (1, 11, 4.0),
    "1,12,.5,": (1, 12, 0.5),
    ' +001 , -3 , 4.5e+00 ,x,"unclosed': (1, -3, 4.5),
    "-9223372036854775808,000009223372036854775807,-1E1": (-(2**63), 2**63 - 1, -10.0),
}

CATALOG_HEADER = "movieId,title,genres"
EDGE_CASE_CATALOG_LINES = {
    CATALOG_HEADER: "header",
    " ": "blank",
    "40": "short",
    "m41,Title,A": "bad_id",
    '"42",Title,A': "bad_id",
    "99999999999999999999,Title": "bad_id",
    '43,"Unclosed, The': "bad_title",
    '44,"Closed" early,A': "bad_title",
    '45,"Doubled at the end"",A': "bad_title",
    '46,"': "bad_title",
    '10,"Long Road, The (1995)",A|B': (10, "Long Road, The (1995)"),
    '11,"Say ""Hi"", Now (2001)"': (11, 'Say "Hi", Now (2001)'),
    "123,Été 🎬 (1999),D,extra": (123, "Été 🎬 (1999)"),
    ' +12 , "Not quoted, really",A': (12, ' "Not quoted'),
    '13,"Back\\",slash': (13, "Back\\"),
    "14,,A": (14, ""),
    "15,": (15, ""),
    '16,""': (16, ""),
    '47,"' + 'a""' * 5000 + '"': (47, 'a"' * 5000),
}


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a directory of two Parquet files. Tables missing from ``tables`` are written empty."""
    for name in COLUMNS:
        for part in range(2):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::2],
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    return list(
        zip(*pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values())
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme IDs and key skew.

    One hot user and one hot item each account for about a third of the rows.
    """
    rng = random.Random(5)

    def sample_pair() -> tuple[int | None, int | None]:
        return tuple(
            ids[0] if rng.random() < 1 / 3 else rng.choice([*ids, None])
            for ids in (USERS, ITEMS)
        )

    def sample_rating() -> float | None:
        return rng.choice(
            [*RATING_VALUES, *RATING_VALUES, 3.25, -1.0, 7.0, nan, inf, -inf, None]
        )

    def sample_time() -> datetime:
        return BASE_TIMESTAMP + timedelta(
            hours=12 * rng.randrange(-1, 7), microseconds=rng.choice([-1, 0, 0, 1])
        )

    def make_vectors(ids: Sequence[int]) -> list[tuple]:
        values = [[rng.randrange(-8, 17) / 16 for _ in range(16)] for _ in ids]
        values[-1], values[-2], values[-3], values[-4] = (
            [0.0] * 16,
            values[0],
            values[0],
            [2 * x for x in values[1]],
        )
        return list(zip(ids, values))

    def add_ids_and_shuffle(rows: Sequence[tuple]) -> list[tuple]:
        return rng.sample([(3 * i + 5, *row) for i, row in enumerate(rows)], len(rows))

    rating_times = [None, datetime(1969, 12, 31, 23, tzinfo=UTC)]
    rating_times += [
        BASE_TIMESTAMP - timedelta(days=days_ago, seconds=1)
        for days_ago in (0, 40, 365)
    ]
    ratings = [
        (*sample_pair(), sample_rating(), rng.choice(rating_times)) for _ in range(900)
    ]
    ratings += [
        (user, item, 3.0, None)
        for user, item in [(900, 900), (901, 900), (902, 902), (903, 10), (10, 904)]
    ]
    event_kinds = ["rate"] * 8 + ["retract"] * 3 + ["RATE", "skip", None]
    events = add_ids_and_shuffle(
        [
            (
                *sample_pair(),
                rng.choice(event_kinds),
                sample_rating(),
                rng.choice([sample_time()] * 15 + [None]),
                sample_time(),
            )
            for _ in range(400)
        ]
    )
    valid_lines = [
        f"{rng.choice(USERS[:12])},{rng.choice(ITEMS)},{rng.choice(RATING_VALUES)},9"
        for _ in range(300)
    ]
    lines = [*EDGE_CASE_RATING_LINES, *valid_lines, *valid_lines[:5], RATING_HEADER]
    titles = [
        None,
        "Same",
        "Same",
        'With "quotes", and comma',
        " Padded ",
        "Long Road, The (1995)",
    ]
    genres = [None, "", "Comic", "Comic|Ghost", "Ghost|Ghost|Love"]
    return {
        "ratings": ratings + ratings[:60],
        "rating_lines": add_ids_and_shuffle(
            [(f"file-{i // 100}.csv", line) for i, line in enumerate(lines)]
        ),
        "movies": [(10, titles[-1], None)]
        + [
            (item, rng.choice(titles), rng.choice(genres))
            for item in (123, *range(14, 38))
        ],
        "movie_lines": add_ids_and_shuffle(
            [
                (line,)
                for line in [
                    *EDGE_CASE_CATALOG_LINES,
                    "20,First",
                    "20,Second",
                    '20,"Third',
                ]
            ]
        ),
        "rating_events": events + events[:50],
        "score_requests": add_ids_and_shuffle(
            [(*sample_pair(), sample_time()) for _ in range(200)]
            + [(999, 10, BASE_TIMESTAMP)]
        ),
        "user_vectors": make_vectors(USERS[:-8] + [800]),
        "item_vectors": make_vectors(ITEMS[:-6] + [800]),
    }


def make_low_rank_ratings(
    n_users: int = 60, n_items: int = 30, density: float = 0.6
) -> list[tuple]:
    """Sample ratings from an exact rank-2 matrix, using sparse IDs, some of which exceed 32 bits."""
    rated_pairs = np.argwhere(
        np.random.default_rng(3).random((n_users, n_items)) < density
    ).tolist()
    return [
        (user * 10**9 + 1, item**7 + 123, (1 + (user % 4) * (item % 4)) / 2)
        for user, item in rated_pairs
    ]
