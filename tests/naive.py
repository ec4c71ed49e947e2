"""Simple, unoptimized reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from hashlib import md5
from itertools import islice
from math import isfinite

import numpy as np

from tastegrid.kernels.blocks import random_vectors
from tastegrid.model import AlsSettings

Vectors = dict[int, np.ndarray]
USER, ITEM = 0, 1


def filter_valid_ratings(rows: Iterable[tuple]) -> list[tuple]:
    return [row[:3] for row in rows if None not in row[:3] and isfinite(row[2])]


def vectors(rows: Iterable[Sequence]) -> Vectors:
    return {row[0]: np.array(row[-1], dtype=float) for row in rows}


def hash_bucket(salt: str, row: tuple, n_buckets: int = 10) -> int:
    return (
        int(md5(f"{salt}:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16) % n_buckets
    )


def split(ratings: Sequence[tuple]) -> tuple[list[tuple], list[tuple]]:
    return [r for r in ratings if hash_bucket("split", r) < 8], [
        r for r in ratings if hash_bucket("split", r) >= 8
    ]


def solve_side(
    ratings: Iterable[tuple], fixed_vectors: Vectors, side: int, reg_param: float = 0.1
) -> Vectors:
    groups = defaultdict(list)
    for row in ratings:
        if row[1 - side] in fixed_vectors:
            groups[row[side]].append((fixed_vectors[row[1 - side]], row[2]))
    solved_vectors = {}
    for key, group in groups.items():
        design, targets = (np.array(column) for column in zip(*group))
        penalty = reg_param * len(group) * np.eye(design.shape[1])
        solved_vectors[key] = np.linalg.solve(
            design.T @ design + penalty, design.T @ targets
        )
    return solved_vectors


def iterate_als(
    ratings: Sequence[tuple], initial_items: Vectors, reg_param: float = 0.1
):
    """Yield the user and item vectors after each ALS iteration."""
    zero_vector = np.zeros_like(next(iter(initial_items.values())))
    items = {item: initial_items.get(item, zero_vector) for _, item, _ in ratings}
    while True:
        users = solve_side(ratings, items, USER, reg_param)
        items = solve_side(ratings, users, ITEM, reg_param)
        yield users, items


def fit(
    ratings: Sequence[tuple],
    settings: AlsSettings,
    initial_items: Vectors | None = None,
) -> tuple[Vectors, Vectors]:
    item_ids = sorted({item for _, item, _ in ratings})
    initial_items = initial_items or dict(
        zip(item_ids, random_vectors(np.array(item_ids), settings.rank, settings.seed))
    )
    return next(
        islice(
            iterate_als(ratings, initial_items, settings.reg_param),
            settings.max_iter - 1,
            None,
        )
    )


def compute_residuals(
    ratings: Iterable[tuple], users: Vectors, items: Vectors
) -> np.ndarray:
    return np.array(
        [
            rating - users[u] @ items[i]
            for u, i, rating in ratings
            if u in users and i in items
        ]
    )


def root_mean_square(values: Sequence[float]) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def rank_items(
    vector: np.ndarray, items: Vectors, exclude: Iterable[int] = (), decimals: int = 12
) -> list[int]:
    return sorted(
        items.keys() - set(exclude),
        key=lambda item: (-round(float(vector @ items[item]), decimals), item),
    )


def average_precision(ranked_items: Sequence[int], relevant_items: set[int]) -> float:
    hit_ranks = [
        rank for rank, item in enumerate(ranked_items, 1) if item in relevant_items
    ]
    return sum(n_hits / rank for n_hits, rank in enumerate(hit_ranks, 1)) / len(
        relevant_items
    )


def items_by_user(ratings: Iterable[tuple]) -> dict[int, set[int]]:
    rated_items = defaultdict(set)
    for user, item, *_ in ratings:
        rated_items[user].add(item)
    return rated_items


def get_current_ratings(events: Iterable[tuple]) -> list[tuple]:
    latest = {}
    for _, user, item, kind, rating, *_ in sorted(
        (e for e in events if e[5]), key=lambda e: (e[5], e[0])
    ):
        if kind == "retract" or (
            kind == "rate" and filter_valid_ratings([(user, item, rating)])
        ):
            latest[user, item] = rating if kind == "rate" else None
    return filter_valid_ratings((*pair, rating) for pair, rating in latest.items())


def dense_core(ratings: Sequence[tuple], min_degree: int = 5) -> list[tuple]:
    pairs = {row[:2] for row in ratings}
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining_pairs = {
            (user, item)
            for user, item in pairs
            if min(user_degrees[user], item_degrees[item]) >= min_degree
        }
        if remaining_pairs == pairs:
            return sorted(row for row in ratings if row[:2] in pairs)
        pairs = remaining_pairs


def components(ratings: Sequence[tuple]) -> list[tuple]:
    groups = []
    for user, items in items_by_user(ratings).items():
        connected = [group for group in groups if group[1] & items]
        merged = {user}.union(*(group[0] for group in connected)), items.union(
            *(group[1] for group in connected)
        )
        groups = [group for group in groups if not group[1] & items] + [merged]
    return sorted(
        (min(items), len(users), len(items), sum(r[0] in users for r in ratings))
        for users, items in groups
    )
